WITH tastes AS (
    SELECT request_id, list(mean_value ORDER BY feature) AS vector, sqrt(sum(mean_value * mean_value)) AS size
    FROM {request_taste_vectors}
    GROUP BY request_id
), placed AS (
    SELECT request_id, track_id,
        coalesce(list_dot_product(q.vector, t.vector) / nullif(q.size * t.size, 0), 0) AS similarity,
        row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 9) DESC, track_id) AS place
    FROM tastes q, {track_vectors} t
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY place)::INT AS rank, track_id,
    greatest(similarity, 0) AS score
FROM placed JOIN {parse_recommendation_requests} USING (request_id)
WHERE place <= 3 * n::BIGINT + seed_count AND NOT list_contains(string_split(seeds, ','), track_id)
