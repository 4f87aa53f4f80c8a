WITH seeds AS (
    SELECT user_id, track_id
    FROM {fact_listening_history} SEMI JOIN {feature_matrix} USING (track_id)
    WHERE played_at < '2025-04-21'
    GROUP BY user_id, track_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, track_id) <= 5
), tastes AS (
    SELECT user_id, list(mean ORDER BY feature) AS vector, sqrt(sum(mean * mean)) AS size
    FROM (SELECT user_id, feature, avg(scaled) AS mean FROM seeds JOIN {feature_cells} USING (track_id) GROUP BY ALL)
    GROUP BY user_id
), compared AS (
    SELECT user_id, track_id,
        coalesce(list_dot_product(q.vector, t.vector) / nullif(q.size * t.size, 0), 0) AS similarity
    FROM tastes q, {track_vectors} t
), offered AS (
    SELECT * FROM compared ANTI JOIN seeds USING (user_id, track_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 9) DESC, track_id) <= 10
), later AS (
    SELECT user_id, track_id FROM {fact_listening_history} WHERE played_at >= '2025-04-21' EXCEPT SELECT * FROM seeds
)
SELECT user_id, count(*) AS relevant, count(similarity) AS hits, hits / 10 AS precision_at_10,
    hits / relevant AS recall_at_10
FROM later LEFT JOIN offered USING (user_id, track_id)
WHERE user_id IN (SELECT user_id FROM seeds)
GROUP BY user_id
