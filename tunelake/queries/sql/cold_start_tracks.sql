WITH warm AS (
    SELECT track_id AS other_id, count(DISTINCT user_id) AS audience FROM {fact_listening_history} GROUP BY ALL
), nearest AS (
    SELECT track_id, other_id AS nearest_track_id, greatest(similarity, 0) AS score, audience
    FROM {track_similarities} JOIN warm USING (other_id)
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY round(similarity, 9) DESC, other_id) = 1
)
SELECT * FROM (SELECT track_id FROM {feature_matrix} EXCEPT SELECT other_id FROM warm)
LEFT JOIN nearest USING (track_id)
