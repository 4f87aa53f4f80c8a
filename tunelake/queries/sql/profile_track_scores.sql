WITH sums AS (
    SELECT user_id, track_id, sum(if(p.feature = c.feature, weight * raw, 0) ORDER BY p.feature) AS total
    FROM taste_profiles p, {feature_cells} c
    GROUP BY ALL
)
SELECT user_id, track_id,
    coalesce((total - min(total) OVER own) / nullif(max(total) OVER own - min(total) OVER own, 0), 0) AS score
FROM sums
WINDOW own AS (PARTITION BY user_id)
