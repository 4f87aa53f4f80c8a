SELECT 'user' AS kind, user_id AS id, row_number() OVER (ORDER BY user_id) AS sort_order
FROM taste_profiles
GROUP BY user_id
UNION ALL SELECT 'track', track_id, NULL FROM {silver_tracks}
