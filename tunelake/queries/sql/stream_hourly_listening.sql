SELECT date_trunc('hour', played_at) AS hour_start, coalesce(context_type, 'unknown') AS context_type,
    count(DISTINCT (user_id, track_id, played_at)) AS plays
FROM listening_history
WHERE track_id IS NOT NULL AND played_at IS NOT NULL
GROUP BY 1, 2
