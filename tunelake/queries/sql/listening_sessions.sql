WITH plays AS (
    SELECT *, played_at > lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at) + INTERVAL 30 MINUTES AS opens
    FROM (SELECT DISTINCT user_id, track_id, played_at FROM listening_history)
    WHERE track_id IS NOT NULL AND played_at IS NOT NULL
)
SELECT user_id, min(played_at) AS session_start, max(played_at) AS session_end, count(*) AS plays,
    count(DISTINCT track_id) AS tracks
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY played_at) AS stretch FROM plays)
GROUP BY user_id, stretch
