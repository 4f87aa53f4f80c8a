WITH per_track AS (
    SELECT user_id, played_at::DATE AS play_date, track_id, count(*) AS times, sum(ms_played) AS ms
    FROM {fact_listening_history}
    GROUP BY ALL
)
SELECT user_id, play_date, sum(times)::BIGINT AS plays, count(*) AS tracks, sum(ms)::BIGINT AS ms_played,
    first(track_id ORDER BY times DESC, track_id) AS top_track_id,
    sum(sum(ms)) OVER (PARTITION BY user_id ORDER BY play_date RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS ms_played_7d
FROM per_track
GROUP BY user_id, play_date
