SELECT primary_genre, isodow(played_at)::INT AS day_of_week, hour(played_at)::INT AS hour_of_day, count(*) AS plays,
    count(DISTINCT user_id) AS listeners, sum(ms_played)::BIGINT AS ms_played,
    count(*) / sum(count(*)) OVER (PARTITION BY day_of_week, hour_of_day) AS genre_share
FROM {fact_listening_history} JOIN {dim_tracks} USING (track_id)
GROUP BY 1, 2, 3
