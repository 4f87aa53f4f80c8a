WITH newest AS (
    SELECT user_id, time_range, fetched_at, list_filter(tracks, lambda entry: entry IS NOT NULL) AS entries
    FROM source_pages
    WHERE endpoint = 'top_tracks' AND time_range IN ('short_term', 'medium_term')
    QUALIFY row_number() OVER (PARTITION BY user_id, time_range ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT user_id, time_range, track_id, min(place)::INT AS rank, primary_artist_id, fetched_at
FROM (SELECT *, unnest(entries).id AS track_id, generate_subscripts(entries, 1) AS place FROM newest)
JOIN {silver_tracks} USING (track_id)
GROUP BY ALL
