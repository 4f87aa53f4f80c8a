SELECT DISTINCT request_id, t.track_id IS NOT NULL AS found, target_id AS track_id, t.* EXCLUDE (track_id),
    f.track_id IS NOT NULL AS has_audio_features, f.* EXCLUDE (track_id, primary_artist_id, album_id, duration_ms),
    f.duration_ms AS audio_duration_ms
FROM api_requests
LEFT JOIN {dim_tracks} t ON t.track_id = target_id
LEFT JOIN {fact_audio_features} f ON f.track_id = target_id
WHERE endpoint = 'tracks'
