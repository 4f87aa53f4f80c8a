SELECT f.track_id, primary_artist_id, album_id, t.track_id IS NOT NULL AS has_track, f.* EXCLUDE (track_id)
FROM {silver_audio_features} f LEFT JOIN {silver_tracks} t ON f.track_id = t.track_id
