SELECT 'tracks' AS dataset, file_path, pos, landed_at, id, name IS NOT NULL AS complete FROM bronze_tracks
UNION ALL SELECT 'artists', file_path, pos, landed_at, id, name IS NOT NULL FROM bronze_artists
UNION ALL SELECT 'audio_features', file_path, pos, landed_at, id,
    (isnan(danceability) OR isnan(energy) OR isnan(tempo)) IS FALSE
FROM bronze_audio_features
