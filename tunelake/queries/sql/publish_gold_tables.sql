SELECT 'dim_tracks' AS table_name, count(*) AS row_count, count(DISTINCT track_id) AS distinct_keys, 12 AS column_count
FROM {dim_tracks}
UNION ALL SELECT 'dim_artists', count(*), count(DISTINCT artist_id), 6 FROM {dim_artists}
UNION ALL SELECT 'fact_audio_features', count(*), count(DISTINCT track_id), 16 FROM {fact_audio_features}
