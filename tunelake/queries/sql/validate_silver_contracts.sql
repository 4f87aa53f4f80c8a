-- Cleaning guarantees the other rules, so only these columns can break one.
WITH cells AS (
    SELECT 'silver/tracks' AS dataset, track_id AS id, unnest(['popularity', 'duration_ms']) AS column_name,
        unnest([popularity, duration_ms]) AS cell
    FROM {silver_tracks}
    UNION ALL SELECT 'silver/artists', artist_id, unnest(['popularity', 'followers']), unnest([popularity, followers])
    FROM {silver_artists}
    UNION ALL SELECT 'silver/audio_features', track_id, unnest(['mode', 'duration_ms']), unnest([mode, duration_ms])
    FROM {silver_audio_features}
)
SELECT dataset, id, column_name, if(cell IS NULL, 'required', 'range') AS rule, cell::DOUBLE AS bad_value
FROM cells
WHERE cell < 0 OR (column_name = 'mode' AND cell > 1) OR (column_name = 'popularity' AND (cell IS NULL OR cell > 100))
