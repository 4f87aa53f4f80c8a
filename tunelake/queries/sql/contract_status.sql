WITH sizes AS (
    SELECT 'tracks' AS kind, count(*) AS row_count FROM {silver_tracks}
    UNION ALL SELECT 'audio_features', count(*) FROM {silver_audio_features}
    UNION ALL SELECT 'artists', count(*) FROM {silver_artists}
), measured AS (
    SELECT 'silver/' || kind AS dataset, '1.0.0' AS version, row_count,
        (SELECT count(DISTINCT id) FROM {validate_silver_contracts} v WHERE v.dataset = 'silver/' || kind)
            AS invalid_rows,
        (SELECT max(landed_at) FROM {landed_records} r WHERE r.dataset = kind AND landed_at <= '2025-05-01')
            AS last_landed_at
    FROM sizes
)
SELECT *, epoch(TIMESTAMP '2025-05-01' - last_landed_at) / 3600 AS staleness_hours,
    coalesce(staleness_hours <= 25, false) AS fresh, fresh AND row_count > 0 AND invalid_rows = 0 AS passed
FROM measured
