WITH cells AS (
    SELECT 'bronze_tracks' AS dataset, id, ['id', 'name', 'popularity'] AS required,
        [id IS NULL, name IS NULL, popularity IS NULL] AS absent
    FROM bronze_tracks
    UNION ALL SELECT 'bronze_artists', id, ['id', 'name', 'popularity'], [id IS NULL, name IS NULL, popularity IS NULL]
    FROM bronze_artists
    UNION ALL SELECT 'bronze_audio_features', id, ['id', 'danceability', 'energy', 'tempo'],
        [id IS NULL, isnan(danceability) IS NOT FALSE, isnan(energy) IS NOT FALSE, isnan(tempo) IS NOT FALSE]
    FROM bronze_audio_features
    UNION ALL SELECT 'silver_tracks', track_id, ['popularity'], [popularity IS NULL] FROM {silver_tracks}
    UNION ALL SELECT 'silver_artists', artist_id, ['popularity'], [popularity IS NULL] FROM {silver_artists}
    UNION ALL SELECT 'silver_audio_features', track_id, [], [] FROM {silver_audio_features}
), gaps AS (
    SELECT dataset, place, required[place] || '=' || count(*) AS finding
    FROM cells, range(1, 5) AS places(place)
    WHERE absent[place]
    GROUP BY dataset, place, required[place]
), datasets AS (
    SELECT layer || kind AS dataset
    FROM (VALUES ('bronze_'), ('silver_')) l(layer), (VALUES ('tracks'), ('audio_features'), ('artists')) k(kind)
)
SELECT d.dataset, count(required) AS row_count,
    (SELECT coalesce(string_agg(finding, ',' ORDER BY place), '') FROM gaps WHERE gaps.dataset = d.dataset)
        AS null_counts,
    count(required) - count(DISTINCT [id]) FILTER (required IS NOT NULL) AS duplicate_count, 0 AS missing_columns,
    row_count > 0 AND duplicate_count = 0 AND NOT bool_or(list_contains(absent, true)) AS passed
FROM datasets d LEFT JOIN cells ON cells.dataset = d.dataset
GROUP BY d.dataset
