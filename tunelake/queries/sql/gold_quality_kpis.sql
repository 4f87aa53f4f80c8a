WITH cells AS (
    SELECT 'dim_tracks' AS model, unnest(to_json(t) ->> '$.*') AS cell FROM {dim_tracks} t
    UNION ALL SELECT 'dim_artists', unnest(to_json(t) ->> '$.*') FROM {dim_artists} t
    UNION ALL SELECT 'fact_audio_features', unnest(to_json(t) ->> '$.*') FROM {fact_audio_features} t
)
SELECT model AS table_name, row_count,
    (SELECT avg((cell IS NOT NULL)::INT) FROM cells WHERE cells.model = m.model) AS completeness,
    1 - (SELECT count(DISTINCT id) FROM {tested_cells} c WHERE c.model = m.model AND fails) / nullif(row_count, 0)
        AS validity,
    (tests - failed_tests) / tests AS test_pass_rate, test_pass_rate >= 0.9 AS meets_target
FROM {silver_to_gold} m
WHERE model NOT LIKE 'stg%'
