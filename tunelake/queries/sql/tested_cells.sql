WITH records AS (
    SELECT 'stg_silver_tracks' AS model, track_id AS id, to_json(t) AS record FROM {silver_tracks} t
    UNION ALL SELECT 'stg_silver_artists', artist_id, to_json(t) FROM {dim_artists} t
    UNION ALL SELECT 'stg_silver_audio_features', track_id, to_json(t) FROM {silver_audio_features} t
    UNION ALL SELECT 'dim_tracks', track_id, to_json(t) FROM {dim_tracks} t
    UNION ALL SELECT 'dim_artists', artist_id, to_json(t) FROM {dim_artists} t
    UNION ALL SELECT 'fact_audio_features', track_id, to_json(t) FROM {fact_audio_features} t
), declared(model, key_column, filled, up_to_one, up_to_hundred) AS (VALUES
    ('stg_silver_tracks', 'track_id', ['name'], []::VARCHAR[], []::VARCHAR[]),
    ('stg_silver_artists', 'artist_id', ['artist_name', 'primary_genre'], [], []),
    ('stg_silver_audio_features', 'track_id', ['danceability', 'energy', 'tempo'],
        ['danceability', 'energy', 'tempo'], []),
    ('dim_tracks', 'track_id', ['name', 'composite_popularity', 'primary_genre'],
        ['composite_popularity'], ['track_popularity']),
    ('dim_artists', 'artist_id', ['artist_name', 'primary_genre'], [], ['popularity']),
    ('fact_audio_features', 'track_id', ['danceability', 'energy', 'tempo', 'primary_artist_id', 'album_id'],
        ['danceability', 'energy', 'tempo'], [])
), tests AS (
    SELECT model, key_column AS column_name, 'unique' AS test_name, NULL::INT AS high FROM declared
    UNION ALL SELECT model, unnest(list_append(filled, key_column)), 'not_null', NULL FROM declared
    UNION ALL SELECT model, unnest(up_to_one), 'accepted_range', 1 FROM declared
    UNION ALL SELECT model, unnest(up_to_hundred), 'accepted_range', 100 FROM declared
)
SELECT model, column_name, test_name, id,
    id IS NOT NULL AND CASE test_name
        WHEN 'unique' THEN row_number() OVER (PARTITION BY model, column_name, test_name, id) = 2
        WHEN 'not_null' THEN (record ->> column_name) IS NULL
        ELSE try_cast(record ->> column_name AS DOUBLE) NOT BETWEEN 0 AND high END AS fails
FROM tests LEFT JOIN records USING (model)
