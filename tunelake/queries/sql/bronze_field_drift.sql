WITH records AS (
    SELECT * FROM {batch_elements} WHERE json_type(element) = 'OBJECT'
), seen AS (
    SELECT dataset, field_name, count(*) AS found, min(file_path) AS first_file
    FROM (SELECT dataset, file_path, unnest(json_keys(element)) AS field_name FROM records)
    GROUP BY ALL
), expected AS (
    SELECT dataset, unnest(string_split(fields, ' ')) AS field_name, true AS is_expected
    FROM (VALUES
        ('tracks', 'id name popularity duration_ms explicit artists album'),
        ('artists', 'id name popularity followers genres'),
        ('audio_features', 'id danceability energy key loudness mode speechiness acousticness instrumentalness'
            || ' liveness valence tempo duration_ms time_signature')
    ) AS shapes(dataset, fields)
)
SELECT dataset, field_name,
    CASE WHEN is_expected IS NULL THEN 'unexpected' WHEN found IS NULL THEN 'absent'
        WHEN found = total THEN 'complete' ELSE 'partial' END AS status,
    total AS records, coalesce(found, 0) AS records_with_field, first_file
FROM seen FULL JOIN expected USING (dataset, field_name)
JOIN (SELECT dataset, count(*) AS total FROM records GROUP BY ALL) USING (dataset)
