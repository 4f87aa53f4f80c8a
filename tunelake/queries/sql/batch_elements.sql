SELECT file_path, (generate_subscripts(items, 1) - 1)::INT AS pos, dataset, unnest(items) AS element
FROM (
    SELECT file_path, dataset, CASE WHEN status = 'loaded' THEN json_extract(body, '$[*]') END AS items
    FROM {bronze_file_audit} JOIN bronze_files USING (file_path)
    WHERE dataset IN ('tracks', 'audio_features', 'artists')
)
