WITH classed AS (
    SELECT file_path, split_part(file_path, '/', 1) AS dataset, body,
        CASE WHEN file_path NOT LIKE '%.json' THEN 'ignored' WHEN json_valid(body) IS NOT TRUE THEN 'malformed'
            WHEN json_type(body) <> 'ARRAY' THEN 'not_a_list' ELSE 'loaded' END AS status
    FROM bronze_files
)
SELECT file_path, dataset, status, CASE WHEN status = 'loaded' THEN json_array_length(body)::BIGINT END AS elements,
    CASE WHEN status = 'loaded' THEN len(list_filter(json_type(body, '$[*]'), lambda kind: kind = 'NULL')) END
        AS null_elements
FROM classed
