WITH origins AS (
    SELECT 'silver/' || r.dataset AS dataset, id, file_path, pos, landed_at
    FROM {landed_records} r
    WHERE complete
    QUALIFY row_number() OVER (PARTITION BY r.dataset, id ORDER BY file_path, pos) = 1
)
SELECT dataset, file_path, column_name, rule, count(*) AS records, min(pos) AS first_pos, min(landed_at) AS landed_at
FROM {validate_silver_contracts} JOIN origins USING (dataset, id)
GROUP BY dataset, file_path, column_name, rule
