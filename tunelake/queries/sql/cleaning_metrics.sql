WITH classed AS (
    SELECT dataset, landed_at::DATE AS landed_date,
        CASE WHEN coalesce(id, '') = '' THEN 'no_id' WHEN NOT complete THEN 'incomplete'
            WHEN row_number() OVER (PARTITION BY dataset, id, complete ORDER BY file_path, pos) > 1 THEN 'duplicate'
            ELSE 'kept' END AS fate
    FROM {landed_records}
)
SELECT dataset, landed_date, count(*) AS raw_rows, count(*) FILTER (fate = 'no_id') AS no_id,
    count(*) FILTER (fate = 'incomplete') AS incomplete, count(*) FILTER (fate = 'duplicate') AS duplicates,
    count(*) FILTER (fate = 'kept') AS kept
FROM classed
GROUP BY ALL
