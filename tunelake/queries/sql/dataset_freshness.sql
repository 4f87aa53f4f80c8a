WITH last_writes AS (
    SELECT * FROM task_runs
    WHERE run_state = 'success' AND ended_at <= '2025-05-01'
    QUALIFY row_number() OVER (PARTITION BY output_dataset ORDER BY ended_at DESC, attempt_id DESC) = 1
)
SELECT output_dataset AS dataset, workspace_id, task_name, row_count, ended_at AS updated_at,
    epoch(TIMESTAMP '2025-05-01' - ended_at) / 3600 AS age_hours, coalesce(age_hours <= 24, false) AS fresh
FROM (SELECT DISTINCT output_dataset FROM task_runs WHERE output_dataset IS NOT NULL)
LEFT JOIN last_writes USING (output_dataset)
