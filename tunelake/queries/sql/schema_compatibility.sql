WITH steps AS (
    SELECT attempt_id, workspace_id, task_name, logical_date,
        lag(attempt_id) OVER (PARTITION BY workspace_id, task_name ORDER BY logical_date, attempt_id) AS previous_id
    FROM task_runs
    WHERE run_state = 'success' AND output_fields IS NOT NULL
    QUALIFY previous_id IS NOT NULL
), earlier AS (
    SELECT s.attempt_id, field_name, data_type, required
    FROM steps s JOIN {reported_fields} f ON f.attempt_id = previous_id
)
SELECT attempt_id, field_name, workspace_id, task_name, logical_date,
    CASE WHEN a.required IS NULL THEN 'added' WHEN b.required IS NULL THEN 'removed'
        WHEN a.data_type IS DISTINCT FROM b.data_type THEN 'retyped'
        WHEN b.required > a.required THEN 'made_required' WHEN b.required < a.required THEN 'made_optional'
    END AS change_type,
    a.data_type AS old_type, b.data_type AS new_type, change_type <> 'added' OR b.required AS breaking
FROM earlier a FULL JOIN {reported_fields} b USING (attempt_id, field_name) JOIN steps USING (attempt_id)
WHERE change_type IS NOT NULL
