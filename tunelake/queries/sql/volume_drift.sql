WITH days AS (
    SELECT workspace_id, task_name, logical_date, arg_max(row_count, attempt_id) AS row_count
    FROM task_runs
    WHERE run_state = 'success' AND row_count >= 0
    GROUP BY ALL
)
SELECT *, lag(row_count) OVER (PARTITION BY workspace_id, task_name ORDER BY logical_date) AS previous_count,
    (row_count - previous_count) / nullif(previous_count, 0) AS change_ratio,
    coalesce(row_count::HUGEINT * 5 < previous_count::HUGEINT * 4, false) AS alert
FROM days
