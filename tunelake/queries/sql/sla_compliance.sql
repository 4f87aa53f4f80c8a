WITH graded AS (
    SELECT workspace_id, stage, task_name, logical_date, min(ended_at) FILTER (run_state = 'success') AS completed_at,
        CASE WHEN completed_at IS NULL OR completed_at > deadline THEN 'missed'
            WHEN completed_at >= deadline - INTERVAL 30 MINUTES THEN 'at_risk' ELSE 'on_time' END AS status
    FROM {attempt_deadlines}
    GROUP BY workspace_id, stage, task_name, logical_date, deadline
)
SELECT *, avg((status <> 'missed')::DOUBLE) OVER week AS compliance_7d, compliance_7d > 0.9 AS meets_target
FROM graded
WINDOW week AS (PARTITION BY workspace_id, stage, task_name ORDER BY logical_date RANGE INTERVAL 6 DAYS PRECEDING)
