SELECT attempt_id, workspace_id, task_name, logical_date, run_state, deadline,
    epoch(ended_at - deadline) / 60 AS minutes_late
FROM {attempt_deadlines}
WHERE ended_at > deadline
