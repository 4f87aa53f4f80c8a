SELECT workspace_id, task_name, started_at AS last_started_at,
    lead(started_at) OVER (PARTITION BY workspace_id, task_name ORDER BY started_at) AS next_started_at,
    epoch(coalesce(next_started_at, TIMESTAMP '2025-05-01') - started_at) / 3600 AS gap_hours
FROM (SELECT DISTINCT workspace_id, task_name, started_at FROM task_runs
    WHERE stage <> 'retrain' AND started_at <= '2025-05-01')
QUALIFY gap_hours > 26
