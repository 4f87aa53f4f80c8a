SELECT workspace_id, task_name, count(*) AS attempts, count(*) FILTER (try_number > 1) AS retries,
    count(DISTINCT logical_date) AS runs,
    count(DISTINCT logical_date) FILTER (run_state = 'success') AS successful_runs,
    successful_runs / runs AS success_rate, success_rate >= 0.95 AS meets_target,
    count(DISTINCT logical_date) FILTER (output_dataset IS NOT NULL) / runs AS lineage_coverage
FROM task_runs
GROUP BY workspace_id, task_name
