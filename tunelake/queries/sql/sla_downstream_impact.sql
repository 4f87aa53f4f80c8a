SELECT workspace_id, stage, task_name, logical_date, output_dataset AS dataset,
    count(downstream) AS downstream_datasets, coalesce(max(hops), 0) AS depth
FROM {sla_compliance}
JOIN (SELECT DISTINCT workspace_id, stage, task_name, output_dataset FROM task_runs)
    USING (workspace_id, stage, task_name)
LEFT JOIN {lineage_impact} ON upstream = output_dataset
WHERE status = 'missed' AND output_dataset <> ''
GROUP BY ALL
