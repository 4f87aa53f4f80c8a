WITH raised AS (
    SELECT workspace_id, task_name, logical_date AS alert_date, 'volume_drop' AS kind FROM {volume_drift} WHERE alert
    UNION ALL SELECT workspace_id, task_name, (last_started_at + INTERVAL 26 HOURS)::DATE, 'missed_run'
    FROM {missed_runs}
    UNION ALL SELECT workspace_id, task_name, logical_date, 'sla_miss' FROM {sla_compliance} WHERE status = 'missed'
)
SELECT workspace_id, alert_date, kind, count(*) AS alerts, count(DISTINCT task_name) AS tasks,
    sum(count(*)) OVER (PARTITION BY workspace_id, kind ORDER BY alert_date RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT
        AS alerts_7d
FROM raised
GROUP BY workspace_id, alert_date, kind
