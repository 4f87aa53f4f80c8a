WITH months AS (
    SELECT workspace_id, date_trunc('month', usage_date)::DATE AS month_start, sum(cost_usd) AS cost_usd
    FROM {cost_rollup}
    GROUP BY ALL
), counted AS (
    SELECT *,
        (SELECT count(DISTINCT logical_date) FROM task_runs r
            WHERE r.workspace_id = m.workspace_id AND date_trunc('month', logical_date) = month_start) AS runs,
        (SELECT count(DISTINCT request_id) FROM api_requests r
            WHERE r.workspace_id = m.workspace_id AND date_trunc('month', requested_at) = month_start
                AND endpoint = 'recommendations') AS recommendation_requests
    FROM months m
)
SELECT *, cost_usd / nullif(runs, 0) AS cost_per_run,
    1000 * cost_usd / nullif(recommendation_requests, 0) AS cost_per_1000_requests,
    round(cost_usd, 6) BETWEEN 8 AND 12 AS within_estimate
FROM counted
