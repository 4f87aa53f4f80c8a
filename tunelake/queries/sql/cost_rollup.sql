WITH days AS (
    SELECT workspace_id, service_name, usage_date, coalesce(if(isnan(cost_usd), NULL, cost_usd), 0) AS cost_usd
    FROM cloud_costs
    QUALIFY row_number() OVER (PARTITION BY workspace_id, service_name, usage_date ORDER BY exported_at DESC) = 1
)
SELECT *,
    sum(cost_usd) OVER (PARTITION BY workspace_id, service_name, date_trunc('month', usage_date) ORDER BY usage_date)
        AS month_to_date_usd,
    sum(cost_usd) OVER (PARTITION BY workspace_id, service_name ORDER BY usage_date) AS total_to_date_usd
FROM days
