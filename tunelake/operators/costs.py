"""Cloud spend per workspace and unit costs for runs and recommendation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, max_by, trunc, try_divide

from tunelake.functions.times import day_of

ESTIMATE_TOLERANCE = 0.2


def daily_costs(exports: DataFrame) -> DataFrame:
    """Return the latest exported cost per workspace, service and day. Null costs default to 0."""
    grouped = exports.groupBy("workspace_id", "service_name", "usage_date")
    return grouped.agg(max_by("cost_usd", "exported_at").alias("cost_usd")).fillna(
        {"cost_usd": 0.0}
    )


def running_totals(daily: DataFrame) -> DataFrame:
    """Add month-to-date and all-time running totals to daily costs."""
    partition_cols = ["workspace_id", "service_name"]
    monthly_window = Window.partitionBy(
        *partition_cols, trunc("usage_date", "month")
    ).orderBy("usage_date")
    all_time_window = Window.partitionBy(*partition_cols).orderBy("usage_date")
    # Apply the all-time window first so the monthly window can reuse its shuffle.
    totals = daily.withColumn(
        "total_to_date_usd", F.sum("cost_usd").over(all_time_window)
    )
    month_to_date = F.sum("cost_usd").over(monthly_window).alias("month_to_date_usd")
    return totals.select(*daily.columns, month_to_date, "total_to_date_usd")


def unit_costs(
    daily: DataFrame,
    runs: DataFrame,
    requests: DataFrame,
    monthly_estimate: float = 10.0,
) -> DataFrame:
    """Compute monthly cost per run and per 1,000 recommendation requests, and check spend against the estimate."""
    join_keys = ["workspace_id", "month_start"]

    def group_by_month(df: DataFrame, time_col: str):
        return df.groupBy(
            "workspace_id", trunc(day_of(time_col), "month").alias("month_start")
        )

    spend = group_by_month(daily, "usage_date").agg(F.sum("cost_usd").alias("cost_usd"))
    run_counts = group_by_month(runs, "logical_date").agg(
        count_distinct("logical_date").alias("runs")
    )
    request_counts = group_by_month(
        requests.filter(col("endpoint") == "recommendations"), "requested_at"
    ).agg(count_distinct("request_id").alias("recommendation_requests"))
    lower_bound, upper_bound = (
        round(monthly_estimate * (1 + sign * ESTIMATE_TOLERANCE), 6) for sign in (-1, 1)
    )
    monthly = spend.join(run_counts, join_keys, "left").join(
        request_counts, join_keys, "left"
    )
    return monthly.fillna(0, ["runs", "recommendation_requests"]).withColumns(
        {
            "cost_per_run": try_divide("cost_usd", "runs"),
            "cost_per_1000_requests": try_divide(
                1000 * col("cost_usd"), "recommendation_requests"
            ),
            "within_estimate": F.round("cost_usd", 6).between(lower_bound, upper_bound),
        }
    )
