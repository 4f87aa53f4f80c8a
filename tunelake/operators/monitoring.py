"""Health metrics for scheduled tasks and the serving layer.

Logs are aggregated to about one row per key and day before any window function runs, so window
partition size is bounded by the number of days, regardless of a workspace's log volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tunelake.functions.scalars import nan_to_null
from tunelake.functions.times import (
    day_of,
    hours_between,
    timestamp_literal,
    add_hours,
    seconds_between,
    time_bucket,
    trailing_days_window,
)
from tunelake.operators.ranking import union_all

TASK_KEYS = ["workspace_id", "task_name"]
# SLA deadline for each stage, as a UTC hour.
DEADLINE_HOURS = {"ingest": 4, "silver": 5, "gold": 6, "retrain": 3}
AT_RISK_MINUTES = 30
MAX_GAP_HOURS = 26
COMPLIANCE_TARGET = 0.9
RELIABILITY_TARGET = 0.95
LATENCY_TARGET_MS = 500


def _is_successful() -> Column:
    return col("run_state") == "success"


def _deadline() -> Column:
    hour = coalesce(
        *(when(col("stage") == stage, hour) for stage, hour in DEADLINE_HOURS.items())
    )
    return add_hours(col("logical_date"), hour)


def volume_drift(runs_df: DataFrame, max_drop_percent: int = 20) -> DataFrame:
    """Compare each task's daily row count with the previous one and flag drops above `max_drop_percent`."""
    daily_df = (
        runs_df.filter(_is_successful() & (col("row_count") >= 0))
        .groupBy(*TASK_KEYS, "logical_date")
        .agg(max_by("row_count", "attempt_id").alias("row_count"))
        .withColumn(
            "previous_count",
            lag("row_count").over(
                Window.partitionBy(*TASK_KEYS).orderBy("logical_date")
            ),
        )
    )
    previous_count = col("previous_count")
    change = col("row_count") - previous_count
    # Use integer arithmetic so that a drop exactly at the threshold never triggers the alert.
    exceeds_threshold = (
        change.cast("decimal(20,0)") * -100
        > previous_count.cast("decimal(20,0)") * max_drop_percent
    )
    return daily_df.withColumns(
        {
            "change_ratio": try_divide(change, previous_count),
            "alert": coalesce(exceeds_threshold, lit(False)),
        }
    )


def missed_runs(
    runs_df: DataFrame, as_of: datetime, max_gap_hours: float = MAX_GAP_HOURS
) -> DataFrame:
    """Find gaps longer than `max_gap_hours` in which a daily task did not start. The last gap may be ongoing.

    Such a gap cannot fit inside a time bucket of that width, so only each bucket's first and last start are needed.
    """
    now = timestamp_literal(as_of)
    buckets_df = (
        runs_df.filter((col("stage") != "retrain") & (col("started_at") <= now))
        .groupBy(
            *TASK_KEYS, time_bucket("started_at", max_gap_hours * 3600).alias("slot")
        )
        .agg(
            F.min("started_at").alias("first_started_at"),
            F.max("started_at").alias("last_started_at"),
        )
    )
    next_started_at = lead("first_started_at").over(
        Window.partitionBy(*TASK_KEYS).orderBy("slot")
    )
    return (
        buckets_df.select(
            *TASK_KEYS, "last_started_at", next_started_at.alias("next_started_at")
        )
        .withColumn(
            "gap_hours",
            hours_between(col("last_started_at"), coalesce("next_started_at", now)),
        )
        .filter(col("gap_hours") > max_gap_hours)
    )


def sla_compliance(runs_df: DataFrame) -> DataFrame:
    """Classify each run as on_time, at_risk or missed, and compute the rolling 7-day SLA compliance rate."""
    keys = ["workspace_id", "stage", "task_name"]
    slack_seconds = seconds_between(col("completed_at"), _deadline())
    status = (
        when(slack_seconds > AT_RISK_MINUTES * 60, "on_time")
        .when(slack_seconds >= 0, "at_risk")
        .otherwise("missed")
    )
    sla_met = (col("status") != "missed").cast("int")
    return (
        runs_df.filter(col("stage").isin(*DEADLINE_HOURS))
        .groupBy(*keys, "logical_date")
        .agg(F.min(when(_is_successful(), col("ended_at"))).alias("completed_at"))
        .withColumn("status", status)
        .withColumn(
            "compliance_7d",
            avg(sla_met).over(trailing_days_window(keys, "logical_date")),
        )
        .withColumn("meets_target", col("compliance_7d") > COMPLIANCE_TARGET)
    )


def find_late_attempts(runs_df: DataFrame) -> DataFrame:
    """Return attempts that ended after their stage's deadline. Supports streaming."""
    minutes_late = seconds_between(col("deadline"), col("ended_at")) / 60
    return (
        runs_df.withColumn("deadline", _deadline())
        .filter(col("ended_at") > col("deadline"))
        .select(
            "attempt_id",
            *TASK_KEYS,
            "logical_date",
            "run_state",
            "deadline",
            minutes_late.alias("minutes_late"),
        )
    )


def task_reliability(runs_df: DataFrame) -> DataFrame:
    """Compute each task's attempt and retry counts, plus its success rate and lineage coverage across logical dates."""
    daily_df = runs_df.groupBy(*TASK_KEYS, "logical_date").agg(
        count("*").alias("attempts"),
        count_if(col("try_number") > 1).alias("retries"),
        bool_or(_is_successful()).alias("succeeded"),
        bool_or(isnotnull("output_dataset")).alias("traced"),
    )
    success_rate = count_if("succeeded") / count("*")
    return daily_df.groupBy(*TASK_KEYS).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("retries").alias("retries"),
        count("*").alias("runs"),
        count_if("succeeded").alias("successful_runs"),
        success_rate.alias("success_rate"),
        (success_rate >= RELIABILITY_TARGET).alias("meets_target"),
        (count_if("traced") / count("*")).alias("lineage_coverage"),
    )


def dataset_freshness(
    runs_df: DataFrame, as_of: datetime, max_age_hours: float = 24
) -> DataFrame:
    """Return each dataset's latest successful write up to `as_of` and whether it is within `max_age_hours`."""
    now = timestamp_literal(as_of)
    write_metadata = struct(
        col("ended_at").alias("updated_at"), "attempt_id", *TASK_KEYS, "row_count"
    )
    return (
        runs_df.filter(isnotnull("output_dataset"))
        .groupBy(col("output_dataset").alias("dataset"))
        .agg(
            F.max(
                when(_is_successful() & (col("ended_at") <= now), write_metadata)
            ).alias("last")
        )
        .select(
            "dataset",
            "last.workspace_id",
            "last.task_name",
            "last.row_count",
            "last.updated_at",
        )
        .withColumn("age_hours", hours_between(col("updated_at"), now))
        .withColumn("fresh", coalesce(col("age_hours") <= max_age_hours, lit(False)))
    )


def alert_history(runs_df: DataFrame, as_of: datetime) -> DataFrame:
    """Count volume drop, missed run and SLA miss alerts per workspace and day, with rolling 7-day totals."""

    def build_alerts(kind: str, df: DataFrame, alert_date: Column) -> DataFrame:
        return df.select(
            *TASK_KEYS,
            alert_date.cast("date").alias("alert_date"),
            lit(kind).alias("kind"),
        )

    alert_dfs = [
        build_alerts(
            "volume_drop", volume_drift(runs_df).filter("alert"), col("logical_date")
        ),
        build_alerts(
            "missed_run",
            missed_runs(runs_df, as_of),
            add_hours(col("last_started_at"), MAX_GAP_HOURS),
        ),
        build_alerts(
            "sla_miss",
            sla_compliance(runs_df).filter(col("status") == "missed"),
            col("logical_date"),
        ),
    ]
    return (
        union_all(alert_dfs)
        .groupBy("workspace_id", "alert_date", "kind")
        .agg(count("*").alias("alerts"), count_distinct("task_name").alias("tasks"))
        .withColumn(
            "alerts_7d",
            F.sum("alerts").over(
                trailing_days_window(["workspace_id", "kind"], "alert_date")
            ),
        )
    )


def compute_latency_percentiles(requests_df: DataFrame) -> DataFrame:
    """Compute approximate p50 and p95 latency per endpoint and day, using a mergeable sketch."""
    return (
        requests_df.filter(nan_to_null("latency_ms") >= 0)
        .select(
            "request_id",
            "endpoint",
            day_of("requested_at").alias("request_date"),
            "latency_ms",
        )
        .distinct()
        .groupBy("endpoint", "request_date")
        .agg(
            count("*").alias("requests"),
            count_if(col("latency_ms") >= LATENCY_TARGET_MS).alias("slow_requests"),
            percentile_approx("latency_ms", [0.5, 0.95], 10_000).alias("quantiles"),
        )
        .withColumns({"p50_ms": col("quantiles")[0], "p95_ms": col("quantiles")[1]})
        .withColumn("meets_target", col("p95_ms") < LATENCY_TARGET_MS)
        .drop("quantiles")
    )
