"""Queries for monitoring schedules, SLAs, lineage, latency and cost."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tunelake.operators import costs, lineage, monitoring
from tunelake.queries import AS_OF
from tunelake.session import materialize, new_scratch_path
from tunelake.sources.inputs import read_input
from tunelake.sources.tables import write_csv

__all__ = [
    "volume_drift",
    "missed_runs",
    "sla_compliance",
    "task_reliability",
    "dataset_freshness",
    "lineage_impact",
    "sla_downstream_impact",
    "alert_history",
    "api_latency_percentiles",
    "cost_rollup",
    "unit_costs",
]


def _read_task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "task_runs")


def volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each task's record count with its previous run, and flag drops of more than 20%."""
    return monitoring.volume_drift(_read_task_runs(spark, data_dir))


def missed_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find gaps of more than 26 hours in which a daily task did not start."""
    return monitoring.missed_runs(_read_task_runs(spark, data_dir), as_of)


def sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run against its stage's SLA, and compute rolling weekly compliance."""
    return monitoring.sla_compliance(_read_task_runs(spark, data_dir))


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's success rate, retries and lineage coverage."""
    return monitoring.task_reliability(_read_task_runs(spark, data_dir))


def dataset_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each dataset's last writer and whether the write was within a day of `as_of`."""
    return monitoring.dataset_freshness(_read_task_runs(spark, data_dir), as_of)


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every upstream-downstream dataset pair, with its shortest distance in the lineage graph."""
    return lineage.compute_shortest_paths(
        lineage.extract_lineage_edges(_read_task_runs(spark, data_dir))
    )


def sla_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the downstream datasets that each SLA miss may have left stale."""
    return lineage.compute_deadline_impact(_read_task_runs(spark, data_dir))


def alert_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise volume, schedule and SLA alerts per workspace and day."""
    return monitoring.alert_history(_read_task_runs(spark, data_dir), as_of)


def api_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each endpoint's daily latency percentiles with the target."""
    return monitoring.compute_latency_percentiles(
        read_input(spark, data_dir, "api_requests")
    )


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily spend per service as CSV, and return it with running totals."""
    daily_costs = materialize(
        costs.daily_costs(read_input(spark, data_dir, "cloud_costs"))
    )
    write_csv(daily_costs, new_scratch_path(spark, "daily-costs"))
    return costs.running_totals(daily_costs)


def unit_costs(
    spark: SparkSession, data_dir: str, monthly_estimate: float = 10.0
) -> DataFrame:
    """Compare monthly spend with the estimate, and compute cost per run and per 1,000 recommendation requests."""
    daily_costs = costs.daily_costs(read_input(spark, data_dir, "cloud_costs"))
    requests = read_input(spark, data_dir, "api_requests")
    return costs.unit_costs(
        daily_costs, _read_task_runs(spark, data_dir), requests, monthly_estimate
    )
