"""Data quality reports: row counts, completeness, key uniqueness and referential integrity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tunelake.functions.scalars import is_missing, sum_of, sum_or_zero


class DataQualityError(Exception):
    """Raised when a dataset fails a quality check that guards a write."""


def build_quality_metrics(
    df: DataFrame, required_cols: Sequence[str], keys: Sequence[str]
) -> list[Column]:
    """Build aggregates for row_count, null_counts, null_cells, duplicate_count, missing_columns and missing_names."""
    null_counts = {
        name: count_if(is_missing(df, name))
        for name in required_cols
        if name in df.columns
    }
    null_labels = [
        when(count > 0, concat(lit(f"{name}="), count))
        for name, count in null_counts.items()
    ]
    row_count = F.count("*")
    # Wrap the keys in a struct so that null keys are counted and compare equal.
    distinct_count = (
        count_distinct(struct(*keys))
        if keys and set(keys) <= set(df.columns)
        else row_count
    )
    return [
        row_count.alias("row_count"),
        concat_ws(",", *null_labels).alias("null_counts"),
        sum_of(null_counts.values()).cast("bigint").alias("null_cells"),
        (row_count - distinct_count).alias("duplicate_count"),
        lit(len(required_cols) - len(null_counts)).alias("missing_columns"),
        lit(",".join(name for name in required_cols if name not in null_counts)).alias(
            "missing_names"
        ),
    ]


def quality_report(
    df: DataFrame, dataset: str, required_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute a one-row quality summary for a dataset in a single pass."""
    passed = expr(
        "row_count > 0 AND null_cells = 0 AND duplicate_count = 0 AND missing_columns = 0"
    )
    metrics_df = df.agg(*build_quality_metrics(df, required_cols, keys))
    return metrics_df.select(
        lit(dataset).alias("dataset"), "*", passed.alias("passed")
    ).drop("null_cells")


def get_quality_issues(metrics: Row) -> list[str]:
    """Return a message for each failed check in a row of quality metrics."""
    checks = [
        (metrics.row_count == 0, "no rows"),
        (metrics.null_counts, f"nulls in {metrics.null_counts}"),
        (metrics.duplicate_count, f"{metrics.duplicate_count} duplicate keys"),
        (
            metrics.missing_columns,
            f"{metrics.missing_columns} required columns missing ({metrics.missing_names})",
        ),
    ]
    return [message for failed, message in checks if failed]


def assert_quality(report_df: DataFrame) -> None:
    """Raise `DataQualityError` if any dataset in the quality report (one row per dataset) failed."""
    failures = [
        f"{row.dataset}: {', '.join(get_quality_issues(row))}"
        for row in report_df.filter("NOT passed").collect()
    ]
    if failures:
        raise DataQualityError("; ".join(failures))


def compute_foreign_key_coverage(
    relationship: str,
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Count matched, orphaned and null foreign keys. Rows are pre-aggregated by key, so a hot key joins only once."""
    key_counts_df = child_df.groupBy(col(foreign_key).alias("key")).agg(
        F.count("*").alias("rows")
    )
    parent_keys_df = parent_df.select(
        col(parent_key).alias("key"), lit(True).alias("matched")
    )
    row_count = col("rows")
    is_orphan = isnotnull("key") & isnull("matched")
    return key_counts_df.join(parent_keys_df, "key", "left").agg(
        lit(relationship).alias("link"),
        sum_or_zero(row_count).alias("row_count"),
        sum_or_zero(when(isnull("key"), row_count)).alias("null_keys"),
        sum_or_zero(when(col("matched"), row_count)).alias("matched_rows"),
        sum_or_zero(when(is_orphan, row_count)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )
