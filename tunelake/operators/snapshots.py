"""End-of-day snapshots of a silver table over a date range, cleaning the raw records only once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit

from tunelake.functions.times import day_of
from tunelake.operators.silver import CLEANERS, FILE_ORDER, deduplicate_valid_records
from tunelake.registry import CONTRACTS


def _is_not_superseded_by(day: Column | date) -> Column:
    return isnull("displaced_on") | (col("displaced_on") > day)


def build_version_history(
    raw_df: DataFrame, dataset: str, start_date: date, end_date: date
) -> DataFrame:
    """Build cleaned row versions, with `valid_from` and `displaced_on`, for `snapshot_as_of` on any date in the range.

    A record is superseded on the date that one with the same ID and an earlier position in file order lands. Records
    are deduplicated per date first, so the window sees at most one row per ID and date. `raw_df` is read twice and
    should be materialized.
    """
    landed_date = day_of("landed_at")
    dated_records = raw_df.filter(landed_date <= end_date).withColumn(
        "valid_from", greatest(landed_date, lit(start_date))
    )
    cleaned = CLEANERS[dataset](dated_records, within=["valid_from"])
    key = CONTRACTS[dataset].key
    if start_date == end_date:
        return cleaned.withColumn("displaced_on", lit(None).cast("date"))
    preceding_window = (
        Window.partitionBy("id")
        .orderBy(*FILE_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded = (
        deduplicate_valid_records(dated_records, dataset, within=["valid_from"])
        .select(
            "valid_from",
            col("id").alias(key),
            F.min("valid_from").over(preceding_window).alias("displaced_on"),
        )
        .filter(isnotnull("displaced_on"))
    )
    return cleaned.join(superseded, ["valid_from", key], "left").filter(
        _is_not_superseded_by(col("valid_from"))
    )


def snapshot_as_of(versions: DataFrame, day: date) -> DataFrame:
    """Return the silver rows as of the end of `day`, given the output of `build_version_history`."""
    return versions.filter(
        (col("valid_from") <= day) & _is_not_superseded_by(day)
    ).drop("valid_from", "displaced_on")
