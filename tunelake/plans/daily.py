"""Daily runs that publish gold only when silver passes its contract checks, including freshness."""

from __future__ import annotations

import logging
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tunelake.functions.scalars import last_path_segment, sum_or_zero
from tunelake.functions.times import day_of, timestamp_literal
from tunelake.operators.gold import build_gold_models
from tunelake.operators.ingestion import build_user_list_batches
from tunelake.operators.snapshots import build_version_history, snapshot_as_of
from tunelake.operators.validation import (
    ValidationResult,
    format_contract_error,
    validate_contract,
)
from tunelake.plans.gold import read_registered_table, write_tables
from tunelake.plans.ingest import land_personal_lists
from tunelake.plans.refresh import LakePaths
from tunelake.registry import CONTRACTS, GOLD_TABLES
from tunelake.session import (
    run_in_parallel,
    materialize,
    materialize_measured,
    release_checkpoints,
    releasing_stages,
)
from tunelake.sources.bronze import parse_batch_records, parse_files
from tunelake.sources.folders import list_child_names, read_json, write_json
from tunelake.sources.inputs import DATASETS
from tunelake.sources.tables import StagedVersion, draft_table

log = logging.getLogger(__name__)


class DailyRunResult(NamedTuple):
    """Result of one daily run.

    `status` is "published" or the first validation failure: "empty", "invalid" or "stale". The `gold_*` fields
    describe the publication visible to readers as of that date.
    """

    logical_date: date
    list_records: int
    status: str
    failed_dataset: str | None
    gold_date: date | None = None
    gold_tracks: int | None = None
    gold_artists: int | None = None
    gold_facts: int | None = None


class ValidationFailure(NamedTuple):
    status: str
    issues: list[str]


def find_latest_publication(
    spark: SparkSession, lake: LakePaths, as_of: date = date.max
) -> tuple[date, dict[str, int]] | None:
    """Return the date and row counts of the latest complete gold publication on or before `as_of`, if any."""
    for name in reversed(list_child_names(spark, f"{lake.gold}/daily")):
        if name <= as_of.isoformat() and (
            row_counts := read_json(spark, f"{lake.gold}/daily/{name}/published.json")
        ):
            return date.fromisoformat(name), row_counts
    return None


def read_published_gold(spark: SparkSession, lake: LakePaths) -> dict[str, DataFrame]:
    """Read the gold tables from the latest complete daily run, ignoring failed and interrupted runs."""
    if not (publication := find_latest_publication(spark, lake)):
        raise FileNotFoundError(f"No daily run has published gold in {lake.gold}")
    return {
        name: read_registered_table(spark, f"{lake.gold}/daily/{publication[0]}", name)
        for name in GOLD_TABLES
    }


def _cutoff(day: date) -> datetime:
    return datetime.combine(day + timedelta(1), time())


class _DailySilver:
    """Daily silver snapshots and validation results for one dataset. Records are cleaned once for all dates."""

    def __init__(self, batches: DataFrame, dataset: str, days: list[date]):
        landed_at = col("landed_at")
        last_landed_aggs = {
            str(day): F.max(
                when(landed_at < timestamp_literal(_cutoff(day)), landed_at)
            )
            for day in days
        }
        raw_df, self._last_landed = materialize_measured(
            parse_batch_records(batches, dataset, "landed_at"), **last_landed_aggs
        )
        self._versions = materialize(
            build_version_history(raw_df, dataset, days[0], days[-1])
        )
        release_checkpoints(raw_df)
        self._contract = CONTRACTS[dataset]
        self._inspections: dict[datetime | None, ValidationResult] = {}

    def rows(self, day: date) -> DataFrame:
        return snapshot_as_of(self._versions, day)

    def fault(self, day: date) -> ValidationFailure | None:
        cutoff = _cutoff(day)
        last_landed = self._last_landed[str(day)]
        max_hours = self._contract.max_staleness_hours
        # Cache validation results by latest landing time, since the snapshot changes only when a record lands.
        if last_landed not in self._inspections:
            self._inspections[last_landed] = validate_contract(
                self.rows(day), self._contract
            )
        result = self._inspections[last_landed]
        if not result.row_count:
            return ValidationFailure("empty", ["no rows"])
        if result.issues:
            return ValidationFailure("invalid", result.issues)
        if cutoff - last_landed > timedelta(hours=max_hours):
            return ValidationFailure(
                "stale",
                [f"last landed {last_landed}, over {max_hours} hours before {cutoff}"],
            )
        return None


def _validate_and_publish(
    spark: SparkSession, silver: dict[str, _DailySilver], lake: LakePaths, day: date
) -> tuple[str, str | None]:
    """Validate each dataset's end-of-day snapshot and, if all pass, write that day's silver and gold tables."""
    for dataset in DATASETS:
        if failure := silver[dataset].fault(day):
            log.error(
                "The run for %s failed: %s",
                day,
                format_contract_error(CONTRACTS[dataset], failure.issues),
            )
            return failure.status, dataset
    tables = {dataset: silver[dataset].rows(day) for dataset in DATASETS}
    models = build_gold_models(
        write_tables(spark, tables, f"{lake.silver}/daily/{day}")
    )
    output_dir = f"{lake.gold}/daily/{day}"
    staged_versions = run_in_parallel(
        spark,
        lambda name: draft_table(models[name], f"{output_dir}/{name}"),
        GOLD_TABLES,
    )
    for staged in staged_versions.values():
        staged.commit()
    write_json(
        spark,
        f"{output_dir}/published.json",
        {name: staged.row_count for name, staged in staged_versions.items()},
    )
    return "published", None


def _count_user_list_records(pages: DataFrame) -> dict[str, int]:
    """Count the user list records that `pages` contributes to each date partition."""
    batches = build_user_list_batches(pages).filter(col("status") == "written")
    return dict(
        batches.groupBy(last_path_segment("folder"))
        .agg(sum_or_zero("record_count"))
        .collect()
    )


@releasing_stages()
def catch_up(
    files: DataFrame,
    pages: DataFrame,
    lake: LakePaths,
    start_date: date,
    end_date: date,
) -> list[DailyRunResult]:
    """Backfill daily runs from `start_date` through `end_date` in order, independent of wall-clock time.

    Each run lands that date's user lists, then cleans the (file_path, landed_at, body) files landed before the next
    midnight. A validation failure stops only that date's run. Rerunning a range retries the failed dates without
    duplicating data.
    """
    spark = files.sparkSession
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    if not days:
        return []
    batches = materialize(
        parse_files(files.filter(day_of("landed_at") <= end_date), "landed_at")
    )
    silver = run_in_parallel(
        spark, lambda dataset: _DailySilver(batches, dataset, days), DATASETS
    )
    release_checkpoints(batches)
    fetched_on = col("fetched_on")
    pages_in_range = materialize(
        pages.withColumn("fetched_on", day_of("fetched_at")).filter(
            fetched_on.between(start_date, end_date)
        )
    )
    results = []
    list_record_counts = _count_user_list_records(pages_in_range)
    for day in days:
        land_personal_lists(pages_in_range.filter(fetched_on == day), lake.bronze)
        publication = find_latest_publication(spark, lake, day)
        status = (
            ("published", None)
            if publication and publication[0] == day
            else _validate_and_publish(spark, silver, lake, day)
        )
        gold_date, row_counts = find_latest_publication(spark, lake, day) or (None, {})
        landed_count = list_record_counts.get(str(day), 0)
        results.append(
            DailyRunResult(
                day, landed_count, *status, gold_date, *map(row_counts.get, GOLD_TABLES)
            )
        )
    return results
