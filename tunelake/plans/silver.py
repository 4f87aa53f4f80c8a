"""Jobs that build and maintain the silver tables."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, lit

from tunelake.functions.times import day_of
from tunelake.operators import silver
from tunelake.operators.ranking import SortOrder
from tunelake.operators.validation import format_contract_error, validate_contract
from tunelake.registry import CONTRACTS
from tunelake.session import run_in_parallel, materialize, releasing_stages
from tunelake.sources.bronze import parse_batch_records, read_batches
from tunelake.sources.inputs import DATASETS
from tunelake.sources.tables import (
    draft_table,
    read_incremental_table,
    read_optional_table,
    replace_partitions,
    write_table,
)

log = logging.getLogger(__name__)


class SilverResult(NamedTuple):
    """Load result for a dataset. `status` is written, skipped (no raw records), failed or not_run (after a failure)."""

    dataset: str
    status: str
    raw_count: int | None = None
    row_count: int | None = None
    invalid_rows: int | None = None


def report_incomplete_features(raw_df: DataFrame) -> int:
    """Return the number of audio feature records dropped for a missing core measure, logging a warning if any."""
    dropped_count = raw_df.filter(silver.is_incomplete("audio_features")).count()
    if dropped_count:
        log.warning(
            "Dropped %d audio feature records without %s",
            dropped_count,
            " or ".join(silver.CORE_MEASURES),
        )
    return dropped_count


@releasing_stages()
def bronze_to_silver(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    order: SortOrder = silver.FILE_ORDER,
) -> list[SilverResult]:
    """Clean and deduplicate bronze data into the three silver tables, keeping each id's first record in `order`.

    Datasets are staged and validated in parallel but committed sequentially. The first dataset to fail
    validation leaves its existing table unchanged and stops the run, as does a failed write.
    """
    batches = read_batches(spark, bronze_dir)
    raw_counts = dict(
        batches.groupBy("dataset").agg(F.sum(array_size("elements"))).collect()
    )

    def stage_and_validate(dataset: str):
        raw_df = parse_batch_records(batches, dataset)
        if dataset == "audio_features":
            report_incomplete_features(raw_df)
        staged_version = draft_table(
            silver.CLEANERS[dataset](raw_df, order), f"{silver_dir}/{dataset}"
        )
        return staged_version, validate_contract(
            staged_version.rows, CONTRACTS[dataset]
        )

    staged_datasets = run_in_parallel(
        spark,
        stage_and_validate,
        [dataset for dataset in DATASETS if raw_counts.get(dataset)],
    )
    results = []
    for dataset in DATASETS:
        if any(result.status == "failed" for result in results):
            results.append(SilverResult(dataset, "not_run"))
        elif dataset not in staged_datasets:
            log.warning("No bronze records for %s", dataset)
            results.append(SilverResult(dataset, "skipped", 0, 0, 0))
        else:
            _, validation = staged_datasets[dataset]
            if validation.issues:
                log.error(format_contract_error(CONTRACTS[dataset], validation.issues))
            status = "failed" if validation.issues else "written"
            results.append(
                SilverResult(
                    dataset,
                    status,
                    raw_counts[dataset],
                    validation.row_count,
                    validation.invalid_rows,
                )
            )
    valid_datasets = {
        result.dataset for result in results if result.status == "written"
    }
    for dataset, (staged_version, _) in staged_datasets.items():
        if dataset in valid_datasets:
            staged_version.commit()
        else:
            staged_version.discard()
    return results


def load_daily(
    raw_df: DataFrame,
    dataset: str,
    path: str,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Overwrite a dataset's daily partitions from `first` to `last`, and return the full table. Idempotent.

    Partitions in the range that no longer have any rows are cleared; those outside it are unchanged.
    """
    daily_df = silver.clean_by_day(
        raw_df.filter(day_of("landed_at").between(first.isoformat(), last.isoformat())),
        dataset,
    )
    replace_partitions(
        daily_df,
        path,
        "logical_date",
        lambda day: first.isoformat() <= day <= last.isoformat(),
    )
    return read_incremental_table(
        raw_df.sparkSession, path, daily_df.schema.toNullable().toDDL()
    ).select(*daily_df.columns)


def upsert_tracks(updates: DataFrame, path: str) -> DataFrame:
    """Upsert cleaned tracks into a versioned table, and return it with each row's `change_type`.

    Existing rows are only filtered by the incoming ids, so a small batch of updates does not shuffle them.
    """
    existing = read_optional_table(
        updates.sparkSession, path, CONTRACTS["tracks"].schema
    )
    existing_keys = existing.select("track_id", lit("replaced").alias("change_type"))
    changes = materialize(
        updates.join(existing_keys, "track_id", "left").fillna(
            {"change_type": "inserted"}
        )
    )
    merged = write_table(
        existing.join(changes, "track_id", "left_anti").unionByName(
            changes.drop("change_type")
        ),
        path,
    )
    counts = dict(changes.groupBy("change_type").count().collect())
    log.info(
        "Tracks upserted: %d inserted, %d replaced",
        counts.get("inserted", 0),
        counts.get("replaced", 0),
    )
    return merged.join(
        changes.select("track_id", "change_type"), "track_id", "left"
    ).fillna({"change_type": "kept"})
