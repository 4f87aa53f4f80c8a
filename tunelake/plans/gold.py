"""Build, test and publish the gold tables."""

from __future__ import annotations

import logging
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, isnotnull, lit

from tunelake.functions.times import day_of
from tunelake.operators import gold, listening
from tunelake.operators.data_tests import summarize_data_tests
from tunelake.operators.joins import join_dimension
from tunelake.operators.quality import get_quality_issues, build_quality_metrics
from tunelake.operators.ranking import keep_last
from tunelake.registry import CONTRACTS, GOLD_TABLES
from tunelake.session import run_in_parallel, materialize_with_count, releasing_stages
from tunelake.sources.folders import qualified_path, write_json
from tunelake.sources.inputs import DATASETS
from tunelake.sources.tables import (
    get_current_version,
    draft_table,
    read_optional_table,
    read_table,
)

log = logging.getLogger(__name__)

TARGETS = ("folders", "tables")
# Truncating preserves a table's grants and indexes; numPartitions limits concurrent connections.
JDBC_OPTIONS = {"truncate": "true", "numPartitions": "16", "batchsize": "10000"}
# Required columns for each gold table's quality gate, with the primary key first.
QUALITY_GATE_COLUMNS = {
    "dim_tracks": ("track_id", "name", "composite_popularity"),
    "dim_artists": ("artist_id", "artist_name"),
    "fact_audio_features": ("track_id", "danceability", "energy"),
}


class ModelTestResult(NamedTuple):
    model: str
    row_count: int
    tests: int
    failed_tests: int
    passed: bool


class QualityGateResult(NamedTuple):
    table_name: str
    row_count: int
    null_count: int
    duplicate_count: int
    written: bool


def read_registered_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a silver or gold table with its registered schema. Raise an error if the table is missing."""
    return read_table(spark, f"{base_dir}/{name}", CONTRACTS[name].schema)


def read_silver(spark: SparkSession, silver_dir: str) -> dict[str, DataFrame]:
    return {name: read_registered_table(spark, silver_dir, name) for name in DATASETS}


def write_tables(
    spark: SparkSession, tables: dict[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the tables, committing only after all are staged successfully, and return the committed tables."""
    staged_versions = run_in_parallel(
        spark, lambda name: draft_table(tables[name], f"{output_dir}/{name}"), tables
    )
    return {name: staged.commit() for name, staged in staged_versions.items()}


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _validate_schema_name(schema: str) -> None:
    if not re.fullmatch(r"\w+", schema, re.ASCII):
        raise ValueError(f"Not a schema name: {schema!r}")


def publish_models(
    spark: SparkSession,
    models: dict[str, DataFrame],
    gold_dir: str,
    target: str = "folders",
    schema: str = "gold",
) -> dict[str, DataFrame]:
    """Overwrite the models in `gold_dir`. The "tables" target also registers them in the catalog under `schema`."""
    if target not in TARGETS:
        raise ValueError(
            f"Unknown target {target!r}; choose one of {', '.join(TARGETS)}"
        )
    if target == "folders":
        return write_tables(spark, models, gold_dir)
    _validate_schema_name(schema)
    gold_tables = write_tables(spark, models, gold_dir)
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {_quote_sql_string(qualified_path(spark, gold_dir))}"
    )
    for name, df in gold_tables.items():
        table = f"`{schema}`.{name}"
        location = qualified_path(
            spark, get_current_version(spark, f"{gold_dir}/{name}")
        )
        if spark.catalog.tableExists(table) and spark.table(table).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_sql_string(location)}")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.catalog.createTable(table, location, "parquet", df.schema)
    return {name: spark.table(f"`{schema}`.{name}") for name in gold_tables}


def export_to_database(
    spark: SparkSession, gold_dir: str, url: str, schema: str = "gold", **options: str
) -> None:
    """Overwrite the gold tables in a warehouse database over JDBC. `options` are passed to Spark's JDBC writer."""
    _validate_schema_name(schema)
    gold_tables = {
        name: read_registered_table(spark, gold_dir, name) for name in GOLD_TABLES
    }
    for name, df in gold_tables.items():
        df.write.jdbc(url, f"{schema}.{name}", "overwrite", JDBC_OPTIONS | options)


def build_gold(
    spark: SparkSession, silver_dir: str, gold_dir: str, target: str = "folders"
) -> dict[str, DataFrame]:
    return publish_models(
        spark, gold.build_gold_models(read_silver(spark, silver_dir)), gold_dir, target
    )


def run_model_tests(
    spark: SparkSession, silver_dir: str, gold_dir: str
) -> list[ModelTestResult]:
    """Run the declared data tests on the stored staging and gold models."""
    gold_tables = {
        name: read_registered_table(spark, gold_dir, name) for name in GOLD_TABLES
    }
    summary = summarize_data_tests(
        gold.build_staging_views(read_silver(spark, silver_dir)) | gold_tables
    )
    results = [ModelTestResult(*row) for row in summary.collect()]
    if failed_models := [result.model for result in results if not result.passed]:
        log.error("Gold run failed: data tests fail on %s", ", ".join(failed_models))
    return results


def silver_to_gold(
    spark: SparkSession, silver_dir: str, gold_dir: str, target: str = "folders"
) -> list[ModelTestResult]:
    """Build the star schema, then test the written tables. Test failures do not roll back the writes."""
    build_gold(spark, silver_dir, gold_dir, target)
    return run_model_tests(spark, silver_dir, gold_dir)


def silver_to_gold_gated(
    spark: SparkSession, silver_dir: str, gold_dir: str
) -> list[QualityGateResult]:
    """Build and commit the gold tables that have silver data, stopping at the first to fail its quality gate."""
    tracks, features, artists = (
        read_optional_table(spark, f"{silver_dir}/{name}", CONTRACTS[name].schema)
        for name in DATASETS
    )
    models = {
        "dim_tracks": gold.dim_tracks(tracks, artists),
        "dim_artists": gold.dim_artists(artists),
        "fact_audio_features": gold.fact_audio_features_with_orphans(
            features, tracks
        ).drop("has_track"),
    }

    def stage_with_metrics(name: str):
        staged = draft_table(models[name], f"{gold_dir}/{name}")
        required_cols = QUALITY_GATE_COLUMNS[name]
        return (
            staged,
            staged.rows.agg(
                *build_quality_metrics(staged.rows, required_cols, required_cols[:1])
            ).first(),
        )

    results = []
    pending = run_in_parallel(spark, stage_with_metrics, models)
    for name, (staged, metrics) in list(pending.items()):
        if not metrics.row_count:
            log.warning("Skipping %s: its silver table is absent or empty", name)
            if name == "dim_tracks":
                break
            continue
        issues = get_quality_issues(metrics)
        results.append(
            QualityGateResult(
                name,
                metrics.row_count,
                metrics.null_cells,
                metrics.duplicate_count,
                not issues,
            )
        )
        if issues:
            log.error("%s not written: %s", name, ", ".join(issues))
            break
        staged.commit()
        del pending[name]
    for staged, _ in pending.values():
        staged.discard()
    return results


@releasing_stages()
def daily_silver_to_gold(
    spark: SparkSession, daily_tables: dict[str, DataFrame], gold_dir: str
) -> dict[str, DataFrame]:
    """Rebuild the gold tables from daily silver tables, keeping the latest row for each ID."""

    def get_latest_records(dataset: str) -> DataFrame:
        latest_records = keep_last(
            daily_tables[dataset], [CONTRACTS[dataset].key], ["logical_date"]
        )
        deduplicated, count = materialize_with_count(
            latest_records.drop("logical_date")
        )
        log.info(
            "%s: %d duplicates found and removed, %d rows kept",
            dataset,
            daily_tables[dataset].count() - count,
            count,
        )
        return deduplicated

    return write_tables(
        spark,
        gold.build_gold_models(
            run_in_parallel(spark, get_latest_records, daily_tables)
        ),
        gold_dir,
    )


def build_listening_fact(history: DataFrame, tracks: DataFrame, path: str) -> DataFrame:
    """Overwrite the listening fact table, partitioned by play date, and log dropped-row counts from the same pass."""
    observation = Observation()
    is_valid = listening.is_valid_play()
    is_matched = isnotnull("known")
    conditions = {
        "invalid": ~is_valid,
        "unmatched": is_valid & ~is_matched,
        "accepted": is_valid & is_matched,
    }
    joined = join_dimension(
        history, tracks.select("track_id", lit(True).alias("known")), "track_id", "left"
    )
    observed = joined.observe(
        observation,
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    plays = listening.latest_deliveries(observed.filter(conditions["accepted"])).select(
        *listening.PLAY_COLUMNS
    )
    staged = draft_table(
        plays.withColumn("play_date", day_of("played_at")), path, "play_date"
    )
    if staged.row_count:
        dropped_counts = (
            observation.get["invalid"],
            observation.get["unmatched"],
            observation.get["accepted"] - staged.row_count,
        )
        log.info(
            "Plays left out: %d invalid, %d unmatched, %d duplicates", *dropped_counts
        )
    else:
        log.warning("All plays were left out as invalid or unmatched")
    return staged.commit().drop("play_date")


def publish_schemas(spark: SparkSession, output_dir: str) -> None:
    """Write every registered contract as a JSON Schema document at `<layer>/<name>/<version>.json`."""
    for contract in CONTRACTS.values():
        write_json(
            spark,
            f"{output_dir}/{contract.dataset}/{contract.version}.json",
            contract.json_schema(),
        )
