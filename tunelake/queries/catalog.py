"""Queries for the silver and gold tables and the jobs that write them."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tunelake.operators import gold, silver
from tunelake.operators.ranking import union_all
from tunelake.plans import gold as gold_jobs
from tunelake.plans import silver as silver_jobs
from tunelake.plans.daily import catch_up
from tunelake.plans.refresh import LakePaths, refresh_catalog
from tunelake.queries.ingestion import restore_bronze, restore_manifest
from tunelake.registry import CONTRACTS
from tunelake.session import run_in_parallel, new_scratch_path, create_small_df
from tunelake.sources.bronze import parse_batch_records, parse_files
from tunelake.sources.inputs import DATASETS, read_input
from tunelake.sources.tables import write_table

__all__ = [
    "silver_tracks",
    "silver_audio_features",
    "silver_artists",
    "dim_tracks",
    "dim_artists",
    "dim_artists_imputed",
    "fact_audio_features",
    "fact_audio_features_with_orphans",
    "bronze_to_silver",
    "silver_to_gold",
    "silver_to_gold_gated",
    "catalog_refresh",
    "daily_catchup",
    "daily_partitions_to_gold",
    "upsert_silver_tracks",
    "publish_gold_tables",
]


def read_bronze_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        dataset: read_input(spark, data_dir, f"bronze_{dataset}")
        for dataset in DATASETS
    }


def build_silver_table(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return silver.CLEANERS[dataset](read_input(spark, data_dir, f"bronze_{dataset}"))


def build_silver_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        dataset: build_silver_table(spark, data_dir, dataset) for dataset in DATASETS
    }


def build_gold_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return gold.build_gold_models(build_silver_tables(spark, data_dir))


def _write_silver(spark: SparkSession, data_dir: str) -> str:
    silver_dir = new_scratch_path(spark, "silver")
    gold_jobs.write_tables(spark, build_silver_tables(spark, data_dir), silver_dir)
    return silver_dir


def silver_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned, flattened row per track."""
    return build_silver_table(spark, data_dir, "tracks")


def silver_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of audio features per track, scaled to [0, 1]."""
    raw_df = read_input(spark, data_dir, "bronze_audio_features")
    silver_jobs.report_incomplete_features(raw_df)
    return silver.clean_audio_features(raw_df)


def silver_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per artist, with a broad genre category."""
    return build_silver_table(spark, data_dir, "artists")


def dim_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the track dimension, with genre and composite popularity."""
    return gold.dim_tracks(
        silver_tracks(spark, data_dir), silver_artists(spark, data_dir)
    )


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension."""
    return gold.dim_artists(silver_artists(spark, data_dir))


def dim_artists_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension, imputing missing popularity with the median."""
    return gold.dim_artists_imputed(silver_artists(spark, data_dir))


def fact_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of scaled audio features for known tracks, with artist and album keys."""
    return gold.fact_audio_features(
        build_silver_table(spark, data_dir, "audio_features"),
        silver_tracks(spark, data_dir),
    )


def fact_audio_features_with_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audio feature fact table, including orphan rows with no matching track yet."""
    features = build_silver_table(spark, data_dir, "audio_features")
    return gold.fact_audio_features_with_orphans(
        features, silver_tracks(spark, data_dir)
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw batch files into validated silver tables, and report the result per dataset."""
    results = silver_jobs.bronze_to_silver(
        spark, restore_bronze(spark, data_dir), new_scratch_path(spark, "silver")
    )
    schema = "dataset string, status string, raw_count bigint, row_count bigint, invalid_rows bigint"
    return create_small_df(spark, results, schema)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from persisted silver tables, and report data test results per model."""
    results = gold_jobs.silver_to_gold(
        spark, _write_silver(spark, data_dir), new_scratch_path(spark, "gold")
    )
    return create_small_df(
        spark,
        results,
        "model string, row_count bigint, tests int, failed_tests int, passed boolean",
    )


def silver_to_gold_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold layer with a quality gate per table, and report each gate's result."""
    results = gold_jobs.silver_to_gold_gated(
        spark, _write_silver(spark, data_dir), new_scratch_path(spark, "gold")
    )
    schema = "table_name string, row_count bigint, null_count bigint, duplicate_count bigint, written boolean"
    return create_small_df(spark, results, schema)


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest, silver, gold and test stages, and report the results of each."""
    restored_paths = {
        "bronze": restore_bronze(spark, data_dir),
        "manifest": restore_manifest(spark, data_dir).path,
    }
    lake = replace(LakePaths.under(new_scratch_path(spark, "lake")), **restored_paths)
    pages, responses = (
        read_input(spark, data_dir, name)
        for name in ("source_pages", "provider_responses")
    )
    results = refresh_catalog(pages, responses, lake, run_id="refresh")
    return create_small_df(
        spark, results, "stage string, dataset string, status string, row_count bigint"
    )


def daily_catchup(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 4, 26),
    last: date = date(2025, 5, 2),
) -> DataFrame:
    """Backfill a date range and report each daily run, publishing gold only when silver is valid and fresh."""
    files, pages = (
        read_input(spark, data_dir, name) for name in ("bronze_files", "source_pages")
    )
    schema = (
        "logical_date date, list_records bigint, status string, failed_dataset string, "
        "gold_date date, gold_tracks bigint, gold_artists bigint, gold_facts bigint"
    )
    return create_small_df(
        spark,
        catch_up(
            files, pages, LakePaths.under(new_scratch_path(spark, "lake")), first, last
        ),
        schema,
    )


def daily_partitions_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from daily silver partitions, and return each track's deduplicated record and source row count."""
    bronze = read_bronze_tables(spark, data_dir)
    silver_dir = new_scratch_path(spark, "silver")
    daily_tables = run_in_parallel(
        spark,
        lambda name: silver_jobs.load_daily(bronze[name], name, f"{silver_dir}/{name}"),
        bronze,
    )
    gold_tables = gold_jobs.daily_silver_to_gold(
        spark, daily_tables, new_scratch_path(spark, "gold")
    )
    track_columns = [
        "name",
        "track_popularity",
        "primary_artist_id",
        "album_id",
        "primary_genre",
        "composite_popularity",
    ]
    fact_aggs = count("*").alias("fact_rows"), F.max("tempo").alias("tempo")
    facts = gold_tables["fact_audio_features"].groupBy("track_id").agg(*fact_aggs)
    tracks = (
        gold_tables["dim_tracks"]
        .select("track_id", *track_columns)
        .join(gold.summarize_track_versions(daily_tables["tracks"]), "track_id")
    )
    return tracks.join(facts, "track_id", "left").fillna({"fact_rows": 0})


def upsert_silver_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tracks from the raw batch files into the silver table, and return the merged table."""
    table_path = new_scratch_path(spark, "tracks")
    write_table(silver_tracks(spark, data_dir), table_path)
    files = read_input(spark, data_dir, "bronze_files").filter(
        col("file_path").startswith("tracks/")
    )
    return silver_jobs.upsert_tracks(
        silver.clean_tracks(parse_batch_records(parse_files(files), "tracks")),
        table_path,
    )


def publish_gold_tables(
    spark: SparkSession, data_dir: str, target: str = "tables", schema: str = "gold"
) -> DataFrame:
    """Publish the gold models as named tables, and return each table's row, distinct key and column counts."""
    published = gold_jobs.publish_models(
        spark,
        build_gold_tables(spark, data_dir),
        new_scratch_path(spark, "gold"),
        target,
        schema,
    )
    return union_all(
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(CONTRACTS[name].key).alias("distinct_keys"),
            lit(len(table.columns)).alias("column_count"),
        )
        for name, table in published.items()
    )
