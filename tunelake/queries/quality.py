"""Queries for data quality, contracts and schema drift."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tunelake.operators import (
    data_tests,
    distributions,
    gold,
    quality,
    schema_changes,
    silver,
    validation,
)
from tunelake.operators.ranking import union_all
from tunelake.plans.gold import publish_schemas
from tunelake.queries import AS_OF, catalog
from tunelake.registry import CONTRACTS
from tunelake.session import materialize_all, new_scratch_path
from tunelake.sources.bronze import batch_elements, parse_files
from tunelake.sources.inputs import read_input

__all__ = [
    "quality_report",
    "validate_silver_contracts",
    "violation_sources",
    "contract_status",
    "model_data_tests",
    "gold_quality_kpis",
    "gold_key_coverage",
    "audio_range_warnings",
    "cleaning_metrics",
    "bronze_field_drift",
    "registry_schema_drift",
    "schema_compatibility",
    "feature_histogram",
    "feature_quantiles_approx",
]

# Columns that must be non-null in each dataset, in addition to its key.
REQUIRED_COLUMNS = {
    "tracks": ("name", "popularity"),
    "audio_features": silver.CORE_MEASURES,
    "artists": ("name", "popularity"),
}


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing values and duplicate keys in each dataset, before and after cleaning."""
    reports = []
    for dataset, raw_df in catalog.read_bronze_tables(spark, data_dir).items():
        layers = [
            ("bronze", raw_df, "id"),
            ("silver", silver.CLEANERS[dataset](raw_df), CONTRACTS[dataset].key),
        ]
        for layer, df, key in layers:
            reports.append(
                quality.quality_report(
                    df, f"{layer}_{dataset}", [key, *REQUIRED_COLUMNS[dataset]], [key]
                )
            )
    return union_all(reports).drop("missing_names")


def validate_silver_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every silver value that violates its dataset's contract."""
    tables = catalog.build_silver_tables(spark, data_dir)
    return union_all(
        validation.find_violations(table, CONTRACTS[name])
        for name, table in tables.items()
    )


def violation_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace silver contract violations back to their bronze source files."""
    bronze = catalog.read_bronze_tables(spark, data_dir)
    return union_all(
        validation.violation_sources(raw_df, CONTRACTS[name])
        for name, raw_df in bronze.items()
    )


def contract_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report whether each silver dataset is valid and fresh."""
    return union_all(
        validation.contract_status(
            silver.CLEANERS[name](raw_df), raw_df, CONTRACTS[name], as_of
        )
        for name, raw_df in catalog.read_bronze_tables(spark, data_dir).items()
    )


def model_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data tests declared for the staging and gold models, and return each result."""
    tables = materialize_all(spark, catalog.build_silver_tables(spark, data_dir))
    return data_tests.run_data_tests(
        gold.build_staging_views(tables) | gold.build_gold_models(tables)
    )


def gold_quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, completeness, validity and test pass rate of each gold table."""
    return data_tests.quality_kpis(
        gold.build_gold_models(
            materialize_all(spark, catalog.build_silver_tables(spark, data_dir))
        )
    )


def gold_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute foreign key coverage across tracks, artists, audio features and plays."""
    tables = catalog.build_silver_tables(spark, data_dir)
    tracks = tables["tracks"]
    artists = tables["artists"]
    features = tables["audio_features"]
    relationships = [
        ("track_to_artist", tracks, "primary_artist_id", artists, "artist_id"),
        (
            "fact_to_artist",
            gold.fact_audio_features(features, tracks),
            "primary_artist_id",
            artists,
            "artist_id",
        ),
        ("features_to_track", features, "track_id", tracks, "track_id"),
        (
            "play_to_track",
            read_input(spark, data_dir, "listening_history"),
            "track_id",
            tracks,
            "track_id",
        ),
    ]
    return union_all(
        quality.compute_foreign_key_coverage(*relationship)
        for relationship in relationships
    )


def audio_range_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the out-of-range raw values that are clipped during cleaning, per audio feature."""
    return silver.compute_range_warnings(
        read_input(spark, data_dir, "bronze_audio_features")
    )


def cleaning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records dropped, deduplicated and retained during cleaning, per dataset and day."""
    return union_all(
        silver.cleaning_metrics(raw_df, name)
        for name, raw_df in catalog.read_bronze_tables(spark, data_dir).items()
    )


def bronze_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fields that the source has added to or removed from its raw records."""
    return schema_changes.detect_raw_field_drift(
        batch_elements(parse_files(read_input(spark, data_dir, "bronze_files")))
    )


def registry_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the registered schemas, and report where each workspace's tables have drifted from them."""
    publish_schemas(spark, new_scratch_path(spark, "schemas"))
    return schema_changes.detect_registry_drift(
        read_input(spark, data_dir, "task_runs")
    )


def schema_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """List breaking and non-breaking schema changes between consecutive runs."""
    return schema_changes.build_schema_changelog(
        read_input(spark, data_dir, "task_runs")
    )


def feature_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute a histogram of each scaled audio feature."""
    return distributions.feature_histogram(
        catalog.fact_audio_features(spark, data_dir), bins
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each audio feature per genre."""
    tables = catalog.build_gold_tables(spark, data_dir)
    return distributions.feature_quantiles(
        tables["fact_audio_features"], tables["dim_tracks"]
    )
