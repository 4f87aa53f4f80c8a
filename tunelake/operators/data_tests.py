"""Declarative uniqueness, not-null and range tests for the staging and gold models."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    try_divide,
)

from tunelake.functions.scalars import sum_or_zero
from tunelake.operators.ranking import union_all
from tunelake.operators.silver import CORE_MEASURES

PASS_RATE_TARGET = 0.9


@dataclass(frozen=True)
class ModelTests:
    """A model's unique, non-null key, other non-null columns and accepted ranges. Nulls pass range tests."""

    key: str
    not_null: tuple[str, ...] = ()
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)

    def row_tests(self) -> list[tuple[str, str, str]]:
        """Return (column, test name, SQL failure condition) for each row-level test."""
        null_tests = [
            (name, "not_null", f"{name} IS NULL") for name in (self.key, *self.not_null)
        ]
        range_tests = [
            (name, "accepted_range", f"{name} NOT BETWEEN {low} AND {high}")
            for name, (low, high) in self.ranges.items()
        ]
        return null_tests + range_tests


_CORE_RANGES = dict.fromkeys(CORE_MEASURES, (0, 1))

MODEL_TESTS = {
    "stg_silver_tracks": ModelTests("track_id", ("name",)),
    "stg_silver_artists": ModelTests("artist_id", ("artist_name", "primary_genre")),
    "stg_silver_audio_features": ModelTests("track_id", CORE_MEASURES, _CORE_RANGES),
    "dim_tracks": ModelTests(
        "track_id",
        ("name", "primary_genre", "composite_popularity"),
        {"track_popularity": (0, 100), "composite_popularity": (0, 1)},
    ),
    "dim_artists": ModelTests(
        "artist_id", ("artist_name", "primary_genre"), {"popularity": (0, 100)}
    ),
    "fact_audio_features": ModelTests(
        "track_id", ("primary_artist_id", "album_id", *CORE_MEASURES), _CORE_RANGES
    ),
}


def _outcome_struct(column_name: str, test_name: str, failures: Column) -> Column:
    return struct(
        lit(column_name).alias("column_name"),
        lit(test_name).alias("test_name"),
        failures.alias("failures"),
    )


def _profile_model(model: str, df: DataFrame, tests: ModelTests) -> DataFrame:
    """Return one row with a model's test results and cell counts, using one scan and one shuffle by key."""
    row_tests = tests.row_tests()
    count_exprs = {
        "row_count": "count(*)",
        "filled_cells": " + ".join(f"count({name})" for name in df.columns),
        "invalid_rows": f"count_if({' OR '.join(condition for _, _, condition in row_tests)})",
    }
    failure_exprs = {
        f"{test}_{name}": f"count_if({condition})"
        for name, test, condition in row_tests
    }
    per_key_df = df.groupBy(tests.key).agg(
        *(
            expr(f"{sql} AS {name}")
            for name, sql in (count_exprs | failure_exprs).items()
        )
    )
    duplicate_key_count = count_if(isnotnull(tests.key) & (col("row_count") > 1))
    outcomes = [
        _outcome_struct(name, test, sum_or_zero(f"{test}_{name}"))
        for name, test, _ in row_tests
    ]
    return per_key_df.agg(
        lit(model).alias("model"),
        lit(len(df.columns)).alias("column_count"),
        array(
            _outcome_struct(tests.key, "unique", duplicate_key_count), *outcomes
        ).alias("outcomes"),
        *(sum_or_zero(name).alias(name) for name in count_exprs),
    )


def _profile_models(models: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        _profile_model(name, df, MODEL_TESTS[name]) for name, df in models.items()
    ).withColumns(
        {
            "tests": size("outcomes"),
            "failed_tests": size(
                F.filter("outcomes", lambda test: test["failures"] > 0)
            ),
        }
    )


def run_data_tests(models: dict[str, DataFrame]) -> DataFrame:
    """Run the tests declared for the given models and return one row per test."""
    return (
        _profile_models(models)
        .select("model", inline("outcomes"))
        .withColumn("passed", col("failures") == 0)
    )


def summarize_data_tests(models: dict[str, DataFrame]) -> DataFrame:
    """Return one row per model with its row count and number of failed tests."""
    return _profile_models(models).selectExpr(
        "model", "row_count", "tests", "failed_tests", "failed_tests = 0 AS passed"
    )


def quality_kpis(models: dict[str, DataFrame]) -> DataFrame:
    """Compute completeness (non-null cells), validity (valid rows) and test pass rate for each model."""
    row_count = col("row_count")
    pass_rate = (col("tests") - col("failed_tests")) / col("tests")
    return _profile_models(models).select(
        col("model").alias("table_name"),
        row_count,
        try_divide("filled_cells", row_count * col("column_count")).alias(
            "completeness"
        ),
        try_divide(row_count - col("invalid_rows"), row_count).alias("validity"),
        pass_rate.alias("test_pass_rate"),
        (pass_rate >= PASS_RATE_TARGET).alias("meets_target"),
    )
