"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunelake.sources.inputs import INPUT_SCHEMAS

NOON = datetime(2025, 4, 1, 12)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def make_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the input table's schema. Omitted fields are null."""
    schema = StructType.fromDDL(INPUT_SCHEMAS[table])
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def make_bronze_df(spark: SparkSession, dataset: str, records: list[dict]) -> DataFrame:
    """Create a bronze DataFrame from raw records. Source metadata defaults to a single batch file."""
    rows = [
        {"file_path": "a.json", "pos": pos, "landed_at": NOON} | record
        for pos, record in enumerate(records)
    ]
    return make_input_df(spark, f"bronze_{dataset}", rows)


def track(track_id: str | None, artist_id: str = "a1", **overrides) -> dict:
    album = {"id": "album", "name": "Album", "release_date": "2020"}
    return {
        "id": track_id,
        "name": "Song",
        "popularity": 50,
        "artists": [{"id": artist_id}],
        "album": album,
    } | overrides


def artist(artist_id: str | None, **overrides) -> dict:
    return {
        "id": artist_id,
        "name": "Band",
        "popularity": 40,
        "genres": ["rock"],
    } | overrides


def measures(track_id: str | None, **overrides) -> dict:
    return {
        "id": track_id,
        "danceability": 0.5,
        "energy": 0.5,
        "tempo": 100.0,
    } | overrides


def with_task_failure(df: DataFrame) -> DataFrame:
    """Inject an error that fails any task attempting to write the DataFrame's rows."""
    return df.repartition(2).where(
        "assert_true(spark_partition_id() < 0, 'disk full') IS NULL"
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows that tasks read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )


def _sort_key(row: dict) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order. The non-float columns must uniquely identify each row."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[column], expected_row[column], tolerance)
            for column in expected_row
        ), f"{actual_row} != {expected_row}"
