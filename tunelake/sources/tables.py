"""Read and write versioned Parquet tables, and export data as CSV or JSON.

A table is a directory of numbered versions. A version is committed only once its success marker exists, so readers
see the last successful write even if the next one fails. Older versions remain until a retention policy deletes them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.types import StructType

from tunelake.session import create_small_df
from tunelake.sources.folders import (
    list_child_names,
    exists,
    resolve_hadoop_path,
    read_json,
    write_json,
)

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class StagedVersion:
    """A table version written by this run that is not visible to readers until committed."""

    folder: str
    rows: DataFrame
    row_count: int

    def commit(self, **metadata: Any) -> DataFrame:
        """Commit this as the current version, recording the metadata and row count in its success marker."""
        write_json(
            self.rows.sparkSession,
            f"{self.folder}/{_SUCCESS_MARKER}",
            {"rows": self.row_count} | metadata,
        )
        return self.rows

    def discard(self) -> None:
        fs, hadoop_path = resolve_hadoop_path(self.rows.sparkSession, self.folder)
        fs.delete(hadoop_path, True)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a success marker."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}")


def read_commit_metadata(spark: SparkSession, version_path: str) -> dict[str, Any]:
    """Return the metadata recorded when a version was committed."""
    return read_json(spark, f"{version_path}/{_SUCCESS_MARKER}") or {}


def _list_version_dirs(spark: SparkSession, path: str) -> list[str]:
    return [
        f"{path}/{name}"
        for name in list_child_names(spark, path)
        if name.startswith("v") and name[1:].isdigit()
    ]


def _next_version_path(spark: SparkSession, path: str) -> str:
    latest = max(
        (int(folder.rpartition("/v")[2]) for folder in _list_version_dirs(spark, path)),
        default=0,
    )
    return f"{path}/v{latest + 1:08d}"


def list_committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of a table's committed versions, oldest first."""
    return [
        folder
        for folder in _list_version_dirs(spark, path)
        if is_committed(spark, folder)
    ]


def get_current_version(spark: SparkSession, path: str) -> str | None:
    """Return the latest committed version's path, falling back to a committed unversioned Parquet directory."""
    return next(
        (
            folder
            for folder in (*_list_version_dirs(spark, path)[::-1], path)
            if is_committed(spark, folder)
        ),
        None,
    )


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table's current version, raising `FileNotFoundError` if none has been committed."""
    if not (version_path := get_current_version(spark, path)):
        raise FileNotFoundError(f"No committed table at {path}")
    return spark.read.schema(schema).parquet(version_path)


def read_optional_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table's current version, or return an empty DataFrame if none has been committed."""
    version_path = get_current_version(spark, path)
    return (
        spark.read.schema(schema).parquet(version_path)
        if version_path
        else create_small_df(spark, [], schema)
    )


def draft_table(
    df: DataFrame, path: str, partition_col: str | None = None
) -> StagedVersion:
    """Write the next version of a table without committing it, so that it can be validated first."""
    spark = df.sparkSession
    observation = Observation()
    version_path = _next_version_path(spark, path)
    # Rebalance to avoid small files in each partition while still splitting skewed partitions.
    output_df = df.hint("rebalance", partition_col) if partition_col else df
    writer = output_df.observe(observation, count("*").alias("rows")).write
    writer.option(_SUCCESS_MARKER_OPTION, "false").parquet(
        version_path, partitionBy=partition_col
    )
    return StagedVersion(
        version_path,
        spark.read.schema(df.schema).parquet(version_path),
        observation.get["rows"],
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically replace a table and return the committed data."""
    return draft_table(df, path).commit()


def _export(df: DataFrame, path: str, file_format: str, **options: Any) -> str:
    version_path = _next_version_path(df.sparkSession, path)
    df.write.option(_SUCCESS_MARKER_OPTION, "false").save(
        version_path, file_format, **options
    )
    write_json(
        df.sparkSession, f"{version_path}/{_SUCCESS_MARKER}", {"format": file_format}
    )
    return version_path


def write_csv(df: DataFrame, path: str) -> str:
    """Commit the next version of a CSV export, with a header and whitespace preserved, and return its path."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    return _export(df, path, "csv", header=True, escape='"', **whitespace_options)


def write_json_lines(df: DataFrame, path: str) -> str:
    """Commit the next version of a JSON Lines export, with ISO timestamps and explicit nulls, and return its path."""
    return _export(
        df,
        path,
        "json",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss",
        ignoreNullFields=False,
    )


def read_incremental_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table that is committed per file or partition, or return an empty DataFrame if the path is missing."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_small_df(spark, [], schema)
    )


def replace_partitions(
    df: DataFrame, path: str, partition_col: str, should_replace: Callable[[str], bool]
) -> None:
    """Overwrite partitions whose string value satisfies `should_replace`, truncating those with no rows in `df`.

    Spark stages all new partitions before overwriting any, and an interrupted run is safe to retry.
    """
    observation = Observation()
    partition_values = collect_set(col(partition_col).cast("string")).alias("values")
    writer = (
        df.hint("rebalance", partition_col).observe(observation, partition_values).write
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partition_col
    )
    for name in list_child_names(df.sparkSession, path):
        column, _, value = name.partition("=")
        if (
            column == partition_col
            and should_replace(value)
            and value not in observation.get["values"]
        ):
            df.drop(partition_col).limit(0).write.parquet(f"{path}/{name}", "overwrite")
