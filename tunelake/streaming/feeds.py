"""Streaming sources for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tunelake.session import new_scratch_path
from tunelake.sources.inputs import INPUT_SCHEMAS, read_input

ARRIVAL_COLUMNS = ("landed_at", "fetched_at", "requested_at", "ended_at")


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using the input table's declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "recursiveFileLookup", "true"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def count_input_splits(df: DataFrame) -> int:
    """Return the number of scan tasks for a stored table, as a proxy for its size."""
    return max(1, df.rdd.getNumPartitions())


def replay_as_stream(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table in micro-batches, from files range-partitioned by arrival time."""
    replay_path = new_scratch_path(spark, "replay")
    df = read_input(spark, data_dir, table)
    arrival_col = next(name for name in ARRIVAL_COLUMNS if name in df.columns)
    files_per_batch = count_input_splits(df)
    # Include a row hash to avoid skew when many rows share an arrival timestamp.
    df.repartitionByRange(
        num_batches * files_per_batch, arrival_col, xxhash64(*df.columns)
    ).write.parquet(replay_path)
    return read_file_stream(spark, replay_path, table, files_per_batch)
