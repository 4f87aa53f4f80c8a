"""DataFrame transformations shared by several operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    desc,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    shiftrightunsigned,
    xxhash64,
)

from tunelake.llm.arrays import iter_chunk_slices
from tunelake.operators.ranking import top_n_per_group
from tunelake.session import materialize_measured, create_small_df, temporary_settings

T = TypeVar("T")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Number of sampling levels per halving of the sample size.
_SAMPLE_STEPS = 16
# Minimum size counted for a sampled row, so that a byte limit also bounds the row count.
_MIN_ROW_BYTES = 64


class BroadcastModel(Generic[T]):
    """A size-bounded model, pickled with its class and broadcast once to each executor."""

    def __init__(self, spark: SparkSession, model: T):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def load(self) -> T:
        return cloudpickle.loads(self._pickled.value)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def apply_to_texts(
    spark: SparkSession,
    model: T,
    func: Callable[[T, pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Return a column that evaluates `func(model, texts)` on chunks of the `text` column."""
    use_small_batches(spark)
    broadcast_model = BroadcastModel(spark, model)

    def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = broadcast_model.load()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    func(local_model, texts[chunk_slice])
                    for chunk_slice in iter_chunk_slices(texts)
                ]
            )

    return arrow_udf(apply_model, result_type)("text")


def map_text_chunks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
    **chunk_limits: int,
) -> DataFrame:
    """Apply `func` to each chunk of documents and return the rows it yields."""
    use_small_batches(docs.sparkSession)

    def map_batches(batches):
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], **chunk_limits):
                yield from func(batch[chunk_slice])

    return docs.mapInArrow(map_batches, schema)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a DataFrame to shared storage, collect metrics during the write, and clean up upstream shuffle files."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_measured(df, rows=count("*"), **metrics)


def materialize_with_cleanup(df: DataFrame) -> DataFrame:
    return materialize_with_metrics(df)[0]


def num_partitions_for(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold `total_size`, with a minimum of one."""
    return max(1, math.ceil((total_size or 0) / partition_size))


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` with a fixed partition count, so that AQE does not coalesce small but CPU-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that cannot collide with an existing column."""
    return "_" * (1 + max(map(len, df.columns)))


def deduplicate_by_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Keep one complete row per key.

    Rows with a null key are dropped. Among duplicates, the row with the greatest `order_cols` values is kept.
    Uniqueness is first checked on the key column alone, so full rows are not shuffled if there are no duplicates.
    """
    keyed_df = df.filter(isnotnull(key))
    rank_col = unused_column_name(df)
    if not keyed_df.groupBy(key).count().filter(col("count") > 1).count():
        return keyed_df
    return top_n_per_group(
        keyed_df, [key], [desc(name) for name in order_cols], 1, rank_col
    ).drop(rank_col)


def select_deduplicated(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select `key` (cast to long) and `columns`, then apply `deduplicate_by_key`."""
    return deduplicate_by_key(df.select(col(key).cast("long"), *columns), key, *columns)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and adjust `n_chars`, if present, by the change in text length."""
    if "n_chars" not in docs.columns:
        return docs.withColumn("text", text)
    length = coalesce(F.length("text"), lit(0))
    updated_df = docs.withColumns({"text": text, "n_chars": col("n_chars") - length})
    return updated_df.withColumn("n_chars", col("n_chars") + length)


def held_out(folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null doc_id are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % folds == 0, lit(True)
    )


def bounded_sample(
    examples: DataFrame, stratum: Column, size: Column, sample_bytes: int
) -> DataFrame:
    """Take a deterministic stratified sample of rows, splitting the `sample_bytes` budget equally across strata.

    Each row is hashed to a level by its doc_id and size, and each level is slightly rarer than the one below.
    A stratum keeps the highest levels that fit its budget. Its top level is kept even if it exceeds the budget,
    so that no stratum is empty.
    """
    uniform = (shiftrightunsigned(xxhash64("doc_id", size), 11) + 1) / 2.0**53
    with_levels = examples.withColumns(
        {"_stratum": stratum, "_level": floor(-_SAMPLE_STEPS * log2(uniform))}
    )
    sizes = (
        with_levels.groupBy("_stratum", "_level")
        .agg(F.sum(greatest(size, lit(_MIN_ROW_BYTES))))
        .collect()
    )
    strata = {
        name: list(levels)
        for name, levels in groupby(sorted(sizes, reverse=True), lambda row: row[0])
    }
    min_levels = []
    for name, levels in strata.items():
        remaining_bytes = sample_bytes / len(strata)
        min_level = levels[0][1]
        for _, level, level_size in levels:
            remaining_bytes -= level_size
            min_level = level if remaining_bytes >= 0 else min_level
        min_levels.append((name, min_level))
    thresholds = broadcast(
        create_small_df(
            examples.sparkSession, min_levels, "_stratum string, _floor long"
        )
    )
    return (
        with_levels.join(thresholds, "_stratum")
        .filter(col("_level") >= col("_floor"))
        .select(*examples.columns)
    )
