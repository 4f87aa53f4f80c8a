"""Deduplication, ranking and row numbering that avoid shuffling all of a hot key's rows to one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    spark_partition_id,
)

from tunelake.session import materialize, create_small_df

SortOrder = Sequence[Column | str]

# Scores that are equal when rounded to nine decimal places are treated as ties.
SCORE_SCALE = 1e9


def order_by_score(
    score_col: str = "score", tiebreaker_col: str = "track_id"
) -> list[Column]:
    """Return a sort order by descending score, with ties broken by `tiebreaker_col`."""
    return [floor(col(score_col) * SCORE_SCALE + 0.5).desc(), col(tiebreaker_col)]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows of each group, ranked from 1.

    With a constant limit, Spark applies a window group limit both before and after the shuffle, so a
    hot key contributes at most `limit` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row when sorted by `order_by`."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the last row when sorted by `order_by`."""
    return keep_first(df, keys, [desc(name) for name in order_by])


def top_n_overall(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first `limit` rows with their `rank`. Only those rows are ranked in a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def add_row_numbers(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Number rows from 1, ordered by a unique key, using range partitioning and per-partition offsets."""
    partitioned_df = materialize(
        df.repartitionByRange(key).withColumn("_range", spark_partition_id())
    )
    offsets, running_total = [], 0
    for partition_id, row_count in sorted(
        partitioned_df.groupBy("_range").count().collect()
    ):
        offsets.append((partition_id, running_total))
        running_total += row_count
    offsets_df = create_small_df(df.sparkSession, offsets, "_range int, _offset bigint")
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, (col("_offset") + row_number).alias(output_col)
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: SortOrder,
    value_col: str,
) -> DataFrame:
    """Add `previous`, the lag of the non-null column `value_col` within each key.

    `bucket` must split each key's rows into ranges that are contiguous under `order_by`. The lag is computed
    within each bucket, and only a bucket's first and last rows go through the window over the whole key.
    """
    bucket_window = Window.partitionBy(*keys, bucket).orderBy(*order_by)
    lagged_df = df.withColumns(
        {
            "previous": lag(value_col).over(bucket_window),
            "_more": lead(lit(True)).over(bucket_window),
        }
    )
    boundary_df = lagged_df.withColumn("_opens", isnull("previous")).filter(
        col("_opens") | isnull("_more")
    )
    lagged_boundary_df = boundary_df.withColumn(
        "previous", lag(value_col).over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    parts = lagged_df.filter(isnotnull("previous")), lagged_boundary_df.filter("_opens")
    return union_all(part_df.select(*df.columns, "previous") for part_df in parts)
