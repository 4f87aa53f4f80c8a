"""Joins that handle key skew on the left side."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tunelake.functions.scalars import sum_or_zero
from tunelake.operators.ranking import keep_first
from tunelake.session import create_small_df

# Target number of rows per sort or aggregation task.
TASK_ROWS = 250_000
# Target number of rows per salt bucket of a key.
LANE_ROWS = 25_000


def join_dimension(
    rows: DataFrame, dimension_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a dimension on a string key, keeping the plan eligible for skew join optimization.

    Adaptive query execution (AQE) splits a skewed join only if both sides read directly from a shuffle. A
    dimension that was just deduplicated is already partitioned by its key and would skip that shuffle, so the
    key is wrapped in a no-op expression that hides the partitioning. A small dimension is still broadcast.
    """
    return rows.join(dimension_df.withColumn(key, concat(key, lit(""))), key, how)


def in_bounded_tasks(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition by `keys` for a join or aggregation if about `count` rows need more shuffle partitions than configured."""
    num_partitions = math.ceil(count / TASK_ROWS)
    needs_repartition = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) < num_partitions
    )
    return rows.repartition(num_partitions, *keys) if needs_repartition else rows


def profile_key_skew(rows: DataFrame, key: str) -> tuple[int, list[Row]]:
    """Return the total row count and the hot keys with their salt bucket counts, in a single pass.

    At most one hot key is collected per `LANE_ROWS` input rows.
    """
    observation = Observation()
    counts_df = (
        rows.groupBy(key)
        .count()
        .observe(observation, sum_or_zero("count").alias("rows"))
    )
    hot_keys = (
        counts_df.select(key, ceil(col("count") / LANE_ROWS).alias("_lanes"))
        .filter(col("_lanes") > 1)
        .collect()
    )
    return observation.get["rows"], hot_keys


def _deduplicate_in_bounded_tasks(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Apply `in_bounded_tasks` and drop duplicate rows. A subsequent join on `keys` reuses the shuffle and sort."""
    partitioned_df = in_bounded_tasks(rows.repartition(*keys), count, *keys)
    return keep_first(
        partitioned_df,
        [*keys, *(name for name in rows.columns if name not in keys)],
        keys,
    )


def salted_join(
    rows: DataFrame,
    count: int,
    dimension_df: DataFrame,
    key: str,
    hot_keys: list[Row] | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Inner join about `count` rows to a dimension on a string key, salting hot keys to bound task size.

    AQE splits a partition only if it is several times the median size and the next operator does not reuse the
    partitioning. This join hashes each hot key's rows into salt buckets and replicates its dimension row for every
    bucket. Finding hot keys takes an extra pass unless `hot_keys` is supplied from `profile_key_skew`, so `rows`
    should be materialized. Identical rows get the same salt; `distinct` deduplicates them before the join.
    """
    hot_keys = profile_key_skew(rows, key)[1] if hot_keys is None else hot_keys
    partition_fn = _deduplicate_in_bounded_tasks if distinct else in_bounded_tasks
    if not hot_keys:
        return join_dimension(partition_fn(rows, count, key), dimension_df, key)
    hot_keys_df = broadcast(
        create_small_df(rows.sparkSession, hot_keys, f"{key} string, _lanes bigint")
    )
    num_buckets = coalesce("_lanes", lit(1))
    row_salt = pmod(xxhash64(*rows.columns), num_buckets)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    salted_df = rows.join(hot_keys_df, key, "left").select(
        *rows.columns, row_salt.alias("_lane")
    )
    replicated_df = dimension_df.join(hot_keys_df, key, "left").select(
        *dimension_df.columns, all_salts.alias("_lane")
    )
    return (
        partition_fn(salted_df, count, key, "_lane")
        .join(replicated_df, [key, "_lane"])
        .drop("_lane")
    )
