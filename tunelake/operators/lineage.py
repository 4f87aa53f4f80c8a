"""Dataset lineage: direct and transitive dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from tunelake.functions.scalars import has_text
from tunelake.operators.monitoring import sla_compliance
from tunelake.session import materialize


def extract_lineage_edges(runs_df: DataFrame) -> DataFrame:
    """Return the distinct (upstream, downstream) edges reported by successful attempts."""
    return (
        runs_df.filter((col("run_state") == "success") & has_text("output_dataset"))
        .select(
            explode("input_datasets").alias("upstream"),
            col("output_dataset").alias("downstream"),
        )
        .filter(has_text("upstream") & (col("upstream") != col("downstream")))
        .distinct()
    )


def compute_shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Compute the transitive closure of the lineage graph, with each pair's shortest path length in `hops`.

    Uses path doubling: given all paths of up to `max_hops` hops, each longer shortest path of up to twice
    that length is a path of exactly `max_hops` hops followed by a known path. The number of iterations is
    therefore logarithmic in the graph depth, and each iteration materializes only the new pairs.
    """
    pair_keys = ["upstream", "downstream"]
    paths_df = new_paths_df = materialize(edges_df.withColumn("hops", lit(1)))
    max_hops = 1
    while True:
        frontier_df = new_paths_df.filter(col("hops") == max_hops).select(
            "upstream", col("downstream").alias("via")
        )
        extended_df = (
            frontier_df.join(paths_df.withColumnRenamed("upstream", "via"), "via")
            .filter(col("upstream") != col("downstream"))
            .select(*pair_keys, (col("hops") + max_hops).alias("hops"))
        )
        shortest_df = (
            extended_df.unionByName(paths_df)
            .groupBy(*pair_keys)
            .agg(F.min("hops").alias("hops"))
        )
        observation = Observation()
        new_paths_df = materialize(
            shortest_df.filter(col("hops") > max_hops).observe(
                observation, F.max("hops").alias("longest")
            )
        )
        paths_df = paths_df.unionByName(new_paths_df)
        max_hops *= 2
        if observation.get["longest"] != max_hops:
            return paths_df


def compute_deadline_impact(runs_df: DataFrame) -> DataFrame:
    """Return the count and depth of potentially stale downstream datasets per SLA miss and task output.

    Failed attempts often report no lineage, so a task's output datasets are taken from all of its attempts.
    """
    task_keys = ["workspace_id", "stage", "task_name"]
    sla_misses_df = (
        sla_compliance(runs_df)
        .filter(col("status") == "missed")
        .select(*task_keys, "logical_date")
    )
    outputs_df = (
        runs_df.filter(has_text("output_dataset"))
        .select(*task_keys, col("output_dataset").alias("dataset"))
        .distinct()
    )
    downstream_df = (
        compute_shortest_paths(extract_lineage_edges(runs_df))
        .groupBy(col("upstream").alias("dataset"))
        .agg(count("*").alias("downstream_datasets"), F.max("hops").alias("depth"))
    )
    impact_df = sla_misses_df.join(
        outputs_df.join(downstream_df, "dataset", "left"), task_keys
    ).fillna(0, ["downstream_datasets", "depth"])
    return impact_df.select(*sla_misses_df.columns, *downstream_df.columns)
