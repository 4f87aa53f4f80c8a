"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014), as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from tunelake.llm.frames import materialize_with_cleanup, materialize_with_metrics
from tunelake.session import release_checkpoints


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("other").alias("smallest")).hint("rebalance")
    )
    rewired_edges = (
        edges.join(min_neighbours, "node")
        .filter(col("other") != col("smallest"))
        .select("other", "smallest")
    )
    return min_neighbours.union(rewired_edges).toDF("node", "other").distinct()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component`, labelled by the component's minimum id.

    The number of iterations is logarithmic in the component size, and adjacency lists are never collected.
    """
    id_cols = input_edges.columns
    oriented_edges = input_edges.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("other")
    )
    edges = materialize_with_cleanup(
        oriented_edges.filter(col("node") > col("other")).distinct()
    )
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        min_id = least("node", F.min("other")).alias("component")
        node_stats = symmetric_edges.groupBy("node").agg(
            min_id, count("*").alias("degree")
        )
        # The graph has converged to a set of stars once each node is either a local minimum or has a single neighbour.
        node_stats, metrics = materialize_with_metrics(
            node_stats, unsettled=expr("count_if(component < node AND degree > 1)")
        )
        if not metrics["unsettled"]:
            release_checkpoints(edges)
            return node_stats.select("node", "component")
        large_star = (
            edges.toDF("larger", "node")
            .join(node_stats, "node")
            .select("larger", "component")
        )
        edges, previous_edges = (
            materialize_with_cleanup(_small_star(large_star.toDF("node", "other"))),
            edges,
        )
        release_checkpoints(previous_edges, node_stats)
