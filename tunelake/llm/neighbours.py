"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and merging the results."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tunelake.llm.arrays import (
    expand_row_indices,
    to_list_array,
    counts_to_offsets,
    runs,
    flatten_list_array,
)
from tunelake.llm.frames import (
    select_deduplicated,
    num_partitions_for,
    repartition_and_group,
)
from tunelake.llm.small_world import NO_NODE, HnswGraph
from tunelake.operators.ranking import top_n_per_group
from tunelake.sources.folders import read_json, write_json

_NODES_SCHEMA = "width int, shard long, node int, vec_ids array<long>, vector array<double>, neighbours array<int>"
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
# Number of candidate vector components that a task holds in memory at once during a search.
_COMPONENTS_PER_BATCH = 1 << 22


def _select_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    valid_df = embeddings.filter(is_finite & exists(vector, lambda value: value != 0))
    deduplicated_df = select_deduplicated(valid_df, "vec_id", "embedding")
    return deduplicated_df.select(
        "vec_id", vector.alias("vector"), size(vector).alias("width")
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return flatten_list_array(table["vector"])[0].reshape(len(table), -1)


def _search_shard(
    queries: pa.Table, nodes: pa.Table, degree: int, k: int, beam_width: int
) -> pa.Table:
    """Return the top `k` matches in one shard for each query, scored in double precision."""
    nodes = nodes.sort_by("node")
    vectors, (ids, id_counts) = _to_matrix(nodes), flatten_list_array(nodes["vec_ids"])
    graph = HnswGraph(vectors, *flatten_list_array(nodes["neighbours"]), degree)
    id_offsets = counts_to_offsets(id_counts)
    results = []
    batch_size = min(
        128, num_partitions_for(_COMPONENTS_PER_BATCH, beam_width * vectors.shape[1])
    )
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        query_vectors = _to_matrix(batch)
        query_ids = batch["vec_id"].to_numpy()
        # The graph uses single precision, so fetch more than `k` candidates and rescore them exactly.
        candidates = graph.search(query_vectors, beam_width)[:, : 3 * (k + 1)]
        query_idx, candidate_idx = np.nonzero(candidates != NO_NODE)
        node_idx = candidates[query_idx, candidate_idx]
        scores = (query_vectors[query_idx] * vectors[node_idx]).cumsum(axis=1)[:, -1]
        # Duplicate vectors tie, so only a node's `k` smallest ids can qualify. Take one extra in case of a self-match.
        pair_idx, duplicate_idx = expand_row_indices(
            np.minimum(id_counts[node_idx], k + 1)
        )
        query_id = query_ids[query_idx[pair_idx]]
        vec_id = ids[id_offsets[node_idx[pair_idx]] + duplicate_idx]
        score = scores[pair_idx]
        order = np.lexsort((vec_id, -score, query_id))
        order = order[query_id[order] != vec_id[order]]
        top_k = order[expand_row_indices(runs(query_id[order])[1])[1] < k]
        results.append(
            pa.table(
                {
                    "query_id": query_id[top_k],
                    "vec_id": vec_id[top_k],
                    "score": score[top_k],
                }
            )
        )
    return pa.concat_tables(results)


@dataclass(frozen=True)
class GraphIndex:
    """A sharded HNSW index stored as one row per node: its vector, the ids sharing it, and a flat neighbour array.

    Rows are dropped if vec_id is null or the vector is null, empty, all zeros, or has a null or non-finite component.
    Rows are deduplicated by vec_id, and other columns are ignored. Only vectors of the same dimension are compared.
    """

    nodes: DataFrame
    shards: int
    degree: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        path: str,
        shard_rows: int = 16384,
        degree: int = 16,
        beam_width: int = 64,
    ) -> GraphIndex:
        """Index (vec_id, embedding) rows in a new directory, sharding by id to avoid skew from clustered vectors."""

        def build_shard_graph(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            unique_vectors, node_idx = np.unique(
                _to_matrix(shard), axis=0, return_inverse=True
            )
            permutation = np.random.default_rng(0).permutation(len(unique_vectors))
            vectors = unique_vectors[np.argsort(permutation)]
            node_idx = permutation[node_idx.ravel()]
            graph = HnswGraph.build(vectors, degree, beam_width)
            columns = {
                "node": np.arange(len(vectors), dtype=np.int32),
                "vec_ids": to_list_array(
                    shard["vec_id"].to_numpy()[np.argsort(node_idx, kind="stable")],
                    np.bincount(node_idx),
                ),
                "vector": to_list_array(
                    vectors.ravel(), np.full(len(vectors), vectors.shape[1])
                ),
                "neighbours": to_list_array(graph.neighbours, graph.slots),
            }
            return pa.table(
                {name: shard[name][: len(vectors)] for name in ("width", "shard")}
                | columns
            )

        valid_df = _select_valid_embeddings(embeddings)
        num_shards = num_partitions_for(valid_df.count(), shard_rows)
        sharded_df = valid_df.withColumn(
            "shard", pmod(xxhash64("vec_id"), lit(num_shards))
        )
        repartition_and_group(sharded_df, "width", "shard").applyInArrow(
            build_shard_graph, _NODES_SCHEMA
        ).write.parquet(f"{path}/nodes")
        write_json(
            embeddings.sparkSession,
            f"{path}/index.json",
            {"shards": num_shards, "degree": degree},
        )
        return cls.load(embeddings.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GraphIndex:
        if (metadata := read_json(spark, f"{path}/index.json")) is None:
            raise FileNotFoundError(f"No complete index at {path}")
        return cls(
            spark.read.schema(_NODES_SCHEMA).parquet(f"{path}/nodes"), **metadata
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        beam_width: int = 200,
        block_rows: int = 16384,
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each (vec_id, embedding) query, excluding self-matches.

        Returns (query_id, rank, vec_id, score) rows. The score is the exact inner product, with ties broken by
        ascending vec_id. A query returns all other rows if there are at most `k`, and none if the index is empty.
        Each task searches one shard for about `block_rows` queries.
        """
        degree = self.degree
        valid_queries_df = _select_valid_embeddings(queries)

        def search_shard(query_block: pa.Table, nodes: pa.Table) -> pa.Table:
            if not len(query_block) or not len(nodes):
                return pa.table({})
            return _search_shard(query_block, nodes, degree, k, max(beam_width, k + 1))

        def explode_range(n: int):
            return explode(sequence(lit(0).cast("long"), lit(n - 1)))

        num_blocks = num_partitions_for(valid_queries_df.count(), block_rows)
        query_blocks_df = valid_queries_df.withColumn(
            "block", pmod(xxhash64("vec_id"), lit(num_blocks))
        )
        replicated_dfs = query_blocks_df.withColumn(
            "shard", explode_range(self.shards)
        ), self.nodes.withColumn("block", explode_range(num_blocks))
        grouped_queries, grouped_nodes = (
            repartition_and_group(df, "width", "shard", "block")
            for df in replicated_dfs
        )
        matches_df = grouped_queries.cogroup(grouped_nodes).applyInArrow(
            search_shard, _MATCHES_SCHEMA
        )
        top_k_df = top_n_per_group(
            matches_df, ["query_id"], [desc("score"), "vec_id"], k
        )
        return top_k_df.select("query_id", "rank", "vec_id", "score")
