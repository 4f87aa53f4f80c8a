"""Test graph-based nearest neighbour search against brute-force scoring."""

import numpy as np
import pytest
from pyspark.sql.functions import explode, size

from tests.llm.support import (
    collect_rows,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tunelake.llm import queries
from tunelake.llm.neighbours import GraphIndex


def make_embeddings(spark, vectors):
    return table(
        spark,
        "embeddings",
        [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)],
    )


def collect_ranked_neighbours(df):
    neighbours = {}
    for row in sorted(collect_rows(df), key=lambda row: row["rank"]):
        neighbours.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
        assert row["rank"] == len(neighbours[row["query_id"]])
    return neighbours


def compute_recall(neighbours, vectors):
    """Return mean recall@20, asserting that the returned scores and their order are exact."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    recalls = []
    assert neighbours.keys() == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    for query_id, matches in neighbours.items():
        scores = dict(zip(ids.tolist(), (matrix * vectors[query_id]).sum(axis=1)))
        expected_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:20]
        assert len(dict(matches)) == 20 and matches == sorted(
            matches, key=lambda match: (-match[1], match[0])
        )
        assert all(
            score == pytest.approx(scores[vec_id], abs=1e-12) and vec_id != query_id
            for vec_id, score in matches
        )
        recalls.append(len(dict(matches).keys() & expected_ids) / 20)
    return np.mean(recalls)


def test_recall_on_stored_embeddings(spark, data_dir):
    rows = read_parquet_rows(data_dir, "embeddings")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in rows
        if row["embedding"] and None not in row["embedding"]
    }
    assert (
        compute_recall(
            collect_ranked_neighbours(queries.nearest_neighbours(spark, data_dir)),
            vectors,
        )
        >= 0.95
    )


def test_search_merges_shards_and_query_blocks_with_varied_norms_and_duplicates(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(6000, 24)) * rng.lognormal(0, 0.4, (6000, 1))).astype(
        np.float32
    )
    vectors[::3] = 2.5
    embeddings = make_embeddings(spark, vectors.tolist())
    GraphIndex.build(embeddings, str(tmp_path), shard_rows=2000)
    index = GraphIndex.load(spark, str(tmp_path))
    assert (
        index.shards == 3
        and index.nodes.select(explode("vec_ids")).distinct().count() == 6000
    )
    assert index.nodes.filter(size("neighbours") > 2 * index.degree + 1).count() > 100
    neighbours = collect_ranked_neighbours(
        index.search(embeddings.filter("vec_id % 20 = 0"), block_rows=100)
    )
    assert compute_recall(neighbours, dict(enumerate(vectors.tolist()))) >= 0.95
    duplicate_ids = [
        [vec_id for vec_id, _ in matches if vec_id % 3 == 0]
        for query_id, matches in neighbours.items()
        if query_id % 3
    ]
    assert any(duplicate_ids) and all(
        ids == list(range(0, 3 * len(ids), 3)) for ids in duplicate_ids
    )


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    embeddings = make_embeddings(
        spark,
        [
            [1.0, 0.0],
            [2.0, 5.0],
            [2.0, -5.0],
            [-1e30, 0.0],
            [1.0, 1.0, 1.0],
            *invalid_vectors,
        ],
    )
    embeddings = with_conflicting_columns(
        embeddings.union(embeddings).union(
            table(spark, "embeddings", [(None, [9.0, 9.0], 1)])
        )
    )
    neighbours = collect_ranked_neighbours(
        GraphIndex.build(embeddings, str(tmp_path)).search(embeddings)
    )
    assert {
        query_id: [vec_id for vec_id, _ in matches]
        for query_id, matches in neighbours.items()
    } == {
        0: [1, 2, 3],
        1: [0, 2, 3],
        2: [0, 1, 3],
        3: [0, 1, 2],
    }


def test_load_rejects_incomplete_index(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        GraphIndex.load(spark, str(tmp_path))
