"""Tests that block search stays exact and within a memory limit when pruning is ineffective."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tunelake.recommender.blocks import IndexBlock, cluster_into_cells
from tunelake.recommender.geometry import Scorer, to_vectors

SCORER = Scorer(20, cosine=False)
TRACKS, LISTENERS = np.random.default_rng(3).normal(size=(2, 4000, SCORER.width))
IDS = np.array([f"t{i:05d}" for i in range(len(TRACKS))])


def assert_exact_within_memory_limit(query_vectors, k_values, excluded):
    block = IndexBlock(
        pa.table(
            cluster_into_cells(
                pa.table({"track_id": IDS, "vector": to_vectors(TRACKS)}), SCORER
            )
        ),
        SCORER,
    )
    excluded_ids = pa.array(
        [IDS[items].tolist() or None for items in excluded], pa.list_(pa.string())
    )
    query_table = pa.table(
        {
            "vector": to_vectors(query_vectors),
            "k": k_values,
            "floor": [-99.0] * len(k_values),
            "skipped": excluded_ids,
        }
    )
    tracemalloc.start()
    try:
        matches, _ = block.search(query_table)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    for query in range(0, len(query_vectors), 25):
        ranked = np.argsort(-TRACKS @ query_vectors[query])
        expected = ranked[~np.isin(ranked, excluded[query])][: k_values[query]]
        assert [match["track_id"] for match in matches[query].as_py()] == IDS[
            expected
        ].tolist()
    assert peak_bytes < 30e6


def test_one_long_exclusion_list_does_not_inflate_memory_for_other_queries():
    excluded = [
        np.arange(0, 4000, 4),
        *([np.argmax(TRACKS @ user_vector)] for user_vector in LISTENERS[1:]),
    ]
    assert_exact_within_memory_limit(LISTENERS, [10] * 4000, excluded)


def test_queries_excluding_nearly_all_tracks_return_remaining_tracks():
    excluded = [
        np.arange(user_index // 200, 4000) if user_index % 200 == 0 else []
        for user_index in range(4000)
    ]
    assert_exact_within_memory_limit(LISTENERS, [10] * 4000, excluded)


def test_top_k_and_minimum_score_queries_in_same_batch():
    query_vectors = np.stack([LISTENERS, -LISTENERS], axis=1).reshape(-1, SCORER.width)
    assert_exact_within_memory_limit(query_vectors, [30, 1] * 4000, [[]] * 8000)
