"""Tests that search task size stays bounded with long exclusion lists, large k and many tied scores."""

from dataclasses import replace

import numpy as np
import pyarrow.compute as pc

from tunelake.recommender.blocks import select_top_matches
from tunelake.recommender.geometry import Scorer
from tunelake.recommender.search import TrackIndex

VECTOR = "array(1D, 2D) AS vector"


def make_size_checked_index(spark, num_tracks, path):
    """Build an index of identical vectors (track IDs from 1000) whose search fails on oversized query batches."""

    class SizeCheckingScorer(Scorer):
        def points(self, batch):
            num_excluded = (
                len(pc.list_flatten(batch["skipped"]))
                if "skipped" in batch.column_names
                else 0
            )
            if (
                "lane" in batch.column_names
                and (num_entries := pc.sum(batch["k"]).as_py() + num_excluded) > 600_000
            ):
                raise MemoryError(f"A lane of {num_entries} entries")
            return Scorer.points(self, batch)

    tracks_df = spark.range(1000, 1000 + num_tracks).selectExpr(
        "string(id) AS track_id", VECTOR
    )
    return replace(
        TrackIndex.build(tracks_df, str(path), Scorer(2)), scorer=SizeCheckingScorer(2)
    )


def count_matches_by_track(matches_df):
    return {
        int(track_id): count
        for track_id, count in matches_df.groupBy("track_id").count().collect()
    }


def test_queries_with_long_exclusion_lists_are_split_into_more_buckets(spark, tmp_path):
    excluded_df = spark.range(2000 * 400).selectExpr(
        "id div 400 AS id", "string(1000 + id % 400) AS track_id"
    )
    matches_df = make_size_checked_index(spark, 410, tmp_path).search(
        spark.range(2000).selectExpr("id", VECTOR, "3 AS k"), excluded_df
    )
    assert count_matches_by_track(matches_df) == dict.fromkeys(range(1400, 1403), 2000)


def test_queries_with_large_k_are_split_into_more_buckets(spark, tmp_path):
    matches_df = make_size_checked_index(spark, 410, tmp_path).search(
        spark.range(3000).selectExpr("id", VECTOR, "300 AS k")
    )
    assert count_matches_by_track(matches_df) == dict.fromkeys(range(1000, 1300), 3000)


def test_ties_keep_only_first_k_non_excluded_tracks():
    scores = np.zeros((2, 5000))
    scores[1] = np.linspace(0.5, 0.5 + 4e-10, 5000)
    scores[1, 4000] = 0.5 + 1e-9
    excluded = np.array([0, 0]), np.array([0, 2])
    query_indices, item_indices, _ = select_top_matches(
        scores, np.array([3, 3]), np.zeros(2), excluded
    )
    assert [item_indices[query_indices == row].tolist() for row in range(2)] == [
        [1, 3, 4],
        [0, 1, 2, 4000],
    ]
