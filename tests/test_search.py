"""Tests comparing vector search with a brute-force reference."""

from collections import defaultdict

import numpy as np
import pytest

from tunelake.recommender.geometry import Scorer, normalize_rows
from tunelake.recommender.search import TrackIndex
from tunelake.session import create_small_df

WIDTH = 5
QUERIES = "query int, vector array<double>, k int"
EXCLUDED = "query int, track_id string"


@pytest.fixture(scope="module")
def points():
    """Return clustered vectors where a third are identical and a few are zero."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, WIDTH))[rng.integers(12, size=600)] + rng.normal(
        0, 0.2, (600, WIDTH)
    )
    vectors[::3] = vectors[0]
    vectors[1:12:3] = 0
    return vectors


def make_tracks(spark, points):
    rows = [(f"t{i:05d}", vector) for i, vector in enumerate(points.tolist())]
    return create_small_df(spark, rows[::-1], "track_id string, vector array<double>")


def assert_exact_neighbours(spark, index, points, k_values, excluded=None):
    """Assert that top-k results match brute force. Query i uses `points[i]` and excludes `excluded[i]`."""
    queries_df = create_small_df(
        spark, [(i, points[i].tolist(), k) for i, k in enumerate(k_values)], QUERIES
    )
    excluded_pairs = [
        (query, f"t{item:05d}")
        for query, items in (excluded or {}).items()
        for item in items
    ]
    matches_by_query = defaultdict(list)
    for row in (
        index.search(
            queries_df, excluded and create_small_df(spark, excluded_pairs, EXCLUDED)
        )
        .toArrow()
        .to_pylist()
    ):
        matches_by_query[row["query"]].append(
            (-round(row["similarity"], 9), int(row["track_id"][1:]))
        )
    matrix = normalize_rows(points) if index.scorer.cosine else points
    for query, k in enumerate(k_values):
        ranked = np.argsort(-np.round(matrix @ matrix[query], 9), kind="stable")
        expected = ranked[~np.isin(ranked, (excluded or {}).get(query, []))][:k]
        assert [
            item for _, item in sorted(matches_by_query[query])[:k]
        ] == expected.tolist()


@pytest.mark.parametrize("cosine", [True, False])
@pytest.mark.parametrize("block_rows", [25, 1000])
def test_search_is_exact_even_when_skewed_regions_are_split(
    spark, points, cosine, block_rows, tmp_path
):
    TrackIndex.build(
        make_tracks(spark, points),
        str(tmp_path),
        Scorer(WIDTH, cosine),
        block_rows=block_rows,
    )
    assert_exact_neighbours(
        spark, TrackIndex.load(spark, str(tmp_path)), points, [1, 7, 40, 700] * 30
    )


def test_index_drops_duplicate_vectors_beyond_largest_k(spark, points, tmp_path):
    index = TrackIndex.build(
        make_tracks(spark, points), str(tmp_path), Scorer(WIDTH), largest_k=7
    )
    assert index.regions.size.sum() == 407
    assert_exact_neighbours(spark, index, points, [7] * 600)


def test_query_can_exclude_most_of_the_catalogue(spark, points, tmp_path):
    index = TrackIndex.build(
        make_tracks(spark, points),
        str(tmp_path),
        Scorer(WIDTH, cosine=False),
        block_rows=60,
    )
    excluded = {
        query: np.argsort(-points @ points[query])[:count].tolist()
        for query, count in enumerate([550, 3, 595, 600])
    }
    assert_exact_neighbours(spark, index, points, [10] * 8, excluded)


@pytest.mark.parametrize("cosine", [True, False])
def test_search_prunes_most_regions(spark, cosine, tmp_path, caplog):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(30_000, WIDTH)) * rng.lognormal(0, 1, (30_000, 1))
    with caplog.at_level("INFO", "tunelake.recommender.search"):
        assert_exact_neighbours(
            spark,
            TrackIndex.build(
                make_tracks(spark, points), str(tmp_path), Scorer(WIDTH, cosine)
            ),
            points,
            [10] * 101,
        )
    num_queries, num_probes, num_regions = next(
        record.args
        for record in caplog.records
        if record.message.startswith("101 queries")
    )
    assert num_probes < 0.25 * num_queries * num_regions


@pytest.mark.parametrize("cosine", [True, False])
def test_empty_catalogue_returns_no_matches(spark, points, cosine, tmp_path):
    index = TrackIndex.build(
        make_tracks(spark, points[:0]), str(tmp_path), Scorer(WIDTH, cosine)
    )
    assert (
        index.search(create_small_df(spark, [(1, [1.0] * WIDTH, 3)], QUERIES)).collect()
        == []
    )
