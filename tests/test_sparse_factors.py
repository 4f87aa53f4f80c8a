"""Tests comparing sparse matrix factorization with a dense singular value decomposition (SVD)."""

import numpy as np
import pandas as pd
import pytest

from tests.support import collect_sorted_tuples
from tunelake.plans.training import factorize_top_tracks
from tunelake.session import create_small_df
from tunelake.sources.tables import read_table

QUERIES_USED = ("top_tracks_factorization",)


def test_top_tracks_singular_values_match_dense_svd(result, stated):
    top_tracks = pd.DataFrame(stated("fact_user_top_tracks"))
    matrix = pd.crosstab(top_tracks.user_id, top_tracks.track_id).clip(upper=1)
    rows = result("top_tracks_factorization")
    expected = np.linalg.svd(matrix, compute_uv=False)[: min(20, min(matrix.shape) - 1)]
    assert [row["singular_value"] for row in rows] == pytest.approx(
        expected, rel=0.01, abs=1e-6
    )
    assert {(row["users"], row["tracks"]) for row in rows} == {matrix.shape}


def make_interactions(spark, matrix):
    pairs = [
        (f"u{user:03d}", f"t{item:03d}") for user, item in zip(*np.nonzero(matrix))
    ]
    return create_small_df(spark, pairs * 2, "user_id string, track_id string")


def test_factors_reconstruct_low_rank_matrix(spark, tmp_path):
    matrix = np.kron([[1, 1, 0], [0, 1, 1]], np.ones((15, 9)))
    components = factorize_top_tracks(
        make_interactions(spark, matrix), str(tmp_path), components=4
    )
    assert [row.singular_value for row in components] == pytest.approx(
        [405**0.5, 135**0.5, 0, 0], abs=1e-6
    )
    user_factors, track_factors = (
        read_table(
            spark,
            f"{tmp_path}/{entity}_factors",
            f"{entity}_id string, vector array<double>",
        )
        for entity in ("user", "track")
    )
    user_factors, track_factors = (
        np.array([vector for _, vector in collect_sorted_tuples(factors_df)])
        for factors_df in (user_factors, track_factors)
    )
    assert user_factors @ track_factors.T == pytest.approx(matrix, abs=1e-6)


def test_single_user_yields_no_components(spark, tmp_path):
    assert (
        factorize_top_tracks(make_interactions(spark, np.ones((1, 5))), str(tmp_path))
        == []
    )


def test_finds_top_singular_value_in_nearly_flat_spectrum(spark, tmp_path):
    interactions_df = spark.range(6000).selectExpr(
        "string(id div 2) AS user_id", "string(id) AS track_id"
    )
    extra_interaction_df = create_small_df(
        spark, [("0", "one more")], "user_id string, track_id string"
    )
    components = factorize_top_tracks(
        interactions_df.union(extra_interaction_df), str(tmp_path), components=2
    )
    assert [row.singular_value for row in components] == pytest.approx(
        [3**0.5, 2**0.5], rel=0.01
    )
