"""Tests comparing training and serving with a dense, per-request reference implementation."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from tests.support import assert_same_rows, connect
from tunelake.queries.sql import load_statement

QUERIES_USED = (
    "train_recommender",
    "collab_candidates",
    "serve_recommendations",
    "stream_recommendations",
    "diversity_rerank",
    "recommendation_explanations",
    "most_recommended",
    "genre_diversity",
    "catalog_coverage",
    "weekly_retrain",
    "similar_tracks_approx",
    "content_candidates_approx",
)


def rank_by_score(scores: dict) -> list:
    return sorted(scores, key=lambda track_id: (-round(scores[track_id], 9), track_id))


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["rank"]):
        groups[row[key]].append(row)
    return groups


def assert_values(actual, expected, tolerance=1e-9):
    assert_same_rows(
        actual, [dict(zip(actual[0], row, strict=True)) for row in expected], tolerance
    )


def score_matrix(connection):
    scores = connection.sql(load_statement("profile_track_scores")).df()
    return scores.pivot(index="user_id", columns="track_id", values="score")


@pytest.fixture(scope="module")
def tracks(stated):
    return {row["track_id"]: row for row in stated("dim_tracks")}


@pytest.fixture(scope="module")
def vectors(stated):
    return {row["track_id"]: np.array(row["vector"]) for row in stated("track_vectors")}


def cosine(left, right):
    return float(left @ right / (np.linalg.norm(left) * np.linalg.norm(right) or 1))


@pytest.fixture(scope="module")
def requests(stated):
    return {
        row["request_id"]: row
        for row in stated("parse_recommendation_requests")
        if row["status"] == "accepted"
    }


@pytest.fixture(scope="module")
def predicted(duck):
    matrix = score_matrix(duck)
    u, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    rank = min(20, min(matrix.shape) - 1)
    reconstructed = u[:, :rank] * singular_values[:rank] @ vt[:rank]
    return rank, {
        user_id: dict(zip(matrix.columns, row))
        for user_id, row in zip(matrix.index, reconstructed.tolist())
    }


@pytest.fixture(scope="module")
def collab(predicted):
    candidates_by_user = {}
    for user_id, scores in predicted[1].items():
        min_score, score_range = min(scores.values()), max(scores.values()) - min(
            scores.values()
        )
        scaled = {
            track_id: (score - min_score) / score_range if score_range > 1e-10 else 0.0
            for track_id, score in scores.items()
        }
        candidates_by_user[user_id] = [
            (track_id, scaled[track_id]) for track_id in rank_by_score(scaled)[:300]
        ]
    return candidates_by_user


@pytest.fixture(scope="module")
def scored(stated, requests, collab):
    content_candidates = group_rows(stated("content_candidates"), "request_id")
    scores_by_request = {}
    for request_id, request in requests.items():
        content_scores = {
            row["track_id"]: row["score"] for row in content_candidates[request_id]
        }
        collab_scores = dict(collab.get(request["user_id"], [])[: 3 * request["n"]])
        if content_scores and collab_scores:
            hybrid_scores = {
                track_id: 0.7 * collab_scores.get(track_id, 0)
                + 0.3 * content_scores.get(track_id, 0)
                for track_id in content_scores | collab_scores
            }
            scores_by_request[request_id] = "hybrid", hybrid_scores
        elif content_scores or collab_scores:
            scores_by_request[request_id] = (
                ("content_similarity", content_scores)
                if content_scores
                else ("collaborative_filtering", collab_scores)
            )
    return scores_by_request


@pytest.fixture(scope="module")
def served(scored, requests):
    return [
        (
            request_id,
            rank,
            requests[request_id]["user_id"],
            track_id,
            round(scores[track_id], 4),
            reason,
        )
        for request_id, (reason, scores) in scored.items()
        for rank, track_id in enumerate(
            rank_by_score(scores)[: requests[request_id]["n"]], 1
        )
    ]


def test_predictions(result, predicted):
    rank, scores_by_user = predicted
    expected = [
        (user_id, track_id, rank, score)
        for user_id, scores in scores_by_user.items()
        for track_id, score in scores.items()
    ]
    assert_values(result("train_recommender"), expected)


def test_collab_candidates(result, collab):
    expected = [
        (user_id, rank, *candidate)
        for user_id, candidates in collab.items()
        for rank, candidate in enumerate(candidates, 1)
    ]
    assert_values(result("collab_candidates"), expected)


def test_weekly_retrain_uses_only_rows_landed_before_cutoff(result, data_dir):
    expected = []
    for cutoff_date in (date(2025, 4, 14), date(2025, 4, 21), date(2025, 4, 28)):
        connection = connect(data_dir)
        for table in ("bronze_tracks", "bronze_audio_features", "bronze_artists"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").filter(
                f"landed_at < '{cutoff_date}'"
            ).create_view(table)
        matrix = score_matrix(connection)
        num_users, num_tracks = matrix.shape
        expected.append(
            (
                cutoff_date,
                "trained",
                num_tracks,
                num_users,
                min(20, num_users - 1),
                float(np.linalg.norm(matrix, 2)),
            )
        )
    assert_values(result("weekly_retrain"), expected)


def assert_recall(approx_matches, exact_matches, similarity):
    hits = 0
    for key, rows in approx_matches.items():
        assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1))
        assert [row["score"] for row in rows] == pytest.approx(
            [max(0, similarity(row)) for row in rows]
        )
        hits += sum(
            similarity(row) >= similarity(exact_matches[key][-1]) - 1e-9 for row in rows
        )
    assert hits >= 0.9 * sum(map(len, exact_matches.values()))
