"""Tests for the recommender on small and degenerate inputs."""

from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import NOON, make_bronze_df, make_input_df, measures, track
from tunelake.plans import training
from tunelake.recommender.features import FEATURES
from tunelake.session import create_small_df

WEIGHTS = [
    ("blank", "Energy", 1.0),
    ("calm", "energy", -1.0),
    ("lively", "energy", 1.0),
    ("lively", "tempo", 0.5),
]
MATRIX_SCHEMA = ", ".join(["track_id string", *(f"{name} double" for name in FEATURES)])


def to_dense_matrix(entries_df):
    return entries_df.toPandas().pivot(index="user_id", columns="track_id").to_numpy()


def low_rank_approximation(scores, rank):
    u, singular_values, vt = np.linalg.svd(scores, full_matrices=False)
    return u[:, :rank] * singular_values[:rank] @ vt[:rank]


@pytest.fixture(scope="module")
def matrix(spark):
    """Return a feature matrix for eight tracks that differ only in energy and tempo."""
    varying_features = [{"energy": i / 8, "tempo": i * 3 % 8 / 8} for i in range(8)]
    rows = [
        (f"t{i}", *(values.get(name, 0.1) for name in FEATURES))
        for i, values in enumerate(varying_features)
    ]
    return create_small_df(spark, rows, MATRIX_SCHEMA)


def test_retraining_skips_completed_dates_and_loading_ignores_incomplete_models(
    spark, tmp_path
):
    records = {
        "tracks": [track(f"t{i}", landed_at=NOON + timedelta(3 * i)) for i in range(4)],
        "audio_features": [measures(f"t{i}", energy=i / 4) for i in range(4)],
        "artists": [],
    }
    bronze = {name: make_bronze_df(spark, name, rows) for name, rows in records.items()}
    weights = [
        {"user_id": user_id, "feature": "energy", "weight": 1.0} for user_id in "abc"
    ]
    retrain_args = (
        bronze,
        make_input_df(spark, "taste_profiles", weights),
        training.get_retraining_dates(date(2025, 3, 30), date(2025, 4, 8)),
    )
    outcomes = training.retrain(*retrain_args, str(tmp_path))
    assert [outcome[1:5] for outcome in outcomes] == [
        ("skipped", 0, 3, None),
        ("trained", 2, 3, 1),
    ]
    trained_at = training.load_latest_model(spark, str(tmp_path)).trained_at
    # Simulate model metadata truncated by an interrupted write.
    (tmp_path / "2025-04-14").mkdir()
    (tmp_path / "2025-04-14/model.json").write_text('{"trained_at": ')
    assert training.retrain(*retrain_args, str(tmp_path)) == outcomes
    assert training.load_latest_model(spark, str(tmp_path)).trained_at == trained_at
