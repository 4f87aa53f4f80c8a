"""Model training and versioning."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from tunelake.functions.times import timestamp_literal
from tunelake.operators.gold import build_gold_models
from tunelake.operators.silver import CLEANERS
from tunelake.plans.gold import read_registered_table, write_tables
from tunelake.recommender.features import feature_matrix
from tunelake.recommender.linalg import truncated_svd
from tunelake.recommender.model import COMPONENTS, Recommender, TooLittleData
from tunelake.recommender.profiles import Noise, Profiles
from tunelake.session import (
    run_in_parallel,
    materialize,
    materialize_with_count,
    releasing_stages,
)
from tunelake.sources.folders import list_child_names

log = logging.getLogger(__name__)

# Subspace dimensions per requested singular vector; a larger subspace needs fewer passes over the data.
OVERSAMPLING = 4


class RetrainResult(NamedTuple):
    logical_date: date
    status: str
    tracks: int
    users: int
    components: int | None = None
    top_singular_value: float | None = None


class Component(NamedTuple):
    component: int
    singular_value: float
    users: int
    tracks: int


@releasing_stages()
def train_recommender(
    profiles: DataFrame,
    gold_dir: str,
    model_dir: str,
    components: int = COMPONENTS,
    noise: Noise | None = None,
) -> Recommender:
    """Train on the persisted gold tables, save the model and return the saved version."""
    spark = profiles.sparkSession
    matrix = feature_matrix(
        *(
            read_registered_table(spark, gold_dir, name)
            for name in ("dim_tracks", "fact_audio_features")
        )
    )
    return Recommender.train(
        materialize(matrix), Profiles.load(profiles), model_dir, components, noise
    )


def new_version_path(models_dir: str) -> str:
    """Return a model version path named for the current UTC time. It sorts after the weekly versions up to today."""
    return f"{models_dir}/{datetime.now(UTC):%Y-%m-%dT%H%M%S}"


def get_retraining_dates(start_date: date, end_date: date) -> list[date]:
    """Return the retraining dates (Mondays) from `start_date` to `end_date`, inclusive."""
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in days if day.weekday() == 0]


@releasing_stages()
def retrain(
    bronze: dict[str, DataFrame],
    profiles: DataFrame,
    dates: Iterable[date],
    models_dir: str,
) -> list[RetrainResult]:
    """Train and save one model version per logical date on the rows landed before it, reusing existing versions."""
    spark = profiles.sparkSession
    profile_weights = Profiles.load(profiles)

    def train_if_missing(version: str) -> RetrainResult:
        logical_date = date.fromisoformat(version)
        path = f"{models_dir}/{version}"
        if not Recommender.is_saved(spark, path):
            is_before_cutoff = col("landed_at") < timestamp_literal(logical_date)
            gold = build_gold_models(
                {
                    name: CLEANERS[name](raw_df.filter(is_before_cutoff))
                    for name, raw_df in bronze.items()
                }
            )
            matrix, track_count = materialize_with_count(
                feature_matrix(gold["dim_tracks"], gold["fact_audio_features"])
            )
            try:
                Recommender.train(matrix, profile_weights, path)
            except TooLittleData as exc:
                log.warning("No model for %s: %s", version, exc)
                return RetrainResult(
                    logical_date, "skipped", track_count, profile_weights.count
                )
        model = Recommender.load(spark, path)
        size = model.size.tracks, model.size.users
        return RetrainResult(
            logical_date, "trained", *size, model.components, model.singular_values[0]
        )

    return list(
        run_in_parallel(
            spark, train_if_missing, sorted({day.isoformat() for day in dates})
        ).values()
    )


def load_latest_model(spark: SparkSession, models_dir: str) -> Recommender:
    """Load the model saved in `models_dir`, falling back to the latest complete version in its subdirectories."""
    for path in (
        models_dir,
        *(
            f"{models_dir}/{name}"
            for name in reversed(list_child_names(spark, models_dir))
        ),
    ):
        if Recommender.is_saved(spark, path):
            return Recommender.load(spark, path)
    raise FileNotFoundError(f"No trained model in {models_dir}")


@releasing_stages()
def factorize_top_tracks(
    top_tracks: DataFrame, model_dir: str, components: int = COMPONENTS
) -> list[Component]:
    """Factorise the binary user-track matrix, save the user and track factors, and return the singular values."""
    interactions = materialize(top_tracks.select("user_id", "track_id").distinct())
    user_count, track_count = interactions.agg(
        count_distinct("user_id"), count_distinct("track_id")
    ).first()
    rank = min(components, user_count - 1, track_count - 1)
    if rank < 1:
        log.warning("Cannot factorise %d users by %d tracks", user_count, track_count)
        return []
    result = truncated_svd(
        interactions,
        "user_id",
        "track_id",
        rank,
        min(OVERSAMPLING * rank, user_count, track_count),
    )
    factors = {
        "user_factors": result.row_factors,
        "track_factors": result.column_factors,
    }
    write_tables(top_tracks.sparkSession, factors, model_dir)
    return [
        Component(index, value, user_count, track_count)
        for index, value in enumerate(result.singular_values, 1)
    ]
