"""Queries for track features, similarity and model training."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tunelake.operators import ingestion
from tunelake.plans import training
from tunelake.plans.gold import write_tables
from tunelake.queries import catalog
from tunelake.recommender import content, features
from tunelake.recommender.model import Recommender
from tunelake.recommender.profiles import Noise, Profiles, ScoreMatrix
from tunelake.session import (
    materialize,
    materialize_with_count,
    new_scratch_path,
    create_small_df,
)
from tunelake.sources.folders import write_json
from tunelake.sources.inputs import read_input
from tunelake.sources.tables import write_table

__all__ = [
    "feature_matrix",
    "scaled_features",
    "profile_track_scores",
    "train_recommender",
    "collab_candidates",
    "weekly_retrain",
    "similar_tracks",
    "similar_tracks_approx",
    "fact_user_top_tracks",
    "top_tracks_factorization",
]


def fit_content_model(spark: SparkSession, data_dir: str) -> content.ContentModel:
    return content.ContentModel.fit(feature_matrix(spark, data_dir))


def train_and_save(spark: SparkSession, data_dir: str) -> tuple[Recommender, str, str]:
    """Write the required gold tables, train on them and return `(model, model_dir, gold_dir)`."""
    model_dir = new_scratch_path(spark, "model")
    gold_dir = new_scratch_path(spark, "gold")
    tables = catalog.build_gold_tables(spark, data_dir)
    write_tables(
        spark,
        {name: tables[name] for name in ("dim_tracks", "fact_audio_features")},
        gold_dir,
    )
    profiles = read_input(spark, data_dir, "taste_profiles")
    return (
        training.train_recommender(profiles, gold_dir, model_dir),
        model_dir,
        gold_dir,
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 22 numeric features for each track that has audio features."""
    audio_features = catalog.build_silver_table(spark, data_dir, "audio_features")
    return features.feature_matrix(catalog.dim_tracks(spark, data_dir), audio_features)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature matrix with every feature standardised."""
    matrix = materialize(feature_matrix(spark, data_dir))
    scaling = features.ScalingStats.fit(matrix)
    write_json(
        spark, f"{new_scratch_path(spark, 'model')}/scaling.json", asdict(scaling)
    )
    return scaling.transform(matrix)


def profile_track_scores(
    spark: SparkSession, data_dir: str, noise: Noise | None = None
) -> DataFrame:
    """Score every track against every taste profile."""
    profiles = Profiles.load(read_input(spark, data_dir, "taste_profiles"))
    return ScoreMatrix(
        *materialize_with_count(feature_matrix(spark, data_dir)), profiles, noise
    ).cells()


def train_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the recommender, and return the saved model's predictions."""
    model, _, _ = train_and_save(spark, data_dir)
    return model.predictions().select(
        "user_id", "track_id", lit(model.components).alias("components"), "predicted"
    )


def collab_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top candidate tracks for each user in the collaborative filtering model."""
    model, _, _ = train_and_save(spark, data_dir)
    return model.collab_candidates


def weekly_retrain(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 4, 14),
    last: date = date(2025, 4, 28),
) -> DataFrame:
    """Train one model version for each Monday in a date range, using the data landed before that date."""
    bronze = catalog.read_bronze_tables(spark, data_dir)
    profiles = read_input(spark, data_dir, "taste_profiles")
    results = training.retrain(
        bronze,
        profiles,
        training.get_retraining_dates(first, last),
        new_scratch_path(spark, "models"),
    )
    schema = "logical_date date, status string, tracks bigint, users bigint, components int, top_singular_value double"
    return create_small_df(spark, results, schema)


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar tracks for each track."""
    return content.similar_tracks(fit_content_model(spark, data_dir))


def similar_tracks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours per track, searching only its partition of the catalogue."""
    return content.similar_tracks(fit_content_model(spark, data_dir), exact=False)


def _build_user_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_input(spark, data_dir, "source_pages")
    return ingestion.fact_user_top_tracks(pages, catalog.silver_tracks(spark, data_dir))


def fact_user_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ranked catalogue tracks from users' latest top-track lists."""
    return write_table(
        _build_user_top_tracks(spark, data_dir),
        f"{new_scratch_path(spark, 'gold')}/fact_user_top_tracks",
    )


def top_tracks_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorise the matrix of real users and their top tracks, and return its singular values."""
    components = training.factorize_top_tracks(
        _build_user_top_tracks(spark, data_dir), new_scratch_path(spark, "model")
    )
    return create_small_df(
        spark,
        components,
        "component int, singular_value double, users bigint, tracks bigint",
    )
