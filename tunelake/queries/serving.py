"""Queries that build serving-layer responses and report metrics on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, explode, lit, map_from_arrays

from tunelake.operators import requests
from tunelake.plans import serving
from tunelake.plans.gold import read_registered_table
from tunelake.queries import catalog
from tunelake.queries.models import fit_content_model, train_and_save
from tunelake.recommender import content, evaluation, hybrid
from tunelake.recommender.features import FEATURES
from tunelake.recommender.model import Recommender
from tunelake.session import materialize, new_scratch_path
from tunelake.sources.inputs import read_input

__all__ = [
    "track_details",
    "artist_details",
    "list_served_ids",
    "parse_recommendation_requests",
    "request_taste_vectors",
    "content_candidates",
    "content_candidates_approx",
    "serve_recommendations",
    "diversity_rerank",
    "recommendation_explanations",
    "most_recommended",
    "genre_diversity",
    "catalog_coverage",
]


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "api_requests")


def _load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        requests.filter_valid_requests(_read_request_log(spark, data_dir))
    )


def _prepare_model_and_tracks(
    spark: SparkSession, data_dir: str
) -> tuple[Recommender, DataFrame]:
    model, _, gold_dir = train_and_save(spark, data_dir)
    return model, read_registered_table(spark, gold_dir, "dim_tracks")


def track_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each track lookup request."""
    gold_tables = catalog.build_gold_tables(spark, data_dir)
    output_path = new_scratch_path(spark, "answers")
    request_log = _read_request_log(spark, data_dir)
    return serving.serve_track_details(
        request_log,
        gold_tables["dim_tracks"],
        gold_tables["fact_audio_features"],
        output_path,
    )


def artist_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each artist lookup request."""
    return requests.artist_details(
        _read_request_log(spark, data_dir), catalog.dim_artists(spark, data_dir)
    )


def list_served_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user and track IDs available through the serving layer."""
    return requests.get_served_ids(
        read_input(spark, data_dir, "taste_profiles"),
        catalog.silver_tracks(spark, data_dir),
    )


def parse_recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommendation request with its seeds if valid, or its rejection reason otherwise."""
    parsed = requests.parse_recommendation_requests(_read_request_log(spark, data_dir))
    return parsed.withColumns(
        {"seeds": array_join("seeds", ","), "seed_count": array_size("seeds")}
    )


def request_taste_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each scaled feature over each request's seed tracks."""
    vectors = content.compute_taste_vectors(
        _load_valid_requests(spark, data_dir), fit_content_model(spark, data_dir)
    )
    exploded_features = explode(map_from_arrays(lit(list(FEATURES)), "vector")).alias(
        "feature", "mean_value"
    )
    return vectors.select("request_id", exploded_features, "known_seeds")


def content_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return content-based candidates for each request using exact nearest-neighbour search."""
    return content.content_candidates(
        _load_valid_requests(spark, data_dir), fit_content_model(spark, data_dir)
    )


def content_candidates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate content-based candidates for each request, searching only the nearest index regions."""
    return content.find_approximate_candidates(
        _load_valid_requests(spark, data_dir), fit_content_model(spark, data_dir)
    )


def serve_recommendations(
    spark: SparkSession, data_dir: str, collab_weight: float = hybrid.COLLAB_WEIGHT
) -> DataFrame:
    """Return recommendations with track metadata for each valid request."""
    _, model_dir, gold_dir = train_and_save(spark, data_dir)
    request_log = _read_request_log(spark, data_dir)
    output_path = new_scratch_path(spark, "answers")
    return serving.serve_recommendations(
        request_log, model_dir, gold_dir, output_path, collab_weight
    )


def diversity_rerank(
    spark: SparkSession, data_dir: str, decay: float = 0.8
) -> DataFrame:
    """Rerank recommendations with a penalty on repeated genres."""
    model, tracks = _prepare_model_and_tracks(spark, data_dir)
    return hybrid.diversify(
        hybrid.score_requests(_load_valid_requests(spark, data_dir), model),
        tracks,
        decay,
    )


def recommendation_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most similar seed track for each recommendation."""
    (model, tracks), valid_requests = _prepare_model_and_tracks(
        spark, data_dir
    ), _load_valid_requests(spark, data_dir)
    return hybrid.explain(
        hybrid.recommend(valid_requests, model), valid_requests, model.content, tracks
    )


def most_recommended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 tracks and top 100 artists by recommendation count."""
    model, tracks = _prepare_model_and_tracks(spark, data_dir)
    return evaluation.most_recommended(
        hybrid.recommend(_load_valid_requests(spark, data_dir), model), tracks
    )


def genre_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct genres in each request's top 10 recommendations."""
    model, tracks = _prepare_model_and_tracks(spark, data_dir)
    return evaluation.genre_diversity(
        hybrid.with_metadata(
            hybrid.recommend(_load_valid_requests(spark, data_dir), model), tracks
        )
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of the catalogue that are recommendable and actually recommended."""
    model, tracks = _prepare_model_and_tracks(spark, data_dir)
    return evaluation.catalog_coverage(
        tracks,
        model.tracks,
        hybrid.recommend(_load_valid_requests(spark, data_dir), model),
    )
