"""Batch validation and processing of serving-layer requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    isnotnull,
    lit,
    split,
    struct,
    when,
)

from tunelake.functions.scalars import has_text
from tunelake.operators.joins import join_dimension
from tunelake.operators.ranking import add_row_numbers
from tunelake.operators.silver import MEASURE_BOUNDS
from tunelake.registry import CONTRACTS

DEFAULT_RESULTS = 10
MAX_RESULTS = 100
MAX_SEEDS = 5
# Catalog IDs are 22 alphanumeric characters.
ID_PATTERN = r"\A[A-Za-z0-9]{22}\z"


def parse_recommendation_requests(requests: DataFrame) -> DataFrame:
    """Validate and deduplicate recommendation requests, adding a `status` and, if accepted, a `seeds` array.

    Supports streaming input, where seen request IDs are kept in state for deduplication.
    """
    liked_ids = when(
        has_text("liked_track_ids"), split("liked_track_ids", ",")
    ).otherwise(array())
    num_results = coalesce("n", lit(DEFAULT_RESULTS))
    status = (
        when(~has_text("target_id"), "bad_user")
        .when(~num_results.between(1, MAX_RESULTS), "bad_n")
        .when(
            ~forall(liked_ids, lambda track_id: track_id.rlike(ID_PATTERN)), "bad_ids"
        )
        .otherwise("accepted")
    )
    parsed = requests.filter(col("endpoint") == "recommendations").withColumn(
        "status", status
    )
    seeds = when(col("status") == "accepted", F.slice(liked_ids, 1, MAX_SEEDS)).alias(
        "seeds"
    )
    parsed = parsed.select(
        "request_id",
        col("target_id").alias("user_id"),
        num_results.alias("n"),
        "status",
        seeds,
    )
    return (
        parsed.dropDuplicates(["request_id"])
        if parsed.isStreaming
        else parsed.distinct()
    )


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the request_id, user_id, n and seeds of each valid recommendation request."""
    return (
        parse_recommendation_requests(requests)
        .filter(col("status") == "accepted")
        .drop("status")
    )


def _resolve_lookups(
    requests: DataFrame, endpoint: str, dimension: DataFrame, join_key: str
) -> DataFrame:
    lookups = (
        requests.filter(col("endpoint") == endpoint)
        .select("request_id", col("target_id").alias(join_key))
        .distinct()
    )
    joined = join_dimension(
        lookups, dimension.withColumn("found", lit(True)), join_key, "left"
    )
    return joined.select(
        "request_id", isnotnull("found").alias("found"), *dimension.columns
    )


def artist_details(requests: DataFrame, dim_artists: DataFrame) -> DataFrame:
    """Left join artist lookups to the artist dimension, flagging matches as `found`."""
    return _resolve_lookups(requests, "artists", dim_artists, "artist_id")


def track_details(
    requests: DataFrame, dim_tracks: DataFrame, fact_audio_features: DataFrame
) -> DataFrame:
    """Left join track lookups to the track dimension and any audio features, flagging matched tracks as `found`."""
    audio_features = fact_audio_features.select(
        "track_id",
        lit(True).alias("has_audio_features"),
        *MEASURE_BOUNDS,
        "mode",
        col("duration_ms").alias("audio_duration_ms"),
    )
    enriched_tracks = dim_tracks.join(audio_features, "track_id", "left")
    return _resolve_lookups(requests, "tracks", enriched_tracks, "track_id").fillna(
        {"has_audio_features": False}
    )


def build_track_responses(details: DataFrame) -> DataFrame:
    """Format matched track lookups as responses, with the audio features nested in a struct."""
    audio_struct = struct(
        *MEASURE_BOUNDS, "mode", col("audio_duration_ms").alias("duration_ms")
    )
    audio_features = when(col("has_audio_features"), audio_struct).alias(
        "audio_features"
    )
    track_columns = [field.name for field in CONTRACTS["dim_tracks"].fields]
    return details.filter("found").select("request_id", *track_columns, audio_features)


def get_served_ids(profiles: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return all distinct user IDs, numbered in sort order, and all track IDs."""
    user_ids = add_row_numbers(
        profiles.select(col("user_id").alias("id")).distinct(), "id", "sort_order"
    )
    track_ids = tracks.select(lit("track").alias("kind"), col("track_id").alias("id"))
    return user_ids.select(lit("user").alias("kind"), "*").unionByName(
        track_ids, allowMissingColumns=True
    )
