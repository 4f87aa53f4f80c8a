"""Batch serving from a saved model and the persisted gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunelake.operators.requests import (
    filter_valid_requests,
    track_details,
    build_track_responses,
)
from tunelake.plans.gold import read_registered_table
from tunelake.plans.training import load_latest_model
from tunelake.recommender.hybrid import COLLAB_WEIGHT, recommend, with_metadata
from tunelake.session import materialize, releasing_stages
from tunelake.sources.tables import write_json_lines, write_table


@releasing_stages()
def serve_recommendations(
    requests: DataFrame,
    models_dir: str,
    gold_dir: str,
    path: str,
    collab_weight: float = COLLAB_WEIGHT,
) -> DataFrame:
    """Write and return recommendations for all valid requests."""
    spark = requests.sparkSession
    recommendations = recommend(
        materialize(filter_valid_requests(requests)),
        load_latest_model(spark, models_dir),
        collab_weight,
    )
    return write_table(
        with_metadata(
            recommendations, read_registered_table(spark, gold_dir, "dim_tracks")
        ),
        path,
    )


def serve_track_details(
    requests: DataFrame, dim_tracks: DataFrame, fact: DataFrame, path: str
) -> DataFrame:
    """Return all track lookup results, and write the matches as the next version of a JSON Lines export."""
    details = materialize(track_details(requests, dim_tracks, fact))
    write_json_lines(build_track_responses(details), path)
    return details
