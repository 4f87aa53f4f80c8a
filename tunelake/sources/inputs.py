"""Schemas and reader for the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Audio features that the provider returns for each track.
MEASURES = (
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)
_MEASURE_FIELDS = ", ".join(
    f"{name} {'int' if name == 'mode' else 'double'}" for name in MEASURES
)

TRACK_SCHEMA = (
    "id string, name string, popularity bigint, duration_ms bigint, explicit boolean, "
    "artists array<struct<id string, name string>>, album struct<id string, name string, release_date string>"
)
AUDIO_FEATURES_SCHEMA = (
    f"id string, {_MEASURE_FIELDS}, duration_ms bigint, time_signature double"
)
ARTIST_SCHEMA = "id string, name string, popularity bigint, followers struct<total bigint>, genres array<string>"

RECORD_SCHEMAS = {
    "tracks": TRACK_SCHEMA,
    "audio_features": AUDIO_FEATURES_SCHEMA,
    "artists": ARTIST_SCHEMA,
}
DATASETS = tuple(RECORD_SCHEMAS)

_SOURCE_METADATA_FIELDS = "file_path string, pos int, landed_at timestamp_ntz"

INPUT_SCHEMAS = {
    "bronze_tracks": f"{_SOURCE_METADATA_FIELDS}, {TRACK_SCHEMA}",
    "bronze_audio_features": f"{_SOURCE_METADATA_FIELDS}, {AUDIO_FEATURES_SCHEMA}",
    "bronze_artists": f"{_SOURCE_METADATA_FIELDS}, {ARTIST_SCHEMA}",
    "bronze_files": "file_path string, landed_at timestamp_ntz, body string",
    "source_pages": (
        "page_id bigint, user_id string, fetched_at timestamp_ntz, endpoint string, time_range string, "
        f"genre string, page_offset int, tracks array<struct<{TRACK_SCHEMA}>>, artists array<struct<{ARTIST_SCHEMA}>>"
    ),
    "provider_responses": (
        "response_id bigint, fetched_at timestamp_ntz, endpoint string, provider_id string, href string, "
        f"track_title string, {_MEASURE_FIELDS}"
    ),
    "manifest_ids": "id string, dataset string, added_at timestamp_ntz",
    "listening_history": (
        "track_id string, user_id string, played_at timestamp_ntz, context_type string, ms_played bigint, "
        "landed_at timestamp_ntz"
    ),
    "api_requests": (
        "request_id bigint, workspace_id bigint, requested_at timestamp_ntz, endpoint string, target_id string, "
        "n int, liked_track_ids string, latency_ms double"
    ),
    "taste_profiles": "user_id string, feature string, weight double",
    "task_runs": (
        "attempt_id bigint, workspace_id bigint, stage string, task_name string, logical_date date, try_number int, "
        "run_state string, started_at timestamp_ntz, ended_at timestamp_ntz, row_count bigint, "
        "input_datasets array<string>, output_dataset string, "
        "output_fields array<struct<name string, data_type string, required boolean>>"
    ),
    "cloud_costs": (
        "workspace_id bigint, usage_date date, service_name string, cost_usd double, exported_at timestamp_ntz"
    ),
    "recommendation_ratings": (
        "rating_id bigint, user_id string, track_id string, rating double, rated_at timestamp_ntz"
    ),
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
