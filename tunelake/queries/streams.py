"""Queries that run each streaming job on a replay of its input table until all data is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunelake.queries import catalog
from tunelake.queries.models import train_and_save
from tunelake.session import materialize, new_scratch_path
from tunelake.sources.inputs import read_input
from tunelake.streaming import jobs
from tunelake.streaming.feeds import replay_as_stream, count_input_splits

__all__ = [
    "stream_bronze_to_silver",
    "stream_new_ids",
    "stream_batch_quality",
    "stream_listening_facts",
    "stream_hourly_listening",
    "stream_recommendations",
    "stream_sla_misses",
]

MIN_PARTITIONS = 4


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[..., jobs.StreamJob],
    *job_args,
) -> DataFrame:
    """Run a job over a full table. Spark never coalesces state partitions, so their count scales with input size."""
    num_partitions = max(
        MIN_PARTITIONS, count_input_splits(read_input(spark, data_dir, table))
    )
    stream_job = job(
        replay_as_stream(spark, data_dir, table),
        *job_args,
        new_scratch_path(spark, "stream"),
    )
    return stream_job.with_settings(
        {"spark.sql.shuffle.partitions": str(num_partitions)}
    ).catch_up()


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the silver track table on each micro-batch."""
    return _run_stream_job(spark, data_dir, "bronze_tracks", jobs.silver_tracks)


def stream_new_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit deduplicated track and artist IDs that are missing from the manifest."""
    manifest_ids = read_input(spark, data_dir, "manifest_ids")
    return _run_stream_job(spark, data_dir, "source_pages", jobs.new_ids, manifest_ids)


def stream_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly share of invalid audio feature records."""
    return _run_stream_job(spark, data_dir, "bronze_audio_features", jobs.batch_quality)


def stream_listening_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the play fact table with artist and genre, handling late, duplicate and corrected events."""
    tracks = catalog.dim_tracks(spark, data_dir).select(
        "track_id", "primary_artist_id", "primary_genre"
    )
    return _run_stream_job(
        spark, data_dir, "listening_history", jobs.listening_facts, materialize(tracks)
    )


def stream_hourly_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by hour and listening context."""
    return _run_stream_job(spark, data_dir, "listening_history", jobs.hourly_listening)


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of recommendation requests from a saved model."""
    model, _, _ = train_and_save(spark, data_dir)
    return _run_stream_job(spark, data_dir, "api_requests", jobs.recommendations, model)


def stream_sla_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each task attempt that ends after its stage's SLA deadline."""
    return _run_stream_job(spark, data_dir, "task_runs", jobs.deadline_alerts)
