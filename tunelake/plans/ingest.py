"""Ingest new records into bronze and keep the manifest in sync."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, md5

from tunelake.functions.times import timestamp_literal
from tunelake.operators import ingestion
from tunelake.operators.ranking import union_all
from tunelake.session import (
    run_in_parallel,
    materialize,
    materialize_with_count,
    release_checkpoints,
    create_small_df,
)
from tunelake.sources.bronze import build_batch_files
from tunelake.sources.files import write_files
from tunelake.sources.inputs import DATASETS, RECORD_SCHEMAS
from tunelake.sources.manifest import Manifest

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionResult:
    """Raw records written by an ingestion cycle and their counts, keyed by dataset."""

    records: dict[str, DataFrame]
    counts: dict[str, int]


def _get_last_fetch_time(responses: DataFrame) -> datetime:
    """Return the latest `fetched_at`, used instead of wall-clock time so that reruns write to the same paths."""
    return responses.agg(F.max("fetched_at")).first()[0]


def ingest_cycle(
    pages: DataFrame,
    responses: DataFrame,
    manifest: Manifest,
    bronze_dir: str,
    genres: Sequence[str] | None = None,
    tracks_per_genre: int = ingestion.TRACKS_PER_GENRE,
) -> IngestionResult:
    """Ingest the tracks, audio features and artists not yet in the manifest, then update the manifest.

    Nothing is written if there are no new tracks. A cycle that fails before the manifest update is safe to
    retry: it writes the same files to the same paths.
    """
    spark = pages.sparkSession
    known_ids = manifest.ids()
    favourite_artists = materialize(ingestion.extract_favourite_artists(pages))
    candidates = ingestion.candidate_tracks(
        pages, genres, tracks_per_genre, favourite_artists
    )
    new_tracks, track_count = materialize_with_count(
        ingestion.get_new_track_records(candidates, known_ids)
    )
    if not track_count:
        log.info("No new tracks; nothing ingested")
        release_checkpoints(favourite_artists, new_tracks)
        empty_records = {
            name: create_small_df(spark, [], schema)
            for name, schema in RECORD_SCHEMAS.items()
        }
        return IngestionResult(empty_records, dict.fromkeys(DATASETS, 0))

    fetch_plan = materialize(
        ingestion.artist_fetch_plan(favourite_artists, new_tracks, known_ids)
    )
    related_records = {
        "audio_features": ingestion.build_feature_records(responses, new_tracks),
        "artists": ingestion.get_new_artist_records(
            pages, favourite_artists, fetch_plan
        ),
    }
    batches = {"tracks": (new_tracks, track_count)}
    batches |= run_in_parallel(
        spark,
        lambda name: materialize_with_count(related_records[name]),
        related_records,
    )
    cycle_ts = _get_last_fetch_time(pages)
    write_files(
        union_all(
            build_batch_files(*batches[name], name, cycle_ts) for name in DATASETS
        ),
        bronze_dir,
    )

    new_ids = new_tracks.selectExpr("'tracks' AS dataset", "id").union(
        fetch_plan.selectExpr("'artists'", "artist_id")
    )
    manifest.add(new_ids.withColumn("added_at", timestamp_literal(cycle_ts)))
    release_checkpoints(favourite_artists, fetch_plan)
    counts = {name: count for name, (_, count) in batches.items()}
    log.info("Records ingested: %s", counts)
    return IngestionResult(
        {name: records for name, (records, _) in batches.items()}, counts
    )


def backfill_audio_features(
    known_ids: DataFrame,
    existing_features: DataFrame,
    responses: DataFrame,
    bronze_dir: str,
) -> DataFrame:
    """Ingest and return audio features for known tracks that are missing from `existing_features`."""
    track_ids = ingestion.get_known_ids(known_ids, "tracks", "id")
    missing_ids, missing_count = materialize_with_count(
        track_ids.join(existing_features.select("id").distinct(), "id", "left_anti")
    )
    records, record_count = materialize_with_count(
        ingestion.build_feature_records(responses, missing_ids)
    )
    if record_count:
        write_files(
            build_batch_files(
                records, record_count, "audio_features", _get_last_fetch_time(responses)
            ),
            bronze_dir,
        )
    release_checkpoints(missing_ids)
    skipped_count = track_ids.count() - missing_count
    log.info(
        "Audio feature backfill: %d tracks missing, %d skipped, %d written",
        missing_count,
        skipped_count,
        record_count,
    )
    return records


def resolve_features(responses: DataFrame) -> DataFrame:
    """Return the provider's audio features by track ID, logging the resolved and unresolved track counts."""
    features, resolved_count = materialize_with_count(
        ingestion.resolve_provider_features(responses)
    )
    unresolved_count = (
        ingestion.get_provider_id_mapping(responses).count() - resolved_count
    )
    log.info(
        "Provider features: %d tracks resolved, %d unresolved",
        resolved_count,
        unresolved_count,
    )
    return features


def update_manifest(manifest: Manifest, bronze: dict[str, DataFrame]) -> DataFrame:
    """Add bronze IDs missing from the manifest and return the reconciliation computed before the update."""
    reconciliation = materialize(ingestion.reconcile_manifest(manifest.ids(), bronze))
    new_ids = reconciliation.filter(col("status") == "added")
    if not new_ids.isEmpty():
        manifest.add(new_ids)
    return reconciliation


def land_personal_lists(pages: DataFrame, bronze_dir: str) -> DataFrame:
    """Write each top or followed list to a batch file named after its page, and return the status of every list."""
    batches = ingestion.build_user_list_batches(pages)
    path = format_string("%s/page_%d_%s.json", "folder", "page_id", md5("body"))
    batch_files = batches.filter(col("status") == "written").select(
        path.alias("file_path"), "body"
    )
    write_files(batch_files, bronze_dir)
    return batches.drop("body")
