"""Queries that ingest source responses into raw batch files and read them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, from_json, isnull, lit, size

from tunelake.operators import ingestion
from tunelake.operators.ranking import union_all
from tunelake.plans import ingest
from tunelake.session import new_scratch_path
from tunelake.sources import bronze
from tunelake.sources.files import write_files
from tunelake.sources.inputs import read_input
from tunelake.sources.manifest import Manifest

__all__ = [
    "read_bronze_batches",
    "bronze_file_audit",
    "land_personal_lists",
    "merged_user_artists",
    "user_search_genres",
    "catalog_top_genres",
    "genre_search_hits",
    "candidate_tracks",
    "artist_fetch_plan",
    "resolve_provider_features",
    "ingest_cycle",
    "backfill_audio_features",
    "manifest_update",
]

# Summary fields that identify a batch element, covering all three record types.
_OVERVIEW_SCHEMA = "id string, name string, popularity bigint, tempo double, album struct<id string>, followers struct<total bigint>"


def restore_bronze(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived bronze files into a scratch directory, and return its path."""
    bronze_dir = new_scratch_path(spark, "bronze")
    write_files(read_input(spark, data_dir, "bronze_files"), bronze_dir)
    return bronze_dir


def restore_manifest(spark: SparkSession, data_dir: str) -> Manifest:
    """Create a persisted manifest seeded with the archived ids."""
    manifest = Manifest(spark, new_scratch_path(spark, "manifest"))
    manifest.add(_read_manifest_ids(spark, data_dir))
    return manifest


def _read_source_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "source_pages")


def _read_manifest_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "manifest_ids")


def _read_provider_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "provider_responses")


def read_bronze_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw batch element, with its file path, position and summary fields."""
    elements = bronze.batch_elements(
        bronze.read_batches(spark, restore_bronze(spark, data_dir))
    )
    return elements.withColumn("record", from_json("element", _OVERVIEW_SCHEMA)).select(
        "file_path",
        "pos",
        "dataset",
        isnull("element").alias("is_null"),
        "record.id",
        "record.name",
        "record.popularity",
        "record.tempo",
        col("record.album.id").alias("album_id"),
        col("record.followers.total").alias("followers"),
    )


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which bronze files can be loaded and why the rest are rejected."""
    return bronze.audit_files(read_input(spark, data_dir, "bronze_files"))


def land_personal_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write users' top and followed lists as raw batches, and return a summary of each."""
    return ingest.land_personal_lists(
        _read_source_pages(spark, data_dir), new_scratch_path(spark, "bronze")
    )


def merged_user_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per user and top or followed artist, with merged genre tags."""
    return ingestion.merge_user_artists(
        ingestion.extract_favourite_artists(_read_source_pages(spark, data_dir))
    ).select(
        "user_id",
        "artist_id",
        "name",
        "popularity",
        col("followers.total").alias("followers"),
        array_join("genres", ",").alias("genres"),
        size("genres").alias("genre_count"),
        "entries",
    )


def user_search_genres(
    spark: SparkSession, data_dir: str, genres: Sequence[str] | None = None
) -> DataFrame:
    """Return the genres used for each user's catalogue search."""
    return ingestion.select_search_genres(_read_source_pages(spark, data_dir), genres)


def catalog_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent genre tags among users' top and followed artists."""
    return ingestion.get_top_genres(_read_source_pages(spark, data_dir))


def genre_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search results for each user's selected genres, one row per user and track."""
    hits = ingestion.get_search_hits(_read_source_pages(spark, data_dir))
    return hits.select(
        "user_id",
        "track_id",
        "genre",
        "hit_number",
        "record.name",
        "record.popularity",
        "hits",
    )


def candidate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's search results and top tracks, flagged as new if absent from the manifest."""
    candidates = ingestion.flag_new_tracks(
        ingestion.candidate_tracks(_read_source_pages(spark, data_dir)),
        _read_manifest_ids(spark, data_dir),
    )
    return candidates.select(
        "user_id", "track_id", "origin", "record.name", "record.popularity", "is_new"
    )


def artist_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion cycle's new artists and whether their details still need to be fetched."""
    pages = _read_source_pages(spark, data_dir)
    known_ids = _read_manifest_ids(spark, data_dir)
    new_tracks = ingestion.get_new_track_records(
        ingestion.candidate_tracks(pages), known_ids
    )
    return ingestion.artist_fetch_plan(
        ingestion.extract_favourite_artists(pages), new_tracks, known_ids
    )


def resolve_provider_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the external provider's audio features to catalogue track ids."""
    return ingest.resolve_features(_read_provider_responses(spark, data_dir))


def ingest_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new records from the source responses, and return the records written."""
    manifest = restore_manifest(spark, data_dir)
    bronze_dir = new_scratch_path(spark, "bronze")
    records = ingest.ingest_cycle(
        _read_source_pages(spark, data_dir),
        _read_provider_responses(spark, data_dir),
        manifest,
        bronze_dir,
    ).records
    padded_features = records["audio_features"].withColumns(
        {"name": lit(None), "popularity": lit(None)}
    )
    return union_all(
        df.select(lit(dataset).alias("dataset"), "id", "name", "popularity")
        for dataset, df in (records | {"audio_features": padded_features}).items()
    )


def backfill_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing audio features for previously ingested tracks, and return the new records."""
    existing_features = read_input(spark, data_dir, "bronze_audio_features")
    bronze_dir = new_scratch_path(spark, "bronze")
    records = ingest.backfill_audio_features(
        _read_manifest_ids(spark, data_dir),
        existing_features,
        _read_provider_responses(spark, data_dir),
        bronze_dir,
    )
    return records.withColumnRenamed("id", "track_id")


def manifest_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all bronze track and artist ids into the manifest, and report discrepancies between the two."""
    bronze_tables = {
        dataset: read_input(spark, data_dir, f"bronze_{dataset}")
        for dataset in ("tracks", "artists")
    }
    return ingest.update_manifest(restore_manifest(spark, data_dir), bronze_tables)
