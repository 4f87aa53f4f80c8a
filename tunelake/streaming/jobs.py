"""Streaming jobs. Each takes a streaming DataFrame and a directory for its output and checkpoint.

These jobs accept arbitrarily late data, so none uses a watermark. A micro-batch only appends its own changes and
looks up its own keys in Spark's state store; it never reads or rewrites the output of earlier batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, desc, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tunelake.operators import ingestion, listening, monitoring, silver
from tunelake.operators.joins import join_dimension
from tunelake.operators.ranking import SortOrder
from tunelake.operators.requests import filter_valid_requests
from tunelake.recommender.hybrid import COLLAB_WEIGHT, recommend
from tunelake.recommender.model import Recommender
from tunelake.session import materialize, releasing_stages, temporary_settings
from tunelake.sources import tables
from tunelake.sources.change_log import ChangeLog

RESPONSE_SCHEMA = "request_id bigint, rank int, user_id string, track_id string, score double, reason string"
# For jobs with state for every id, request or play: keep state on local disk and upload only each batch's changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, with callbacks to read and compact its output."""

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]
    compact: Callable[[], None]
    settings: dict[str, str] = field(default_factory=dict)

    def with_settings(self, settings: dict[str, str]) -> StreamJob:
        """Return a copy with additional Spark settings scoped to this job."""
        return replace(self, settings=self.settings | settings)

    def start(self, **trigger) -> StreamingQuery:
        """Start the query, or resume from its checkpoint, with a trigger such as `processingTime="1 minute"`."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        # A query copies the session config at startup, so the settings can be restored afterwards.
        with temporary_settings(self.spark, self.settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def _schema_ddl(stream_df: DataFrame) -> str:
    return stream_df.schema.toNullable().toDDL()


def _build_change_log_job(
    stream_df: DataFrame, folder: str, keys: Sequence[str] = (), order: SortOrder = ()
) -> StreamJob:
    """Build a job that appends each micro-batch's new or updated rows to a change log."""
    change_log = ChangeLog(
        stream_df.sparkSession, f"{folder}/table", _schema_ddl(stream_df), keys, order
    )
    writer = stream_df.writeStream.outputMode("update").foreachBatch(change_log.append)
    return StreamJob(
        stream_df.sparkSession, writer, folder, change_log.read, change_log.compact
    )


def silver_tracks(raw_tracks: DataFrame, folder: str) -> StreamJob:
    """Maintain the silver track table, keeping each track's first record by path and position even if it is late."""
    tracks = silver.flatten_tracks(
        raw_tracks.filter(silver.is_valid_record("tracks")), *silver.FILE_ORDER
    )
    job = _build_change_log_job(tracks, folder, ["track_id"], silver.FILE_ORDER)
    return replace(job, read=lambda: job.read().drop(*silver.FILE_ORDER))


def listening_facts(
    history: DataFrame, dim_tracks: DataFrame, folder: str
) -> StreamJob:
    """Maintain the play fact table, handling late, duplicate and corrected records."""
    track_attributes = dim_tracks.select(
        "track_id", "primary_artist_id", "primary_genre"
    )
    plays = join_dimension(
        history.filter(listening.is_valid_play()), track_attributes, "track_id"
    ).select(*listening.PLAY_COLUMNS, "primary_artist_id", "primary_genre", "landed_at")
    job = _build_change_log_job(
        plays, folder, listening.PLAY_KEY, listening.delivery_order()
    )
    return replace(job, read=lambda: job.read().drop("landed_at"))


def new_ids(pages: DataFrame, known: DataFrame, folder: str) -> StreamJob:
    """Emit each track and artist id once, on first occurrence, excluding ids in `known` when the job first started.

    The known ids seed the state in the first micro-batch. Deduplication uses an aggregation, so references are
    partially aggregated before the shuffle and frequently credited artists do not cause skew.
    """
    spark = pages.sparkSession
    referenced_ids = ingestion.extract_referenced_ids(pages)
    known_path = f"{folder}/known"
    if not tables.get_current_version(spark, known_path):
        tables.write_table(known.select(*referenced_ids.columns), known_path)
    known_ids = spark.readStream.schema(_schema_ddl(referenced_ids)).parquet(
        tables.get_current_version(spark, known_path)
    )
    all_ids = referenced_ids.unionByName(
        known_ids.withColumn("listed", lit(True)), allowMissingColumns=True
    )
    # In a streaming query, current_timestamp() is the micro-batch timestamp, which stays the same on replay.
    all_ids = all_ids.withColumn("batch_time", current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")) & (count("listed") == 0)
    first_seen_ids = (
        all_ids.groupBy(*referenced_ids.columns)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return _build_change_log_job(first_seen_ids, folder).with_settings(
        LARGE_STATE_SETTINGS
    )


def batch_quality(raw_features: DataFrame, folder: str) -> StreamJob:
    """Maintain the hourly rate of invalid audio feature records."""
    return _build_change_log_job(
        silver.compute_hourly_drop_rate(raw_features),
        folder,
        ["landed_hour"],
        [desc("batch")],
    )


def hourly_listening(history: DataFrame, folder: str) -> StreamJob:
    """Maintain play counts per hour and listening context."""
    job = _build_change_log_job(
        listening.hourly_plays(history),
        folder,
        ["hour_start", "context_type"],
        [desc("batch")],
    )
    return job.with_settings(LARGE_STATE_SETTINGS)


def deadline_alerts(runs: DataFrame, folder: str) -> StreamJob:
    """Log every attempt that ends after its stage's deadline. The file sink commits each micro-batch exactly once."""
    spark = runs.sparkSession
    alerts = monitoring.find_late_attempts(runs)
    table_path = f"{folder}/table"
    writer = alerts.writeStream.format("parquet").option("path", table_path)
    return StreamJob(
        spark,
        writer,
        folder,
        lambda: tables.read_incremental_table(spark, table_path, _schema_ddl(alerts)),
        lambda: None,
    )


def recommendations(
    requests: DataFrame,
    model: Recommender,
    folder: str,
    collab_weight: float = COLLAB_WEIGHT,
) -> StreamJob:
    """Generate recommendations once per valid request. Per-batch output directories make replays idempotent."""
    spark = requests.sparkSession
    change_log = ChangeLog(spark, f"{folder}/table", RESPONSE_SCHEMA)

    @releasing_stages()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the deduplication state is updated exactly once. Recommendations are then planned
        # in the caller's session, because a stateful stream's session has adaptive query execution disabled.
        change_log.append(
            recommend(materialize(batch_df, spark), model, collab_weight), batch_id
        )

    writer = filter_valid_requests(requests).writeStream.foreachBatch(process_batch)
    return StreamJob(
        spark, writer, folder, change_log.read, change_log.compact, LARGE_STATE_SETTINGS
    )
