"""The ingestion manifest, which tracks ingested IDs so they are not fetched again."""

from __future__ import annotations

import logging
import re
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tunelake.functions.times import timestamp_literal
from tunelake.session import create_small_df
from tunelake.sources.tables import (
    read_commit_metadata,
    list_committed_versions,
    draft_table,
)

log = logging.getLogger(__name__)

_SCHEMA = "dataset string, id string, added_at timestamp_ntz, updated_at timestamp_ntz"
# Parquet and Hadoop error messages that indicate a corrupt file rather than unreachable storage.
_CORRUPT_FILE_PATTERN = re.compile(
    "not a Parquet file|corrupted file|ParquetDecodingException|TProtocolException|ChecksumException"
)


class Manifest:
    """An append-only log of ingested IDs. Each update writes a new directory that is visible only once committed.

    If any update is corrupt, the whole manifest is treated as empty rather than partially read, and the next
    update resets it. Any other read failure is raised.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._verified: list[str] = []

    def ids(self) -> DataFrame:
        """Return all recorded (dataset, id, added_at) rows."""
        return self._rows().drop("updated_at")

    def last_updated(self) -> DataFrame:
        """Return the time IDs were last added to each dataset."""
        return (
            self._rows().groupBy("dataset").agg(F.max("updated_at").alias("updated_at"))
        )

    def add(self, new_ids: DataFrame) -> None:
        """Atomically append (dataset, id, added_at) rows, which must not already be in the manifest."""
        now = timestamp_literal(datetime.now(UTC).replace(tzinfo=None))
        updates = self._updates()
        needs_reset = list(updates) != self._verified and not self._is_intact(updates)
        additions = new_ids.select("dataset", "id", "added_at", now.alias("updated_at"))
        draft_table(additions, self.path).commit(afresh=needs_reset)

    def _updates(self) -> dict[str, int]:
        """Map each update directory since the last reset to its committed row count."""
        updates = {}
        for version_dir in list_committed_versions(self.spark, self.path):
            metadata = read_commit_metadata(self.spark, version_dir)
            updates = ({} if metadata.get("afresh") else updates) | {
                version_dir: metadata.get("rows", 0)
            }
        return updates

    def _is_intact(self, updates: dict[str, int]) -> bool:
        manifest_df = self.spark.read.schema(_SCHEMA).parquet(*updates)
        try:
            # The hash forces Spark to decode every column instead of just counting rows from the Parquet footers.
            intact = manifest_df.agg(count("*"), F.max(F.hash("*"))).first()[0] >= sum(
                updates.values()
            )
        except (Py4JJavaError, PySparkException) as error:
            if not _CORRUPT_FILE_PATTERN.search(str(error)):
                raise
            intact = False
        if not intact:
            log.warning("The manifest at %s is damaged and counts as empty", self.path)
        self._verified = list(updates) if intact else []
        return intact

    def _rows(self) -> DataFrame:
        if (updates := self._updates()) and self._is_intact(updates):
            return self.spark.read.schema(_SCHEMA).parquet(*updates)
        return create_small_df(self.spark, [], _SCHEMA)
