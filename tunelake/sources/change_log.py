"""Append-only change logs for streaming tables, so write cost depends only on the micro-batch size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tunelake.operators.ranking import SortOrder, keep_first
from tunelake.session import create_small_df
from tunelake.sources.folders import list_child_names
from tunelake.sources.tables import (
    read_commit_metadata,
    get_current_version,
    draft_table,
    is_committed,
)


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table: a compacted base plus one directory for each subsequent batch.

    With `keys`, the table keeps the first row per key by `order`, which may reference the `batch` column. Rows
    are deduplicated on read, and permanently on compaction. Without keys, all rows are kept.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    order: SortOrder = ()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch idempotently. Replaying a batch overwrites its rows rather than duplicating them."""
        batch_df = df.withColumn("batch", lit(batch_id).cast("bigint"))
        self._settled(batch_df).write.parquet(self._folder(batch_id), "overwrite")

    def read(self) -> DataFrame:
        return self._current()[0].drop("batch")

    def compact(self) -> None:
        """Atomically merge the committed batches into a new base. Safe to run while the stream is active."""
        df, pending_ids = self._current()
        if pending_ids:
            draft_table(df, f"{self.path}/base").commit(last_batch=pending_ids[-1])

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/changes/{batch_id}"

    def _settled(self, df: DataFrame) -> DataFrame:
        return keep_first(df, self.keys, self.order) if self.keys else df

    def _stored(self, *paths: str) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def _current(self) -> tuple[DataFrame, list[int]]:
        """Return the current snapshot and the IDs of committed batches not yet compacted into the base."""
        base_path = get_current_version(self.spark, f"{self.path}/base")
        last_compacted_id = (
            read_commit_metadata(self.spark, base_path)["last_batch"]
            if base_path
            else -1
        )
        batch_ids = sorted(
            int(name)
            for name in list_child_names(self.spark, f"{self.path}/changes")
            if name.isdigit()
        )
        pending_ids = [
            batch_id for batch_id in batch_ids if batch_id > last_compacted_id
        ]
        if pending_ids and not is_committed(self.spark, self._folder(pending_ids[-1])):
            pending_ids.pop()
        base_df = self._stored(*filter(None, [base_path]))
        return (
            self._settled(base_df.union(self._stored(*map(self._folder, pending_ids))))
            if pending_ids
            else base_df
        ), pending_ids
