"""Spark session setup and helpers for materializing DataFrames to the shared checkpoint directory."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunelake.sources.folders import resolve_hadoop_path

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs repeat many small plans; a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SETTINGS_LOCK = threading.Lock()
_CHECKPOINT_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_JOB_CHECKPOINTS: ContextVar[list[DataFrame]] = ContextVar("job_stages")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the recommended settings; `settings` override them."""
    builder = SparkSession.builder.appName("tunelake").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    with _SETTINGS_LOCK:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tunelake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, reader_session: SparkSession | None = None) -> DataFrame:
    """Checkpoint a DataFrame to Parquet so it survives executor loss. Read it back with `reader_session` if given."""
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    checkpoint = (
        (reader_session or df.sparkSession).read.schema(df.schema).parquet(path)
    )
    _CHECKPOINT_DIRS[checkpoint] = path
    _JOB_CHECKPOINTS.get([]).append(checkpoint)
    return checkpoint


def materialize_partitioned(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Materialize a DataFrame partitioned by a few boolean columns, enabling partition pruning on them."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "stage")
    # Allow one open writer per output partition so tasks don't have to buffer and sort their rows.
    with temporary_settings(
        spark,
        {"spark.sql.maxConcurrentOutputFileWriters": str(2 ** len(partition_cols) + 1)},
    ):
        df.write.partitionBy(*partition_cols).parquet(path)
    checkpoint = spark.read.schema(df.schema).parquet(path)
    _CHECKPOINT_DIRS[checkpoint] = path
    _JOB_CHECKPOINTS.get([]).append(checkpoint)
    return checkpoint


def materialize_measured(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    checkpoint = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpoint, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    checkpoint, metrics = materialize_measured(df, rows=count("*"))
    return checkpoint, metrics["rows"]


def release_checkpoints(*checkpoints: DataFrame) -> None:
    """Delete the files backing DataFrames materialized in this run. Other DataFrames are ignored."""
    for checkpoint in checkpoints:
        if path := _CHECKPOINT_DIRS.pop(checkpoint, None):
            fs, hadoop_path = resolve_hadoop_path(checkpoint.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def releasing_stages() -> Iterator[None]:
    """On exit, release all checkpoints created in the block or decorated job. Its result must not depend on them."""
    checkpoints: list[DataFrame] = []
    token = _JOB_CHECKPOINTS.set(checkpoints)
    try:
        yield
    finally:
        _JOB_CHECKPOINTS.reset(token)
        release_checkpoints(*checkpoints)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a job report, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel(
    spark: SparkSession, action: Callable[[str], T], names: Iterable[str]
) -> dict[str, T]:
    """Run a few independent Spark actions concurrently and return their results by name."""
    with ThreadPoolExecutor() as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = {
            name: pool.submit(copy_context().run, wrap_target(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def materialize_all(
    spark: SparkSession, dfs: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_in_parallel(spark, lambda name: materialize(dfs[name]), dfs)
