"""Read and write whole text files on the executors as (file_path, body) DataFrames.

Spark's file source skips names starting with a dot or an underscore, and its writer generates its own
file names. Raw batches need every file and exact names, so tasks use Arrow file systems instead.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from tunelake.functions.scalars import sum_or_zero
from tunelake.session import materialize_measured, create_small_df
from tunelake.sources.folders import qualified_uri

READ_BATCH_BYTES = 32 << 20
TASK_BYTES = 128 << 20
_LISTING_SCHEMA = "file_path string, size bigint"


def _arrow_uri(spark: SparkSession, path: str) -> str:
    return re.sub(r"^s3[an]:", "s3:", qualified_uri(spark, path))


def read_files(
    spark: SparkSession, base_dir: str, subdirs: Sequence[str], suffix: str
) -> DataFrame:
    """Recursively read all files ending in `suffix` under `subdirs`. Paths are relative to `base_dir`."""
    uri = _arrow_uri(spark, base_dir)

    def make_lister(recursive: bool):
        def list_paths(batches):
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                for entry in fs.get_file_info(
                    [f"{root}/{path}" for path in batch["file_path"].to_pylist()]
                ):
                    is_dir = entry.type == FileType.Directory
                    infos = (
                        fs.get_file_info(FileSelector(entry.path, recursive=recursive))
                        if is_dir
                        else [entry]
                    )
                    matches = [
                        info
                        for info in infos
                        if (
                            info.path.endswith(suffix)
                            if info.is_file
                            else not recursive
                        )
                    ]
                    paths = pa.array(
                        [info.path[len(root) + 1 :] for info in matches], pa.string()
                    )
                    sizes = pa.array([info.size for info in matches], pa.int64())
                    yield pa.record_batch({"file_path": paths, "size": sizes})

        return list_paths

    def read_partition(batches):
        fs, root = FileSystem.from_uri(uri)
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                with fs.open_input_stream(f"{root}/{path}", compression=None) as stream:
                    body = stream.read()
                rows.append({"file_path": path, "body": body.decode(errors="replace")})
                buffered_bytes += len(body)
                if buffered_bytes >= READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    parallelism = spark.sparkContext.defaultParallelism
    listing, metrics = materialize_measured(
        create_small_df(spark, [(name,) for name in subdirs], "file_path string")
        .mapInArrow(make_lister(recursive=False), _LISTING_SCHEMA)
        .repartition(parallelism, "file_path")
        .mapInArrow(make_lister(recursive=True), _LISTING_SCHEMA),
        size=sum_or_zero("size"),
    )
    num_partitions = max(parallelism, metrics["size"] // TASK_BYTES)
    return listing.repartition(num_partitions, "file_path").mapInArrow(
        read_partition, "file_path string, body string"
    )


def write_files(files: DataFrame, base_dir: str) -> None:
    """Write each (file_path, body) row as a file under `base_dir`; a null body produces an empty file.

    Each file is written to a temporary path and renamed once complete, so task retries are safe.
    """
    uri = _arrow_uri(files.sparkSession, base_dir)

    def write_partition(batches):
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for path, body in zip(
                batch["file_path"].to_pylist(), batch["body"].to_pylist()
            ):
                if path.startswith("/") or ".." in path.split("/"):
                    raise ValueError(f"File path leaves its folder: {path!r}")
                parent = posixpath.dirname(f"{root}/{path}")
                temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
                fs.create_dir(parent)
                with fs.open_output_stream(temp_path) as stream:
                    stream.write((body or "").encode())
                fs.move(temp_path, f"{root}/{path}")
            yield batch.select(["file_path"])

    written_paths = files.select("file_path", "body").mapInArrow(
        write_partition, "file_path string"
    )
    written_paths.write.format("noop").mode("append").save()
