"""File system utilities that use the session's Hadoop configuration to support any URI scheme."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, unescaped path, suitable for use as a table location."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute URI of a path, so it resolves the same way on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document. New files are renamed into place once complete, so they can be commit markers."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    is_new = not fs.exists(hadoop_path)
    write_path = hadoop_path.suffix(".part") if is_new else hadoop_path
    stream = fs.create(write_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode() + b"\n")
    finally:
        stream.close()
    if is_new and not fs.rename(write_path, hadoop_path):
        raise OSError(f"Could not store {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document. Return None if it is missing or malformed, as after a partial write."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
