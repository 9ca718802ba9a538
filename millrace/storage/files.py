"""Utilities for small files and directories on any Hadoop-compatible file system.

Writes are committed with an atomic rename, like Spark's own streaming checkpoints. Nothing is overwritten.
"""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create an empty directory unless `path` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path) and not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")


def write_atomically_if_absent(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call `write` on a hidden sibling staging path, then rename it to `path`. No-op if `path` exists.

    Readers therefore never see a partial write.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        return
    staging_path = f"{path.rpartition('/')[0] or '.'}/.attempt-{uuid.uuid4().hex}"
    write(staging_path)
    if not fs.rename(_resolve_hadoop_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"Could not publish {path}")


def save_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, raising `FileExistsError` if it already exists."""
    if exists(spark, path):
        raise FileExistsError(path)

    def write_json(staging_path: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        output_stream = fs.create(hadoop_path, False)
        try:
            output_stream.write(bytearray(json.dumps(content, indent=2), "utf-8"))
        finally:
            output_stream.close()

    write_atomically_if_absent(spark, path, write_json)


def load_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by `save_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    input_stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(input_stream.readAllBytes()))
    finally:
        input_stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
