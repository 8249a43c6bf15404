"""Folder writes committed by a success marker, on any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import RDD, SparkContext
from pyspark.sql import SparkSession

from rooftree.workspace import new_unique_dir

# Marks a folder as complete. Spark's built-in writers use the same marker file.
SUCCESS_MARKER = "_SUCCESS"


def list_completed_attempts(spark: SparkSession, prefix: str) -> list[str]:
    """List the folders matching `<prefix>-*` that contain a success marker."""
    escaped_prefix = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in prefix
    )
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{escaped_prefix}-*/{SUCCESS_MARKER}"
    )
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().toString() for marker in markers)


def write_attempt(
    spark: SparkSession, prefix: str, write: Callable[[str], None]
) -> str:
    """Call `write` with a new folder path, add the success marker, and return the path.

    Each attempt uses a unique folder, isolating it from the partial output of interrupted ones.
    """
    folder = f"{prefix}-{uuid.uuid4().hex[:8]}"
    write(folder)
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    file_system.createNewFile(marker)
    return folder


def write_once(spark: SparkSession, prefix: str, write: Callable[[str], None]) -> str:
    """Return the folder of a completed attempt, calling `write` only if none exists."""
    completed_attempts = list_completed_attempts(spark, prefix)
    if not completed_attempts:
        write_attempt(spark, prefix, write)
    return (completed_attempts or list_completed_attempts(spark, prefix))[0]


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder path in shared storage, and delete it recursively on exit."""
    folder = new_unique_dir(spark, "scratch")
    try:
        yield folder
    finally:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def request_temp_checkpoint(rdd: RDD) -> Callable[[], None]:
    """Mark a new RDD for checkpointing by the next job, and return a cleanup callback."""
    if rdd.isCheckpointed():
        raise ValueError("this RDD already has a checkpoint")
    rdd.checkpoint()

    def delete_checkpoint() -> None:
        if checkpoint_path := rdd.getCheckpointFile():
            file_system, path = _resolve_hadoop_path(rdd.context, checkpoint_path)
            file_system.delete(path, True)

    return delete_checkpoint


def list_entry_names(spark: SparkSession, location: str) -> list[str]:
    """List a folder's entry names, a file's own name, or nothing if the path does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(path)]


def _resolve_hadoop_path(spark: SparkSession | SparkContext, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
