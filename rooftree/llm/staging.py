"""Staging of intermediate tables in shared storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rooftree.sources.folders import scratch_folder
from rooftree.workspace import new_unique_dir

# A step's shuffle files are no longer needed once its result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings without overriding those already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def store(df: DataFrame) -> DataFrame:
    """Compute `df` once into Parquet below `spark.checkpoint.dir`, and read it from there.

    Unlike a checkpoint, the table is compressed, can be read by column and has a known size.
    """
    return StagingArea(
        df.sparkSession, new_unique_dir(df.sparkSession, "result")
    ).store(df)


@dataclass(frozen=True)
class StagingArea:
    """A folder for the intermediate tables of one operator."""

    spark: SparkSession
    folder: str

    def store(self, df: DataFrame) -> DataFrame:
        path = new_unique_dir(self.spark, "step", self.folder)
        with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[StagingArea]:
    """Yield a temporary staging area in shared storage, deleting it and its tables on exit."""
    with scratch_folder(spark) as folder:
        yield StagingArea(spark, folder)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
