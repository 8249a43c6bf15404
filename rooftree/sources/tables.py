"""Reading and writing Parquet tables stored as `<folder>/<name>.parquet`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rooftree.workspace import run_concurrently

# Limit the micro-batch size so that little of a backlog is reprocessed after a restart.
MAX_BYTES_PER_BATCH = 64 << 30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, which may be one file or a folder of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    # The file stream source accepts a single file only if its path is a glob pattern.
    pattern = f"{folder}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(pattern)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and return the written rows. Fails if the table already exists."""
    path = f"{folder}/{name}.parquet"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write multiple tables concurrently."""
    tasks = [partial(write_table, df, folder, name) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, tasks)))
