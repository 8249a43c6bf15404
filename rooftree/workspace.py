"""Shared storage for intermediate results, and other utilities for multi-step jobs."""

from __future__ import annotations

import hashlib
import logging
import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from rooftree.functions.columns import quoted

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.rooftree.outputDir"
MAX_CONCURRENT_STEPS = 8

_VARIABLE_SIZE_TYPES = (StringType, BinaryType, ArrayType, MapType)
_folder_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder below the one named in `spark.checkpoint.dir`.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if (
                not current_dir
                or posixpath.normpath(urlparse(configured_dir).path) not in current_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="rooftree-"))
        return sc.getCheckpointDir()


def new_unique_dir(
    spark: SparkSession, prefix: str, parent_dir: str | None = None
) -> str:
    """Return a unique directory path under `parent_dir`, which defaults to shared storage."""
    suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return f"{parent_dir or get_shared_dir(spark)}/{prefix}-{suffix}"


def get_job_dir(spark: SparkSession, job_name: str, data_dir: str) -> str:
    """Return a job's output directory, which is stable across runs with the same `data_dir`.

    On a rerun, exports are overwritten and streams resume. The directory is under
    `spark.rooftree.outputDir` if set, otherwise in `outputs` next to the application directories.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    root = root or f"{posixpath.dirname(get_shared_dir(spark))}/outputs"
    return f"{root}/{job_name}/tables-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def new_run_dir(spark: SparkSession, job_name: str, data_dir: str) -> str:
    """Return a unique directory path under `get_job_dir` for one run's reports and models."""
    run_dir = new_unique_dir(spark, "run", get_job_dir(spark, job_name, data_dir))
    log.info("%s writes to %s", job_name, run_dir)
    return run_dir


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame in shared storage, with its size and any metrics observed during the write."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any]


def materialize(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Write `df` to a reliable checkpoint, computing its row count and size in the same pass.

    Downstream steps read the checkpoint, so they avoid recomputation and tolerate executor loss.
    `metrics` are additional aggregates to observe, returned in the result's `figures`.
    """
    get_shared_dir(df.sparkSession)
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.expr("count(1) AS n_rows"),
        total_bytes(df).alias("n_bytes"),
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    checkpointed_df = observed_df.checkpoint()
    stats = dict(observation.get)
    return MaterializedTable(
        checkpointed_df, stats.pop("n_rows"), stats.pop("n_bytes"), stats
    )


def total_bytes(df: DataFrame, predicate: str = "true") -> Column:
    """Build the size aggregate used by `materialize`: total bytes of rows matching `predicate`."""
    return F.expr(f"coalesce(sum(if({predicate}, {_size_sql('', df.schema)}, 0L)), 0)")


def _size_sql(expr: str, data_type: DataType) -> str:
    """Return SQL for a value's size in Spark's row format, where every field has an 8-byte slot."""
    if (size := _fixed_size(data_type)) is not None:
        return f"{size}L"
    if isinstance(data_type, StructType):
        prefix = f"{expr}." if expr else ""
        terms = [
            _size_sql(prefix + quoted(field.name), field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, MapType):
        terms = [
            _size_sql(f"map_keys({expr})", ArrayType(data_type.keyType)),
            _size_sql(f"map_values({expr})", ArrayType(data_type.valueType)),
        ]
    elif not isinstance(data_type, ArrayType):
        terms = [f"coalesce(octet_length({expr}), 0)"]
    elif (size := _fixed_size(data_type.elementType)) is not None:
        terms = [f"{size}L * coalesce(array_size({expr}), 0)"]
    else:
        element_size = _size_sql("item", data_type.elementType)
        terms = [
            f"coalesce(aggregate({expr}, 0L, (total, item) -> total + {element_size}), 0)"
        ]
    return " + ".join(["16L", *terms])


def _fixed_size(data_type: DataType) -> int | None:
    if isinstance(data_type, StructType):
        sizes = [_fixed_size(field.dataType) for field in data_type]
        return None if None in sizes else 16 + sum(sizes)
    return None if isinstance(data_type, _VARIABLE_SIZE_TYPES) else 8


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark jobs concurrently, and return their results in input order."""
    steps = list(steps)
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as one per fold, without triggering a job."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
