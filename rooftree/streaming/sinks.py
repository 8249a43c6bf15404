"""Append and upsert sinks for streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rooftree.sources.keyed_table import KeyedTable

# Late events are never dropped, so state is never evicted. It is therefore stored on disk, and each
# batch checkpoints only its changes. Values already set on the session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every state partition preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start. `read` returns its output so far."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query, passing keyword arguments to `DataStreamWriter.trigger`."""
        writer = self.writer.trigger(**trigger) if trigger else self.writer
        # A query copies the session config on start, so the config can be restored afterwards.
        with _start_lock:
            unset_keys = [
                key
                for key in STATE_STORE_SETTINGS
                if self.spark.conf.get(key, None) is None
            ]
            try:
                for key in unset_keys:
                    self.spark.conf.set(key, STATE_STORE_SETTINGS[key])
                return writer.start()
            finally:
                for key in unset_keys:
                    self.spark.conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def build_append_job(
    df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append a stream to `<output_dir>/table`. The file sink's log ensures exactly-once output."""
    spark = df.sparkSession
    path = f"{output_dir}/table"
    writer = df.writeStream.format("parquet").partitionBy(*partition_by)
    writer = writer.options(path=path, checkpointLocation=f"{output_dir}/progress")
    return StreamJob(spark, writer, lambda: spark.read.schema(df.schema).parquet(path))


def build_upsert_job(
    agg_df: DataFrame, output_dir: str, keys: Sequence[str]
) -> StreamJob:
    """Upsert a streaming aggregate into `<output_dir>/table`, writing only the updated rows."""
    table = KeyedTable(agg_df.sparkSession, f"{output_dir}/table", keys)
    return build_update_job(agg_df, output_dir, table.upsert, table.read)


def build_update_job(
    agg_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], object],
    read: Callable[[], DataFrame],
) -> StreamJob:
    """Pass the updated rows of a streaming aggregate to `write_batch`, with a version number.

    A micro-batch that is replayed after a restart has the same rows and the same version.
    """
    writer = agg_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda updates, batch_id: write_batch(updates, batch_id + 1)
    )
    writer = writer.option("checkpointLocation", f"{output_dir}/progress")
    return StreamJob(agg_df.sparkSession, writer, read)
