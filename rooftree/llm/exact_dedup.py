"""Incremental exact deduplication of an append-only Parquet table using stateful streaming."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftree.functions.columns import column
from rooftree.llm.corpus import collapse_white_space, join_results
from rooftree.llm.salting import (
    replicate_per_salt,
    add_salt,
    salt_bitmask,
    with_group_aggregates,
)
from rooftree.llm.staging import default_settings, scratch_space
from rooftree.operators.lookup import Lookup
from rooftree.sources.folders import list_completed_attempts, write_once
from rooftree.sources.tables import MAX_BYTES_PER_BATCH
from rooftree.streaming.sinks import build_append_job, build_update_job

# All state partitions on an executor share one memory budget, and the rest stays on disk.
_BOUNDED_STATE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_ARRIVAL_SCHEMA = "id bigint, digest string, file string, row bigint"
_RESULT_SCHEMA = f"{_ARRIVAL_SCHEMA}, first_seen_id bigint, variant string"
_LOCATOR_COLS = ["file", "row"]


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@dataclass(frozen=True)
class ExactDeduplicator:
    """Finds duplicate texts in the Parquet files at `path`, including files added later.

    Texts are duplicates if they are identical after collapsing whitespace. One stream logs the
    digest of every incoming row. A second stores the id and locator (file and row) of the first
    row seen for each digest. This state is kept in RocksDB under `folder` and never expires. A row
    that matches a state entry is compared with that entry's text byte by byte, so even a weak
    `digest` never merges different texts. Both streams resume from their checkpoints.

    Null texts are treated as empty, and null ids sort last. Among rows with the same id and text,
    the first in file order is kept. An empty table produces no rows, texts are read in full, and
    other columns are never read.
    """

    spark: SparkSession
    path: str
    folder: str
    id_col: str = "doc_id"
    text_col: str = "text"
    digest: Callable[[Column], Column] = _sha256

    def catch_up(self) -> DataFrame:
        """Process the files that have arrived since the last run, and return `groups`."""
        parent, _, name = self.path.rstrip("/").rpartition("/")
        reader = self.spark.readStream.schema(self._table().schema)
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        # The file stream source accepts a single file only if its path is a glob pattern.
        incoming = self._located(reader.parquet(f"{parent or '.'}/{{{name}}}"))
        digest = (
            self.digest(collapse_white_space(F.col("text")))
            .cast("string")
            .alias("digest")
        )
        build_append_job(
            incoming.select("id", digest, *_LOCATOR_COLS), f"{self.folder}/arrivals"
        ).catch_up()

        log = self.spark.readStream.schema(_ARRIVAL_SCHEMA)
        log = log.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(
            self._log_path
        )
        job = build_update_job(
            _index_entries(log), f"{self.folder}/state", self._judge, self.groups
        )
        with default_settings(self.spark, _BOUNDED_STATE_CONF):
            return job.catch_up()

    def groups(self) -> DataFrame:
        """Return the duplicate group assignment of every processed row.

        The columns are the id, `keep_id` (the smallest id in the group), `group_size`, `kept`
        (true for one row per group), `digest`, and `first_seen_id`. The last is the id in the
        digest's state entry which, unlike `keep_id`, never changes as new rows arrive.
        """
        batch_paths = list_completed_attempts(
            self.spark, f"{self.folder}/verdicts/batch"
        )
        results = self.spark.read.schema(_RESULT_SCHEMA).parquet(*batch_paths)
        aggregates = {
            "keeper": F.min(_first_seen_sort_key()),
            "group_size": F.count("*"),
        }
        df = with_group_aggregates(
            add_salt(results, *_LOCATOR_COLS), ["digest", "variant"], **aggregates
        )
        return df.select(
            F.col("id").alias(self.id_col),
            F.col("keeper.id").alias("keep_id"),
            "group_size",
            F.expr("keeper.file = file AND keeper.row = row AS kept"),
            "digest",
            "first_seen_id",
        )

    @property
    def _log_path(self) -> str:
        return f"{self.folder}/arrivals/table"

    def _table(self) -> DataFrame:
        schema = self.spark.read.parquet(self.path).schema
        pruned_schema = StructType([schema[self.id_col], schema[self.text_col]])
        return self.spark.read.schema(pruned_schema).parquet(self.path)

    def _located(self, df: DataFrame) -> DataFrame:
        return df.select(
            column(self.id_col).cast("bigint").alias("id"),
            F.coalesce(column(self.text_col).cast("string"), F.lit("")).alias("text"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        )

    def _judge(self, state_updates: DataFrame, version: int) -> None:
        """Join a micro-batch to its state entries, verify digest matches, and write the results.

        On a hash collision, where a row's text differs from its entry's, `variant` holds that text.
        """
        with scratch_space(self.spark) as staging:
            state_updates = staging.store(state_updates)
            log = self.spark.read.schema(_ARRIVAL_SCHEMA).parquet(self._log_path)
            in_batch = F.col("_metadata.file_path").isin(
                _collect_file_names(state_updates, "log_file")
            )
            entries = replicate_per_salt(state_updates.filter("digest IS NOT NULL"))
            batch = add_salt(log.filter(in_batch), *_LOCATOR_COLS).join(
                entries, ["digest", "salt"]
            )
            batch = staging.store(batch.select(*log.columns, "salt", "entry"))

            hits = batch.filter("entry.file != file OR entry.row != row")
            candidates = hits.select(
                "digest", "salt", *_LOCATOR_COLS, F.lit(True).alias("is_hit")
            )
            first_seen = hits.select(
                "digest", "salt", "entry.file", "entry.row", F.lit(False)
            )
            locators = staging.store(candidates.union(first_seen.distinct()))
            texts = staging.store(self._fetch(locators))

            entry_texts = texts.filter("NOT is_hit").selectExpr(
                "digest", "salt", "text AS known"
            )
            collisions = join_results(
                texts.filter("is_hit"), entry_texts, ["digest", "salt"]
            )
            variant = F.concat(F.lit("="), "text").alias("variant")
            collisions = collisions.filter("text != known").select(
                *_LOCATOR_COLS, variant
            )
            results = batch.join(collisions, _LOCATOR_COLS, "left").selectExpr(
                *log.columns,
                "entry.id AS first_seen_id",
                "coalesce(variant, '') AS variant",
            )
            prefix = f"{self.folder}/verdicts/batch-{version:012d}"
            write_once(self.spark, prefix, results.write.parquet)

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Look up the text for each locator, with whitespace collapsed.

        A bitmap of the requested rows filters the scan, so only their texts are shuffled. Its size
        scales with the micro-batch and is checked before it is broadcast.
        """
        block_keys = {"file_hash": F.xxhash64("file"), "block": F.shiftright("row", 6)}
        bits = F.expr("bit_or(shiftleft(1L, int(row & 63))) AS bits")
        bitmap = Lookup.of(
            locators.withColumns(block_keys).groupBy(*block_keys).agg(bits),
            list(block_keys),
        )
        source = self._located(self._table()).filter(
            F.col("file").isin(_collect_file_names(locators, "file"))
        )
        joined = bitmap.attach(source.withColumns(block_keys), "inner")
        filtered = joined.filter("getbit(bits, int(row & 63)) = 1").select(
            *_LOCATOR_COLS, "text"
        )
        texts = join_results(filtered, locators, _LOCATOR_COLS)
        return texts.withColumn("text", collapse_white_space(F.col("text")))


def _index_entries(log: DataFrame) -> DataFrame:
    """Keep the first row per digest, plus one entry per log file to identify a batch's files."""
    df = add_salt(
        log.withColumn("log_file", F.col("_metadata.file_path")), *_LOCATOR_COLS
    )
    # In a stream, `current_timestamp` is the micro-batch timestamp, which is stable on replay.
    df = df.withColumn(
        "entry", _first_seen_sort_key(F.current_timestamp().alias("arrived"))
    )
    grouped = df.groupingSets([["digest"], ["log_file"]], "digest", "log_file")
    return grouped.agg(F.min("entry").alias("entry"), salt_bitmask())


def _first_seen_sort_key(*leading_cols: Column) -> Column:
    return F.struct(
        *leading_cols, F.col("id").isNull().alias("no_id"), "id", *_LOCATOR_COLS
    )


def _collect_file_names(df: DataFrame, file_col: str) -> list[str]:
    """Collect the distinct file names in a column, for file pruning."""
    return [name for (name,) in df.select(file_col).dropna().distinct().collect()]
