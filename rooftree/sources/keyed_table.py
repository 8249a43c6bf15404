"""Upserts on plain Parquet folders, for clusters that have no transactional table format."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.operators.lookup import Lookup
from rooftree.operators.relational import align_columns, last_per_key
from rooftree.sources.folders import list_completed_attempts, write_attempt

# Number of change sets that may accumulate before they are compacted into a snapshot.
CHANGES_PER_COMPACTION = 50

_SNAPSHOT, _CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus versioned change sets.

    An upsert writes only the changed rows. Each write goes to a new folder and becomes visible
    only once complete, so interrupted writes are ignored and retries are safe. Concurrent writers
    are not supported. Folders made obsolete by `compact` are not deleted.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max([*self._folders(_SNAPSHOT), *self._folders(_CHANGES)], default=None)

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        if self.latest_version() is None:
            self._write(df, _SNAPSHOT, 0)

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert `df`, which must have at most one row per key, and return the written rows.

        Versions start at 1, and higher versions take precedence. `version` defaults to the next
        one. The table is compacted periodically to bound the number of folders a reader opens.
        """
        version = version or (self.latest_version() or 0) + 1
        versioned_df = df.withColumn("_version", F.lit(version).cast("bigint"))
        folder = self._write(versioned_df, _CHANGES, version)
        if version % CHANGES_PER_COMPACTION == 0:
            self.compact()
        return self.spark.read.schema(df.schema).parquet(folder)

    def compact(self) -> None:
        """Merge all change sets into a new snapshot, to avoid merging them on every read."""
        self._write(self.read(), _SNAPSHOT, self.latest_version())

    def read(self) -> DataFrame:
        """Return the current rows: the latest snapshot with any newer changes applied."""
        snapshots = self._folders(_SNAPSHOT)
        base_version = max(snapshots, default=-1)
        change_folders = [
            folder
            for version, folder in self._folders(_CHANGES).items()
            if version > base_version
        ]
        if not change_folders:
            if not snapshots:
                raise FileNotFoundError(f"there is no table in {self.path}")
            return self.spark.read.parquet(snapshots[base_version])

        changes_df = self.spark.read.parquet(*change_folders)
        latest_df = (
            last_per_key(changes_df, self.keys, ["_version"])
            if len(change_folders) > 1
            else changes_df
        )
        if not snapshots:
            return latest_df.drop("_version")
        changed_keys = Lookup.of(
            align_columns(latest_df, self.keys), self.keys, match_nulls=True
        )
        unchanged_df = changed_keys.attach(
            self.spark.read.parquet(snapshots[base_version]), "left_anti"
        )
        return unchanged_df.unionByName(latest_df.drop("_version"))

    def _write(self, df: DataFrame, kind: str, version: int) -> str:
        return write_attempt(
            self.spark, f"{self.path}/{kind}-{version:010d}", df.write.parquet
        )

    def _folders(self, kind: str) -> dict[int, str]:
        """Map each version to one committed folder of the given kind."""
        folders = list_completed_attempts(self.spark, f"{self.path}/{kind}")
        return {int(folder.split("-")[-2]): folder for folder in folders}
