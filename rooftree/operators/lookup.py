"""Many-to-one lookups that join fitted per-category values back to the input rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.columns import quoted
from rooftree.operators.relational import require_columns, drop_null_rows
from rooftree.stages import Fitted
from rooftree.workspace import run_concurrently, materialize

BROADCAST_CONF_KEY = "spark.rooftree.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 << 20
# Salt buckets for streaming joins, where adaptive query execution is unavailable to handle skew.
STREAM_SALTS = 16


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table with at most one row per key, and a measured upper bound on its size.

    Spark cannot predict the size of an aggregate, and would shuffle the large side of a join
    before finding out. With the size known, small lookups are broadcast to avoid that shuffle.
    Large lookups use a sort-merge join, with skew handled by adaptive query execution in batch
    and by salting in streaming.
    """

    table: DataFrame
    keys: Sequence[str]
    n_bytes: int
    match_nulls: bool = False

    @classmethod
    def of(
        cls, table: DataFrame, keys: Sequence[str], match_nulls: bool = False
    ) -> Lookup:
        """Materialize a lookup and measure its size. `match_nulls` makes the join null-safe."""
        materialized = materialize(table)
        return cls(materialized.frame, keys, materialized.n_bytes, match_nulls)

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup to `df`. Defaults to a left join, so unmatched rows get nulls."""
        aliases = {key: f"_lookup_key_{i}" for i, key in enumerate(self.keys)}
        table = self.table.withColumnsRenamed(aliases)
        max_bytes = int(
            df.sparkSession.conf.get(BROADCAST_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
        )
        equality_op = "<=>" if self.match_nulls else "="
        conditions = [
            f"{quoted(key)} {equality_op} {alias}" for key, alias in aliases.items()
        ]
        if df.isStreaming and self.n_bytes > max_bytes:
            salt = F.pmod(F.hash(F.struct("*").cast("string")), STREAM_SALTS)
            all_salts = F.explode(F.lit(list(range(STREAM_SALTS))))
            df = df.withColumn("_row_salt", salt)
            table = table.withColumn("_salt", all_salts)
            conditions.append("_row_salt = _salt")
        table = F.broadcast(table) if self.n_bytes <= max_bytes else table.hint("merge")
        joined_df = df.join(table, F.expr(" AND ".join(conditions)), how)
        return joined_df.drop(*aliases.values(), "_row_salt", "_salt")


@dataclass(eq=False)
class LookupModel(Fitted):
    """A fitted encoder backed by lookup tables."""

    lookups: Sequence[Lookup]

    @classmethod
    def combine(cls, models: Sequence[LookupModel]) -> LookupModel:
        """Merge several models into one that performs a single join per set of join keys."""
        lookups_by_keys = defaultdict(list)
        for lookup in (lookup for model in models for lookup in model.lookups):
            lookups_by_keys[tuple(lookup.keys)].append(lookup)
        merge_jobs = [partial(_merge, lookups) for lookups in lookups_by_keys.values()]
        return cls(
            run_concurrently(models[0].lookups[0].table.sparkSession, merge_jobs)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(
            dataset,
            dict.fromkeys(key for lookup in self.lookups for key in lookup.keys),
        )
        for lookup in self.lookups:
            dataset = lookup.attach(dataset)
        return dataset


def _merge(lookups: Sequence[Lookup]) -> Lookup:
    if len(lookups) == 1:
        return lookups[0]
    keys = lookups[0].keys
    dfs = [
        drop_null_rows(lookup.table, [] if lookup.match_nulls else keys)
        for lookup in lookups
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    value_cols = [quoted(name) for name in union_df.columns if name not in keys]
    merged_df = union_df.groupBy(*map(quoted, keys)).agg(
        *(F.expr(f"first({name}, true) AS {name}") for name in value_cols)
    )
    return Lookup.of(merged_df, keys, any(lookup.match_nulls for lookup in lookups))
