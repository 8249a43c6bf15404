"""Group-level aggregate features.

Each feature is aggregated by key and joined back to the input. A window partitioned by the key
would give the same values, but would send all rows of a skewed key to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.aggregates import weighted_count
from rooftree.functions.columns import column, quoted
from rooftree.operators.encoders import hot_value_sql
from rooftree.operators.levels import (
    Vocabulary,
    level_column_names,
    select_column_levels,
    aggregate_by_level,
)
from rooftree.operators.lookup import Lookup, LookupModel
from rooftree.operators.relational import group_mean, drop_null_rows
from rooftree.stages import DataclassEstimator


@dataclass(eq=False)
class GroupMeans(DataclassEstimator):
    """Add `<key>_<value>_mean`, the mean over all rows with the same key; null for a null key."""

    key: str
    values: Sequence[str]
    weight_col: str | None = None

    def _fit(self, dataset: DataFrame) -> LookupModel:
        means_df = group_mean(dataset, [self.key], self.values, self.weight_col)
        output_cols = [f"{self.key}_{value}_mean" for value in self.values]
        return LookupModel(
            [Lookup.of(means_df.toDF(self.key, *output_cols), [self.key])]
        )


@dataclass(eq=False)
class GroupLevelCounts(DataclassEstimator):
    """Add `<column>_by_<key>`, an array of the key's row counts for each level of the column.

    The arrays follow the vocabulary's level order and are null for a null key. If `vocabulary`
    is not provided, it is fitted on the same dataset.
    """

    key: str
    columns: Sequence[str]
    vocabulary: Vocabulary | None = None
    weight_col: str | None = None

    def _fit(self, dataset: DataFrame) -> LookupModel:
        vocabulary = self.vocabulary or Vocabulary.learn(dataset, self.columns)
        keyed_df = drop_null_rows(dataset, [self.key]).withColumn(
            "_key", column(self.key)
        )
        count_agg = weighted_count(self.weight_col).alias("_count")
        counts_df = aggregate_by_level(
            keyed_df, vocabulary.columns, count_agg, within=["_key"]
        )
        counts_df = counts_df.filter(
            F.col("column_no").isin(*map(vocabulary.columns.index, self.columns))
        )

        join_keys = ["column_no", *level_column_names(vocabulary.columns).values()]
        positions_df = vocabulary.levels.select(*join_keys, "position")
        sparse_df = (
            Lookup(
                positions_df, join_keys, sum(vocabulary.column_bytes), match_nulls=True
            )
            .attach(counts_df, "inner")
            .groupBy("_key")
            .agg(F.expr("sort_array(collect_list(struct(position, _count))) AS found"))
        )
        dense_exprs = [
            _dense_counts_sql(vocabulary.start_of(name), vocabulary.size_of(name))
            for name in self.columns
        ]
        output_cols = [f"{name}_by_{self.key}" for name in self.columns]
        table = sparse_df.selectExpr("_key", *dense_exprs).toDF(self.key, *output_cols)
        return LookupModel([Lookup.of(table, [self.key])])


def _dense_counts_sql(start: int, size: int) -> str:
    """Build linear-time SQL to densify the sorted counts in `found` into `size` elements."""
    sparse = f"filter(found, entry -> entry.position >= {start} AND entry.position < {start + size})"
    # Left-pad each count with a zero for every level skipped since the previous entry.
    gap = f"int(entry.position - coalesce(get(own, no - 1).position + 1, {start}))"
    padded = f"transform(own, (entry, no) -> array_append(array_repeat(0L, {gap}), entry._count))"
    dense = f"transform(array({sparse}), own -> flatten({padded}))[0]"
    return f"slice(concat({dense}, array_repeat(0L, {size})), 1, {size})"


def weighted_level_totals(
    counts_df: DataFrame, key: str, name: str, weight_col: str
) -> DataFrame:
    """Sum the weighted indicators of column `name`, returning one row per key and indicator.

    `counts_df` has one row per observed (key, level) pair, with its `n_rows` and the level's
    weight. The result has the key, `level_no`, the level, `n_rows` and `weighted_count`; both
    counts are 0 for unobserved pairs. Null keys are excluded.
    """
    weight_agg = F.expr(f"max({hot_value_sql(name, weight_col)}) AS _weight")
    vocabulary = Vocabulary.learn(counts_df, [key, name], weight_agg)
    n_keys, width = vocabulary.sizes
    keys_df = select_column_levels(
        vocabulary.levels, [key, name], key, "level_no AS _key_no"
    )
    levels_df = select_column_levels(
        vocabulary.levels, [key, name], name, "level_no", "_weight"
    )
    index = column(f"{key}_level_no") * width + column(f"{name}_level_no")
    sparse_df = (
        vocabulary.coder().transform(counts_df).select(index.alias("_slot"), "n_rows")
    )
    # Flatten all (key, level) pairs into a single index range, which Spark partitions evenly.
    dense_df = counts_df.sparkSession.range(n_keys * width).selectExpr(
        "id AS _slot",
        f"id div {width} AS _key_no",
        f"id - id div {width} * {width} AS level_no",
    )
    dense_df = dense_df.join(sparse_df, "_slot", "left")
    dense_df = Lookup(keys_df, ["_key_no"], vocabulary.bytes_of(key)).attach(dense_df)
    dense_df = drop_null_rows(dense_df, [key])
    dense_df = Lookup(levels_df, ["level_no"], vocabulary.bytes_of(name)).attach(
        dense_df
    )
    return dense_df.selectExpr(
        quoted(key),
        "int(level_no) AS level_no",
        quoted(name),
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(n_rows, 0) * _weight AS weighted_count",
    )
