"""Utilities for the levels (distinct values) of categorical columns."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rooftree.functions.aggregates import weighted_count
from rooftree.functions.columns import column, format_number_for_name, quoted
from rooftree.operators.lookup import Lookup, LookupModel
from rooftree.operators.ordering import number_rows
from rooftree.workspace import total_bytes

MISSING_LEVEL_NAME = "nan"
# An HLL sketch with 2**16 registers estimates distinct counts with a standard error of 0.4%.
SKETCH_BITS = 16


def level_column_names(columns: Sequence[str]) -> dict[str, str]:
    """Map each input column to its level column in the output of `aggregate_by_level`."""
    return {name: f"_level_{i}" for i, name in enumerate(columns)}


def aggregate_by_level(
    df: DataFrame, columns: Sequence[str], *aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate in one scan, using a grouping set per column that also includes all of `within`.

    `column_no` identifies each row's source column. The matching column in `level_column_names`
    holds the level in its original type, and the others are null. Null also counts as a level.
    """
    level_cols = level_column_names(columns)
    keys = list(map(column, level_cols.values()))
    shared_keys = list(map(column, within))
    cases = [
        f"WHEN grouping({col}) = 0 THEN {i}"
        for i, col in enumerate(level_cols.values())
    ]
    return (
        df.withColumns({col: column(name) for name, col in level_cols.items()})
        .groupingSets([[key, *shared_keys] for key in keys], *keys, *shared_keys)
        .agg(F.expr(f"CASE {' '.join(cases)} END AS column_no"), *aggs)
    )


def select_column_levels(
    df: DataFrame, columns: Sequence[str], name: str, *exprs: str
) -> DataFrame:
    """Select one column's levels, aliased to `name`, and `exprs` from `aggregate_by_level` rows."""
    filtered_df = df.filter(f"column_no = {columns.index(name)}")
    return filtered_df.selectExpr(
        f"{level_column_names(columns)[name]} AS {quoted(name)}", *exprs
    )


def bytes_per_column(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Build aggregates for the size in bytes of each column's `aggregate_by_level` rows."""
    return {
        f"bytes_{i}": total_bytes(df, f"column_no = {i}") for i in range(len(columns))
    }


def label_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Re-key `aggregate_by_level` output by `column_name`, `text_level` and `number_level`."""
    level_cols = level_column_names(columns).values()
    numeric_cols = [
        col for col in level_cols if isinstance(df.schema[col].dataType, NumericType)
    ]
    string_casts = [
        f"string({col})" for col in [*level_cols, "NULL"] if col not in numeric_cols
    ]
    double_casts = [f"double({col})" for col in [*numeric_cols, "NULL"]]
    return df.select(
        F.lit(list(columns))[F.col("column_no")].alias("column_name"),
        F.expr(f"coalesce({', '.join(string_casts)}) AS text_level"),
        F.expr(f"coalesce({', '.join(double_casts)}) AS number_level"),
        "*",
    ).drop("column_no", *level_cols)


def aggregate_non_null_levels(
    df: DataFrame, columns: Sequence[str], *aggs: Column
) -> DataFrame:
    """Aggregate by the non-null levels of each column, with the same keys as `label_levels`."""
    labelled_df = label_levels(aggregate_by_level(df, columns, *aggs), columns)
    return labelled_df.filter("text_level IS NOT NULL OR number_level IS NOT NULL")


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The levels of a set of categorical columns, sorted with nulls last.

    `levels` is the output of `aggregate_by_level` plus two 0-based indices: `level_no` within
    each column and `position` across all columns. It stays distributed, so cardinality is not
    limited by driver memory.
    """

    columns: Sequence[str]
    sizes: Sequence[int]
    levels: DataFrame
    column_bytes: Sequence[int]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        *aggs: Column,
        weight_col: str | None = None,
    ) -> Vocabulary:
        """Fit a vocabulary in one scan, computing `n_rows` and any additional `aggs` per level."""
        counts_df = aggregate_by_level(
            df, columns, weighted_count(weight_col).alias("n_rows"), *aggs
        )
        order = [
            "column_no",
            *map(F.asc_nulls_last, level_column_names(columns).values()),
        ]
        size_aggs = {
            f"size_{i}": F.expr(f"count_if(column_no = {i})")
            for i in range(len(columns))
        }
        byte_aggs = bytes_per_column(counts_df, columns)
        numbered = number_rows(
            counts_df, order, "position", start=0, **size_aggs, **byte_aggs
        )
        sizes, n_bytes = (
            [numbered.figures[key] for key in keys] for keys in (size_aggs, byte_aggs)
        )
        offsets = F.lit(list(itertools.accumulate(sizes, initial=0)))
        level_no = F.col("position") - offsets[F.col("column_no")]
        return cls(
            columns, sizes, numbered.frame.withColumn("level_no", level_no), n_bytes
        )

    @property
    def width(self) -> int:
        """The total number of levels across all columns."""
        return sum(self.sizes)

    def size_of(self, name: str) -> int:
        """Return the number of levels in a column."""
        return self.sizes[self.columns.index(name)]

    def bytes_of(self, *names: str) -> int:
        """Return the measured size in bytes of the given columns' levels."""
        return sum(self.column_bytes[self.columns.index(name)] for name in names)

    def start_of(self, name: str) -> int:
        """Return the `position` of a column's first level."""
        return sum(self.sizes[: self.columns.index(name)])

    def coder(self, suffix: str = "level_no", match_nulls: bool = True) -> LookupModel:
        """Build a model that adds each known value's `level_no` as `<column>_<suffix>`."""
        lookups = []
        for name in self.columns:
            code_expr = f"level_no AS {quoted(f'{name}_{suffix}')}"
            table = select_column_levels(self.levels, self.columns, name, code_expr)
            lookups.append(Lookup(table, [name], self.bytes_of(name), match_nulls))
        return LookupModel(lookups)

    def describe(self) -> DataFrame:
        """Return the levels in `label_levels` format, with an `indicator` such as `bedroom_3.0`."""
        level_name = F.coalesce(
            "text_level",
            format_number_for_name("number_level"),
            F.lit(MISSING_LEVEL_NAME),
        )
        labelled_df = label_levels(self.levels, self.columns)
        return labelled_df.withColumn(
            "indicator", F.concat_ws("_", "column_name", level_name)
        )


def compare_levels(
    df: DataFrame, columns: Sequence[str], splits: Mapping[str, Column]
) -> DataFrame:
    """Compare level frequencies across splits, such as train and test.

    Adds `n_<split>` and `<split>_share`, the fraction of the split's rows (null if it is empty).
    """
    count_aggs = [
        F.count_if(condition).alias(f"n_{split}") for split, condition in splits.items()
    ]
    vocabulary = Vocabulary.learn(df, columns, *count_aggs)
    total_aggs = [F.sum(column(f"n_{split}")) for split in splits]
    split_sizes = vocabulary.levels.filter("column_no = 0").agg(*total_aggs).first()
    shares = {
        f"{split}_share": F.try_divide(column(f"n_{split}"), F.lit(size or 0))
        for split, size in zip(splits, split_sizes)
    }
    return vocabulary.describe().withColumns(shares)


def estimate_level_counts(
    df: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the cardinality of columns or column combinations using HyperLogLog.

    A row counts towards a group only if all the group's columns are non-null. Each task emits
    one small sketch per group, so the cost is independent of cardinality.
    """
    hash_exprs, stats = [], []
    for i, (group_name, names) in enumerate(column_groups.items()):
        not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names)
        hash_col = f"_digest_{i}"
        hash_exprs.append(
            f"if({not_null}, xxhash64({', '.join(map(quoted, names))}), NULL) {hash_col}"
        )
        stats.append(
            F.struct(
                F.lit(group_name).alias("subject"),
                F.count(hash_col).alias("n_values"),
                F.hll_sketch_estimate(F.hll_sketch_agg(hash_col, SKETCH_BITS)).alias(
                    "n_levels"
                ),
            )
        )
    stats_df = df.selectExpr(*hash_exprs).agg(F.array(*stats).alias("figures"))
    return stats_df.select(F.inline("figures"))
