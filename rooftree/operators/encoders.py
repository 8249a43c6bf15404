"""Categorical encoders. Each appends numeric columns and leaves the input columns unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.aggregates import weighted_mean
from rooftree.functions.columns import column, deduplicate_names, quoted
from rooftree.functions.rowwise import natural_log, row_sum
from rooftree.operators.levels import (
    Vocabulary,
    bytes_per_column,
    level_column_names,
    select_column_levels,
    aggregate_by_level,
)
from rooftree.operators.lookup import Lookup, LookupModel
from rooftree.operators.ordering import number_rows
from rooftree.operators.relational import group_sum
from rooftree.stages import Fitted, DataclassEstimator
from rooftree.workspace import materialize


@dataclass(eq=False)
class OrdinalEncoder(DataclassEstimator):
    """Add `<column>_code`, the value's 0-based index in the sorted levels.

    Nulls and values not seen during fitting are encoded as null.
    """

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> LookupModel:
        return Vocabulary.learn(dataset, self.columns).coder("code", match_nulls=False)


@dataclass(eq=False)
class OneHotEncoder(DataclassEstimator):
    """Fit one indicator per level. Null is treated as a separate level, and no level is dropped."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> OneHotModel:
        return OneHotModel(Vocabulary.learn(dataset, self.columns))


@dataclass(eq=False)
class OneHotModel(Fitted):
    """A fitted one-hot encoder. `vocabulary.describe()` lists the indicator at each position.

    `transform` adds the sparse encoding: `width` and `hot_positions` in ascending order. Values
    not seen during fitting set no position.
    """

    vocabulary: Vocabulary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        positions_sql = ", ".join(
            f"coalesce(int({quoted(f'{name}_level_no')}) + {self.vocabulary.start_of(name)}, -1)"
            for name in self.vocabulary.columns
        )
        return (
            self.vocabulary.coder()
            .transform(dataset)
            .selectExpr(
                *map(quoted, dataset.columns),
                f"{self.vocabulary.width} AS width",
                f"array_remove(array({positions_sql}), -1) AS hot_positions",
            )
        )

    def indicators(
        self, df: DataFrame, weights: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add the dense encoding: one `double` column per level, e.g. `bedroom_3.0`.

        `weights` maps an encoded column to a weight column, whose value is used instead of 1.
        """
        levels = sorted(
            self.vocabulary.describe().collect(), key=lambda level: level.position
        )
        names = deduplicate_names(
            [level.indicator for level in levels], taken=df.columns
        )
        indicator_exprs = [
            indicator_sql(
                level.column_name,
                level.level_no,
                (weights or {}).get(level.column_name),
            )
            for level in levels
        ]
        return (
            self.vocabulary.coder()
            .transform(df)
            .selectExpr(
                *map(quoted, df.columns),
                *(
                    f"{expr} AS {quoted(name)}"
                    for expr, name in zip(indicator_exprs, names)
                ),
            )
        )


def hot_value_sql(col_name: str, weight_col: str | None) -> str:
    """Build SQL for an active indicator's value. The null level is unweighted and always 1."""
    return (
        f"if({quoted(col_name)} IS NULL, 1, {quoted(weight_col)})"
        if weight_col
        else "1"
    )


def indicator_sql(col_name: str, level_no: int, weight_col: str | None = None) -> str:
    """Build SQL for one level's indicator. Expects rows transformed by `Vocabulary.coder`."""
    is_hot = f"{quoted(f'{col_name}_level_no')} = {level_no}"
    return f"if({is_hot}, double({hot_value_sql(col_name, weight_col)}), 0D)"


@dataclass(eq=False)
class TargetEncoder(DataclassEstimator):
    """Add `<column>_target`, the log of the mean label for each level.

    The result is null for null inputs, levels with no labels and non-positive means.
    """

    columns: Sequence[str]
    label: str
    weight_col: str | None = None

    def _fit(self, dataset: DataFrame) -> LookupModel:
        target = natural_log(weighted_mean(self.label, self.weight_col)).alias(
            "_target"
        )
        return _target_model(
            aggregate_by_level(dataset, self.columns, target), self.columns
        )


@dataclass(eq=False)
class OutOfFoldTargetEncoder(DataclassEstimator):
    """Like `TargetEncoder`, but each row is encoded using only labels from other folds."""

    columns: Sequence[str]
    label: str
    fold_col: str = "fold"

    def _fit(self, dataset: DataFrame) -> LookupModel:
        label = column(self.label)
        stats_df = aggregate_by_level(
            dataset,
            self.columns,
            F.sum(label).alias("_total"),
            F.count(label).alias("_count"),
            within=[self.fold_col],
        )
        # Each level has one row per fold. Sum the preceding and following folds instead of
        # subtracting from the total, so a fold's own labels cannot leak through rounding error.
        window = Window.partitionBy(
            "column_no", *level_column_names(self.columns).values()
        )
        window = window.orderBy(column(self.fold_col))
        other_fold_frames = [
            window.rowsBetween(Window.unboundedPreceding, -1),
            window.rowsBetween(1, Window.unboundedFollowing),
        ]

        def sum_other_folds(col_name: str) -> Column:
            return row_sum([F.sum(col_name).over(frame) for frame in other_fold_frames])

        target = natural_log(
            F.try_divide(sum_other_folds("_total"), sum_other_folds("_count"))
        )
        return _target_model(
            stats_df.withColumn("_target", target), self.columns, [self.fold_col]
        )


def _target_model(
    targets_df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> LookupModel:
    byte_aggs = bytes_per_column(targets_df, columns)
    materialized = materialize(targets_df, **byte_aggs)
    lookups = []
    for name, bytes_key in zip(columns, byte_aggs):
        target = f"_target AS {quoted(f'{name}_target')}"
        table = select_column_levels(
            materialized.frame, columns, name, *map(quoted, within), target
        )
        lookups.append(Lookup(table, [name, *within], materialized.figures[bytes_key]))
    return LookupModel(lookups)


@dataclass(eq=False)
class RankEncoder(DataclassEstimator):
    """Add `map_<key>_<value>`, the key's rank by the sum of each value column.

    Ranks are 0-based, by descending sum, with ties broken by ascending key. Null keys get no rank.
    """

    key: str
    values: Sequence[str]
    weight_col: str | None = None

    @property
    def output_cols(self) -> list[str]:
        """The names of the rank columns, in the order of `values`."""
        return [f"map_{self.key}_{value}" for value in self.values]

    def _fit(self, dataset: DataFrame) -> LookupModel:
        totals_df = group_sum(dataset, [self.key], self.values, self.weight_col)
        ranked_df = rank_by_totals(
            totals_df, self.key, dict(zip(self.values, self.output_cols))
        )
        return LookupModel([Lookup.of(ranked_df.drop(*self.values), [self.key])])


def rank_by_totals(
    totals_df: DataFrame, key: str, rank_cols: Mapping[str, str]
) -> DataFrame:
    """Add a rank column for each total in `rank_cols`, which maps total columns to output names.

    Expects one row per key. All rankings are computed in a single distributed sort.
    """
    exploded_totals = F.posexplode(F.array(*map(column, rank_cols))).alias(
        "_ranking", "_total"
    )
    order = ["_ranking", F.desc("_total"), key]
    numbered = number_rows(
        totals_df.select("*", exploded_totals), order, "_place", start=0
    )
    n_keys = numbered.n_rows // len(rank_cols)
    passthrough = [
        F.first(column(name)).alias(name) for name in totals_df.columns if name != key
    ]
    rank_aggs = [
        F.expr(f"max(_place - {i * n_keys}) FILTER (WHERE _ranking = {i})").alias(name)
        for i, name in enumerate(rank_cols.values())
    ]
    return numbered.frame.groupBy(column(key)).agg(*passthrough, *rank_aggs)
