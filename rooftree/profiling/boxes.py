"""Box plot statistics: quartiles, whiskers and outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.columns import column, finite_or_null
from rooftree.operators.quantiles import exact_quantiles
from rooftree.operators.relational import drop_null_rows

QUARTILES = (0.25, 0.5, 0.75)
# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class _ColumnQuartiles:
    """A column expression and its exact quartiles as literals (null if it has no values)."""

    name: str
    value: Column
    q1: Column
    median: Column
    q3: Column

    @property
    def low_fence(self) -> Column:
        return self.q1 - (self.q3 - self.q1) * IQR_MULTIPLIER

    @property
    def high_fence(self) -> Column:
        return self.q3 + (self.q3 - self.q1) * IQR_MULTIPLIER

    @property
    def is_outlier(self) -> Column:
        return (self.value < self.low_fence) | (self.value > self.high_fence)


def _compute_quartiles(df: DataFrame, columns: Sequence[str]) -> list[_ColumnQuartiles]:
    quantiles = exact_quantiles(df, {name: name for name in columns}, QUARTILES)
    return [
        _ColumnQuartiles(
            name,
            finite_or_null(column(name).cast("double")),
            *(F.lit(quantiles[name].quantile(p)).cast("double") for p in QUARTILES),
        )
        for name in columns
    ]


def compute_box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with exact quartiles, whiskers and the outlier count.

    Each whisker extends to the most extreme value within its fence and never ends inside the box.
    """
    entries = []
    for quartiles in _compute_quartiles(df, columns):
        min_inlier = F.min(
            F.when(quartiles.value >= quartiles.low_fence, quartiles.value)
        )
        max_inlier = F.max(
            F.when(quartiles.value <= quartiles.high_fence, quartiles.value)
        )
        entries.append(
            F.struct(
                F.lit(quartiles.name).alias("column_name"),
                F.count(quartiles.value).alias("n_values"),
                quartiles.q1.alias("q1"),
                quartiles.median.alias("median"),
                quartiles.q3.alias("q3"),
                F.least(min_inlier, quartiles.q1).alias("whisker_low"),
                F.greatest(max_inlier, quartiles.q3).alias("whisker_high"),
                F.count_if(quartiles.is_outlier).alias("n_outliers"),
            )
        )
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def find_outliers(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return every value strictly outside its column's IQR fences, with the fence it crossed."""
    entries = []
    for quartiles in _compute_quartiles(df, columns):
        is_low = quartiles.value < quartiles.low_fence
        entry = F.struct(
            F.lit(quartiles.name).alias("column_name"),
            quartiles.value.alias("outlier_value"),
            F.when(is_low, "low").otherwise("high").alias("side"),
            F.when(is_low, quartiles.low_fence)
            .otherwise(quartiles.high_fence)
            .alias("fence"),
        )
        entries.append(F.when(quartiles.is_outlier, entry))
    return df.select(*map(column, keys), F.inline(F.array(*entries))).filter(
        "side IS NOT NULL"
    )


def approximate_quartiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate quartiles for any number of groups in one scan, using mergeable sketches.

    The relative rank error within a group is at most `rank_error`. Count, min and max are exact.
    """
    quartiles = F.percentile_approx(
        column(value_col), list(QUARTILES), round(1 / rank_error)
    )
    return (
        drop_null_rows(df, [*group_cols, value_col])
        .groupBy(*map(column, group_cols))
        .agg(
            F.count("*").alias("n_rows"),
            F.min(column(value_col)).alias(f"min_{value_col}"),
            *(
                quartiles[i].alias(name)
                for i, name in enumerate(["q1", "median", "q3"])
            ),
            F.max(column(value_col)).alias(f"max_{value_col}"),
        )
    )
