"""Scalers for numeric columns. Nulls are ignored when fitting and preserved when scaling."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rooftree.functions.aggregates import weighted_mean
from rooftree.functions.columns import column
from rooftree.stages import Fitted, DataclassEstimator


@dataclass(eq=False)
class ScalerModel(Fitted):
    """Add `<column>_scaled` as (value - offset) / spread, or null if fitted on no values."""

    columns: Sequence[str]
    offsets: Sequence[float | None]
    spreads: Sequence[float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                f"{name}_scaled": (column(name) - F.lit(offset).cast("double")) / spread
                for name, offset, spread in zip(
                    self.columns, self.offsets, self.spreads
                )
            }
        )


@dataclass(eq=False)
class MinMaxScaler(DataclassEstimator):
    """Rescale the fitted range to [0, 1], without clipping. A constant column becomes 0."""

    columns: Sequence[str]
    weight_col: str | None = None

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        ranges = _aggregate_columns(dataset, self.columns, F.min, F.max)
        spreads = [1.0 if low == high else high - low for low, high in ranges]
        return ScalerModel(self.columns, [low for low, _ in ranges], spreads)


@dataclass(eq=False)
class StandardScaler(DataclassEstimator):
    """Scale to zero mean and unit population standard deviation. A constant column becomes 0."""

    columns: Sequence[str]
    weight_col: str | None = None

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        def mean(col: Column) -> Column:
            return weighted_mean(col, self.weight_col)

        stats = _aggregate_columns(dataset, self.columns, F.min, F.max, mean, F.var_pop)
        means = [low if low == high else avg for low, high, avg, _ in stats]
        variances = [
            0.0 if low == high else variance for low, high, _, variance in stats
        ]
        if self.weight_col:
            # Spark has no weighted variance, and a second pass avoids catastrophic cancellation.
            centred_df = ScalerModel(self.columns, means, [1.0] * len(means)).transform(
                dataset
            )
            names = [f"{name}_scaled" for name in self.columns]
            variances = [
                row[0]
                for row in _aggregate_columns(centred_df, names, lambda x: mean(x * x))
            ]
        return ScalerModel(
            self.columns, means, [math.sqrt(v or 1.0) for v in variances]
        )


SCALERS = {"standard": StandardScaler, "minmax": MinMaxScaler}


def _aggregate_columns(
    df: DataFrame, names: Sequence[str], *agg_fns: Callable[[Column], Column]
) -> Row:
    """Apply the same aggregate functions to every column in one scan, returning a list per column."""
    double_cols = [column(name).cast("double") for name in names]
    return df.agg(
        *(F.array(*(agg_fn(col) for agg_fn in agg_fns)) for col in double_cols)
    ).first()
