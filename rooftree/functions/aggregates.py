"""Aggregate expressions for regression metrics and weighted statistics.

Weights are frequency weights: the number of original rows that a row represents. They let an
encoder fitted on pre-aggregated data produce exactly the same result as one fitted on raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftree.functions.columns import ColumnOrName, column

# Threshold (delta) for each tracked Huber loss metric.
HUBER_THRESHOLDS = {"huber_05": 0.5, "huber_09": 0.9}


def weighted_count(weight_col: str | None) -> Column:
    """Return the sum of the weights, or the row count if there is no weight column."""
    return F.sum(column(weight_col)) if weight_col else F.count("*")


def weighted_sum(value: ColumnOrName, weight_col: str | None) -> Column:
    """Return the weighted sum of the non-null values, or 0 if there are none."""
    term = column(value) * column(weight_col) if weight_col else column(value)
    return F.coalesce(F.sum(term), F.lit(0))


def weighted_mean(value: ColumnOrName, weight_col: str | None) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    value = column(value)
    if not weight_col:
        return F.avg(value)
    effective_weight = F.when(value.isNotNull(), column(weight_col))
    return F.try_divide(F.sum(value * column(weight_col)), F.sum(effective_weight))


def mse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Mean squared error."""
    error = _prediction_error(actual, predicted)
    return F.avg(error * error)


def rmse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Root mean squared error."""
    # When all errors have the same magnitude, floating-point rounding could push RMSE below MAE.
    return F.greatest(F.sqrt(mse(actual, predicted)), mae(actual, predicted))


def mae(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(_prediction_error(actual, predicted)))


def bias(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Mean error, which is positive when predictions are too high."""
    return F.avg(_prediction_error(actual, predicted))


def mape(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Mean absolute percentage error as a fraction, ignoring rows where the actual value is 0."""
    return F.avg(
        F.abs(F.try_divide(_prediction_error(actual, predicted), column(actual)))
    )


def huber_loss(
    actual: ColumnOrName, predicted: ColumnOrName, threshold: float
) -> Column:
    """Mean Huber loss: quadratic up to the threshold and linear beyond it."""
    abs_error = F.abs(_prediction_error(actual, predicted))
    linear_loss = (abs_error - threshold / 2) * threshold
    return F.avg(
        F.when(abs_error <= threshold, abs_error * abs_error / 2).otherwise(linear_loss)
    )


def _prediction_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    return column(predicted).cast("double") - column(actual)
