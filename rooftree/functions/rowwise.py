"""Row-wise feature expressions that combine multiple columns."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftree.functions.columns import ColumnOrName, column


def cross_categories(
    first: ColumnOrName, second: ColumnOrName, separator: str = "_"
) -> Column:
    """Concatenate two categorical columns into a feature cross, which is null if either is null."""
    return F.concat(column(first), F.lit(separator), column(second))


def threshold_flag(value: ColumnOrName, threshold: float) -> Column:
    """Return 1 for values below the threshold and 2 otherwise, including for null."""
    return F.when(column(value) < threshold, 1).otherwise(2)


def row_sum(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise sum of the non-null values, or 0 if all are null."""
    return reduce(
        operator.add, [F.coalesce(column(value), F.lit(0)) for value in values]
    )


def row_mean(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    n_non_null = reduce(
        operator.add, [column(value).isNotNull().cast("int") for value in values]
    )
    return F.try_divide(row_sum(values), n_non_null)


def row_product(values: Sequence[ColumnOrName]) -> Column:
    """Multiply as doubles to avoid integer overflow. The result is null if any value is null."""
    return reduce(operator.mul, [column(value).cast("double") for value in values])


def log1p_product(values: Sequence[ColumnOrName]) -> Column:
    """Return ln(1 + product), or null where that is undefined."""
    return F.log1p(row_product(values))


def natural_log(value: ColumnOrName) -> Column:
    """Return ln(value), or null if the value is not positive."""
    return F.log(column(value))


def floor_interaction(
    first: ColumnOrName,
    second: ColumnOrName,
    factors: Sequence[ColumnOrName],
    divisor: int = 3,
) -> Column:
    """Return floor(floor(first / divisor) * second / divisor) multiplied by all the factors."""
    bucket = F.floor(column(first) / divisor).cast("double")
    return row_product([F.floor(bucket * column(second) / divisor), *factors])
