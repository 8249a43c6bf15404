"""Distributed sorting and row numbering that avoid moving all rows to a single partition."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.columns import ColumnOrName, column
from rooftree.operators.lookup import Lookup
from rooftree.workspace import MaterializedTable, materialize, create_local_df

# `monotonically_increasing_id` stores the row index within a partition in the low 33 bits.
_ROW_BITS = 33


def sort_order(
    by: str, ascending: bool = True, ties: Sequence[str] = ()
) -> list[Column]:
    """Build a sort order on one column with nulls last, using `ties` as ascending tie-breakers."""
    primary_sort = (
        column(by).asc_nulls_last() if ascending else column(by).desc_nulls_last()
    )
    return [primary_sort, *(column(name).asc_nulls_last() for name in ties)]


def number_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    name: str,
    start: int = 1,
    **metrics: Column,
) -> MaterializedTable:
    """Add consecutive row numbers in the given order, as a `bigint` column.

    The input is range-sorted and materialized to keep its partitions stable. Each row number is
    the row's index within its partition plus the row count of all preceding partitions. Ending
    `order` with a unique column also spreads skewed values across partitions.
    """
    row_id = F.col("_serial")
    sorted_df = df.orderBy(*map(column, order)).withColumn(
        "_serial", F.monotonically_increasing_id()
    )
    materialized = materialize(sorted_df, _last_serial=F.max(row_id), **metrics)
    rows_df = materialized.frame
    row_number = row_id + start
    if (materialized.figures["_last_serial"] or 0) >> _ROW_BITS:
        rows_df = rows_df.withColumn("_partition", F.shiftright(row_id, _ROW_BITS))
        rows_df = _partition_offsets(rows_df).attach(rows_df)
        row_number = row_number + F.col("_shift")
    numbered_df = rows_df.withColumn(name, row_number).drop(
        "_serial", "_partition", "_shift"
    )
    return replace(materialized, frame=numbered_df)


def _partition_offsets(df: DataFrame) -> Lookup:
    """Build a lookup of the per-partition offsets that make row IDs consecutive."""
    sizes = sorted(df.groupBy("_partition").count().collect())
    starts = itertools.accumulate((size for _, size in sizes), initial=0)
    offsets = [
        (part, start - (part << _ROW_BITS)) for (part, _), start in zip(sizes, starts)
    ]
    table = create_local_df(
        df.sparkSession, offsets, "_partition bigint, _shift bigint"
    )
    return Lookup(table, ["_partition"], n_bytes=24 * len(offsets))


def number_rows_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Number each group's rows from 1. Unlike with a window, a large group can span many tasks."""
    numbered_df = number_rows(df, [*keys, *order], name).frame
    starts_df = numbered_df.groupBy(*map(column, keys)).agg(
        F.min(column(name)).alias("_first")
    )
    numbered_df = Lookup.of(starts_df, keys, match_nulls=True).attach(numbered_df)
    return numbered_df.withColumn(name, column(name) - F.col("_first") + 1).drop(
        "_first"
    )


def head_rows(
    df: DataFrame, order: Sequence[str], n: int = 5, name: str = "row_no"
) -> DataFrame:
    """Return the first `n` rows in ascending `order`, numbered from 1."""
    keyed_row = F.struct(
        F.struct(*map(column, order)).alias("key"), F.struct("*").alias("row")
    )
    head_df = df.orderBy(*map(column, order)).limit(n)
    array_df = head_df.agg(F.sort_array(F.collect_list(keyed_row)).alias("rows"))
    return array_df.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias(name), "col.row.*"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int, name: str
) -> DataFrame:
    """Return each group's top `n` rows, numbered. Spark pushes the limit below the shuffle."""
    window = Window.partitionBy(*map(column, keys)).orderBy(*map(column, order))
    return df.withColumn(name, F.row_number().over(window)).filter(column(name) <= n)
