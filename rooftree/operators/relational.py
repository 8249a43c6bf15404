"""Select, union, join and group-by helpers with null handling suited to feature engineering."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rooftree.functions.aggregates import weighted_mean, weighted_sum
from rooftree.functions.columns import column, nullify_non_finite, quoted


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns by exact name, ignoring any that do not exist."""
    to_drop = set(columns)
    return align_columns(df, [name for name in df.columns if name not in to_drop])


def select_like(df: DataFrame, substring: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select `keep`, followed by the columns whose name contains `substring`."""
    matching_cols = [
        name for name in df.columns if substring in name and name not in keep
    ]
    return align_columns(df, [*keep, *matching_cols])


def move_label_last(df: DataFrame, label_col: str) -> DataFrame:
    """Move the label column to the last position."""
    return align_columns(
        df, [*(name for name in df.columns if name != label_col), label_col]
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a `ValueError` listing any required columns that are missing from `df`."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"the table lacks these columns: {', '.join(missing_cols)}")


def align_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly these columns, in order. Raise a `ValueError` if any are missing."""
    require_columns(df, columns)
    return df.selectExpr(*map(quoted, columns))


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def fill_missing(df: DataFrame, value: float = 0) -> DataFrame:
    """Replace null, NaN and infinite values with `value` in every numeric column."""
    fill_exprs = {
        field.name: F.coalesce(column(field.name), F.lit(value))
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    }
    return nullify_non_finite(df).withColumns(fill_exprs)


def tag_rows(df: DataFrame, tag_col: str, tag: str) -> DataFrame:
    """Prepend a literal column that identifies the source of each row."""
    return df.select(F.lit(tag).alias(tag_col), "*")


def union_with_tags(dfs_by_tag: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Tag each DataFrame and union them by column name, filling missing columns with null."""
    tagged_dfs = [tag_rows(df, tag_col, tag) for tag, df in dfs_by_tag.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def split_by_tag(df: DataFrame, tag_col: str, tags: Sequence[str]) -> list[DataFrame]:
    """Split the output of `union_with_tags` by tag. Each result scans only its own source."""
    return [df.filter(column(tag_col) == tag).drop(tag_col) for tag in tags]


def join_with_suffix(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffix: str,
    how: str = "left",
) -> DataFrame:
    """Join on `keys`, appending `suffix` to non-key columns of `right` that are also in `left`."""
    used_names = {name.lower() for name in left.columns if name not in keys}
    renames = {
        name: name + suffix for name in right.columns if name.lower() in used_names
    }
    used_names.update(name.lower() for name in right.columns if name not in renames)
    collisions = [name for name in renames.values() if name.lower() in used_names]
    if collisions:
        raise ValueError(
            f"both tables would have these columns: {', '.join(collisions)}"
        )
    right_cols = [renames.get(name, name) for name in right.columns]
    return left.join(right.toDF(*right_cols), list(keys), how)


def attach_columns(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine the columns of two DataFrames with a full outer join on `keys`."""
    return join_with_suffix(left, right, keys, suffix="", how="full")


def group_sum(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Sum each value column per key. Null keys are excluded, and all-null groups sum to 0."""
    sum_aggs = [weighted_sum(name, weight_col).alias(name) for name in value_cols]
    return drop_null_rows(df, keys).groupBy(*map(column, keys)).agg(*sum_aggs)


def group_mean(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Average each value column per key. Null keys are excluded."""
    mean_aggs = [weighted_mean(name, weight_col).alias(name) for name in value_cols]
    return drop_null_rows(df, keys).groupBy(*map(column, keys)).agg(*mean_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping the last row in ascending `order` (nulls first).

    Uses an aggregate instead of a window, so each task reduces a skewed key to one row before the
    shuffle, and streaming is supported. `extra_aggs` are computed over all rows for each key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    last_row = F.max_by(
        F.struct(*map(column, value_cols)), F.struct(*map(column, order))
    )
    grouped_df = df.groupBy(*map(column, keys)).agg(
        last_row.alias("_last"), *extra_aggs
    )
    extra_cols = grouped_df.columns[len(keys) + 1 :]
    return align_columns(grouped_df.select("*", "_last.*"), [*df.columns, *extra_cols])


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts, as `table_rows` and `table_columns`."""
    return df.agg(
        F.count("*").alias("table_rows"), F.lit(len(df.columns)).alias("table_columns")
    )
