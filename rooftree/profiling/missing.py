"""Missing value counts, and statistics for comparing rows with and without missing values."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.columns import column, nullify_non_finite


def missing_values(df: DataFrame) -> DataFrame:
    """Count missing values per column in one scan, and rank the columns by descending count."""
    # Sorting by ascending non-null count puts the column with the most missing values first.
    entries = [
        F.struct(
            F.count(column(name)).alias("n_present"), F.lit(name).alias("column_name")
        )
        for name in df.columns
    ]
    counts_df = nullify_non_finite(df).agg(
        F.count("*").alias("n_rows"), F.sort_array(F.array(*entries)).alias("entries")
    )
    return counts_df.select("n_rows", F.posexplode("entries")).selectExpr(
        "col.column_name",
        "n_rows",
        "n_rows - col.n_present AS n_missing",
        "try_divide(n_rows - col.n_present, n_rows) AS missing_share",
        "pos + 1 AS rank_no",
    )


def null_cohorts(columns: Sequence[str]) -> dict[str, Column]:
    """Build overlapping cohort predicates: all columns null, each one null, each one non-null."""
    null_checks = {name: column(name).isNull() for name in columns}
    all_missing_label = "both_missing" if len(columns) == 2 else "all_missing"
    return {
        all_missing_label: reduce(operator.and_, null_checks.values()),
        **{f"{name}_missing": is_null for name, is_null in null_checks.items()},
        **{f"{name}_present": ~is_null for name, is_null in null_checks.items()},
    }


def describe_cohorts(
    df: DataFrame, cohorts: Mapping[str, Column], value_col: str
) -> DataFrame:
    """Summarize a column for every cohort, including empty ones, without duplicating rows.

    Returns `cohort`, `n_rows`, `n_values` and the column's `mean_`, `sd_`, `min_` and `max_`.
    """
    agg_funcs = {"mean": F.avg, "sd": F.stddev_samp, "min": F.min, "max": F.max}
    entries = []
    for cohort, predicate in cohorts.items():
        cohort_value = F.when(predicate, column(value_col))
        entries.append(
            F.struct(
                F.lit(cohort).alias("cohort"),
                F.count_if(predicate).alias("n_rows"),
                F.count(cohort_value).alias("n_values"),
                *(
                    func(cohort_value).alias(f"{name}_{value_col}")
                    for name, func in agg_funcs.items()
                ),
            )
        )
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))
