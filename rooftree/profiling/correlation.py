"""Pearson correlations over pairwise complete rows, for heat maps."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.columns import finite_or_null, quoted
from rooftree.workspace import create_local_df


def correlate_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Correlate each column pair over the rows where both are non-null, in a single scan.

    Returns `column_a`, `column_b`, `n_pairs` and `correlation`, which is null if either column is
    constant on those rows.
    """
    points_sql = ", ".join(
        f"struct(double({quoted(a)}) x, double({quoted(b)}) y)" for a, b in pairs
    )
    moments_df = (
        df.selectExpr(f"posexplode(array({points_sql})) AS (pair_no, point)")
        .select("pair_no", "point.*")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair_no")
        .agg(
            F.expr("count(1) AS n_pairs"),
            # Detect constants by their range, since rounding can leave their variance nonzero.
            F.expr("min(x) < max(x) AND min(y) < max(y) AS varies"),
            F.expr(
                "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS ratio"
            ),
        )
    )
    pair_rows = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = create_local_df(
        df.sparkSession, pair_rows, "pair_no int, column_a string, column_b string"
    )
    ratio = F.when(F.col("column_a") == F.col("column_b"), 1.0).otherwise(
        F.col("ratio")
    )
    return finalize_correlations(
        pairs_df.join(moments_df, "pair_no", "left").withColumn("ratio", ratio)
    )


def finalize_correlations(moments_df: DataFrame) -> DataFrame:
    """Derive `correlation` from `ratio` and `varies`, clamped to [-1, 1] in case of rounding error."""
    ratio = finite_or_null("ratio")
    clamped = F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)
    return (
        moments_df.withColumn("n_pairs", F.coalesce("n_pairs", F.lit(0)))
        .withColumn("correlation", F.when(F.col("varies"), clamped))
        .drop("pair_no", "varies", "ratio")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the full correlation matrix by computing one triangle and mirroring it."""
    triangle_df = correlate_pairs(
        df, list(itertools.combinations_with_replacement(columns, 2))
    )
    mirrored_sql = "array(struct(column_a, column_b), struct(column_b column_a, column_a column_b))"
    return triangle_df.selectExpr(
        f"inline(array_distinct({mirrored_sql}))", "n_pairs", "correlation"
    )
