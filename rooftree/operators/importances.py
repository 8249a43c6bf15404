"""Compare feature importances, given `fold`, `feature` and `importance` columns for each run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.columns import column
from rooftree.operators.lookup import Lookup
from rooftree.operators.ordering import top_per_group

# Round means before ranking so that ties do not depend on floating-point summation order.
RANKING_DECIMALS = 9


def mean_over_folds(df: DataFrame, run_col: str) -> DataFrame:
    """Compute `mean_importance` per run and feature. A feature missing from a fold counts as 0."""
    fold_counts_df = df.groupBy(column(run_col)).agg(
        F.count_distinct("fold").alias("_n_folds")
    )
    totals_df = Lookup.of(fold_counts_df, [run_col]).attach(_totals(df, run_col))
    return totals_df.select(
        column(run_col), "feature", F.expr("_total / _n_folds AS mean_importance")
    )


def top_features(
    df: DataFrame, run_col: str, n: int = 20, ascending: bool = False
) -> DataFrame:
    """Return each run's top `n` features by `mean_importance`, or the bottom `n` if `ascending`."""
    importance = F.round("mean_importance", RANKING_DECIMALS)
    order = [importance.asc() if ascending else importance.desc(), "feature"]
    return top_per_group(df, [run_col], order, n, "rank_no")


def shares_across_runs(df: DataFrame, run_col: str) -> DataFrame:
    """Summarise each feature's share of total importance per run, a scale-invariant measure.

    Runs with a non-positive total are excluded. Returns `n_runs`, `n_unused`, `mean_share` and
    `max_share` per feature.
    """
    run_totals_df = df.groupBy(column(run_col)).agg(
        F.sum("importance").alias("_run_total")
    )
    valid_runs = Lookup.of(run_totals_df.filter("_run_total > 0"), [run_col])
    share = F.col("_total") / F.col("_run_total")
    return (
        valid_runs.attach(_totals(df, run_col), "inner")
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(F.col("_total") == 0).alias("n_unused"),
            F.avg(share).alias("mean_share"),
            F.max(share).alias("max_share"),
        )
    )


def _totals(df: DataFrame, run_col: str) -> DataFrame:
    return df.groupBy(column(run_col), "feature").agg(
        F.sum("importance").alias("_total")
    )
