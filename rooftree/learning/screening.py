"""Feature screening before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.aggregates import weighted_mean
from rooftree.functions.columns import column, is_finite
from rooftree.learning.features import FEATURES, FeatureSet
from rooftree.operators.lookup import Lookup
from rooftree.profiling.correlation import finalize_correlations
from rooftree.workspace import materialize, create_local_df


def correlate_with_label(
    df: DataFrame, features: FeatureSet, label_col: str
) -> DataFrame:
    """Return each `feature`'s Pearson `correlation` with the label, over pairwise-complete rows.

    Features are computed once per distinct input (cell) rather than per row. The within-cell label
    variance is included, so the result matches a row-level computation.
    """
    label = column(label_col).cast("double")
    cells_df = (
        df.filter(is_finite(label_col))
        .groupBy(*map(column, features.input_cols))
        .agg(
            F.struct(
                F.count("*").alias("n"),
                F.avg(label).alias("y"),
                F.var_pop(label).alias("y_variance"),
                F.min(label).alias("y_min"),
                F.max(label).alias("y_max"),
            ).alias("_label")
        )
    )
    vectors_df = materialize(
        features.transform(cells_df).select("_label.*", FEATURES)
    ).frame
    exploded_df = vectors_df.select("*", F.posexplode(FEATURES).alias("pair_no", "x"))
    non_null_df = exploded_df.filter("x IS NOT NULL")
    means_df = non_null_df.groupBy("pair_no").agg(
        weighted_mean("x", "n").alias("x_mean"), weighted_mean("y", "n").alias("y_mean")
    )
    n = F.col("n")
    dx = F.expr("x - x_mean")
    dy = F.expr("y - y_mean")
    denominator = F.sqrt(F.sum(n * dx * dx)) * F.sqrt(
        F.sum(n * (dy * dy + F.col("y_variance")))
    )
    moments_df = (
        Lookup.of(means_df, ["pair_no"])
        .attach(non_null_df)
        .groupBy("pair_no")
        .agg(
            F.sum(n).alias("n_pairs"),
            F.expr("min(x) < max(x) AND min(y_min) < max(y_max) AS varies"),
            F.try_divide(F.sum(n * dx * dy), denominator).alias("ratio"),
        )
    )
    names_df = create_local_df(
        df.sparkSession, enumerate(features.names), "pair_no int, feature string"
    )
    return finalize_correlations(names_df.join(moments_df, "pair_no", "left"))
