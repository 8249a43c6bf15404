"""Jobs that cluster listings into five segments by location rank, title rank and room counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooftree.learning.clustering import Clusterer
from rooftree.operators.relational import fill_missing
from rooftree.plans.listings import (
    CATEGORICAL_COLS,
    ROOM_COUNT_COLS,
    DATASET,
    KEY,
    read_all_listings,
)
from rooftree.plans.recipes import fit_rank_encoder, with_rank_sums
from rooftree.sources.tables import write_table
from rooftree.workspace import new_run_dir

N_SEGMENTS = 5
CLUSTERING_FEATURES = ("loc_weight", "title_weight", *ROOM_COUNT_COLS)


def kmeans_cluster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each listing to a cluster and write the centroids to the `centres` table."""
    features_df = _read_clustering_features(spark, data_dir)
    model = Clusterer(CLUSTERING_FEATURES, N_SEGMENTS).fit(features_df)
    run_dir = output_dir or new_run_dir(spark, "kmeans_cluster", data_dir)
    write_table(model.describe(spark), run_dir, "centres")
    return model.transform(features_df).drop("squared_distance")


def kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid, size and dispersion of each cluster."""
    return (
        Clusterer(CLUSTERING_FEATURES, N_SEGMENTS)
        .fit(_read_clustering_features(spark, data_dir))
        .describe(spark)
    )


def _read_clustering_features(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = read_all_listings(spark, data_dir)
    ranked_df = with_rank_sums(
        fit_rank_encoder(listings).transform(listings), CATEGORICAL_COLS
    )
    weight_exprs = [
        f"map_{key}_sum_weighted AS {key}_weight" for key in CATEGORICAL_COLS
    ]
    return fill_missing(
        ranked_df.selectExpr(DATASET, KEY, *weight_exprs, *ROOM_COUNT_COLS)
    )
