"""Jobs that run a full feature pipeline on the training and test listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.learning.features import FEATURES, FeatureSet
from rooftree.learning.screening import correlate_with_label
from rooftree.operators.levels import Vocabulary
from rooftree.operators.relational import fill_missing, split_by_tag, union_with_tags
from rooftree.plans.listings import (
    DATASET,
    KEY,
    LABEL,
    TEST,
    TRAIN,
    read_labeled_listings,
    read_all_listings,
)
from rooftree.plans.recipes import (
    ONE_HOT_COLS,
    EngineeredFeatures,
    learn_features,
    list_level_features,
    sanitize_feature_names,
)
from rooftree.sources.tables import write_tables
from rooftree.workspace import ensure_min_partitions, new_run_dir, create_local_df


def build_feature_tables(
    listings: DataFrame,
    features: FeatureSet,
    feature_names: Sequence[str] | None = None,
) -> list[DataFrame]:
    """Build training and test tables of id, shared features and price from unioned listings."""
    features_df = features.table(listings, [DATASET, KEY], LABEL, feature_names)
    return split_by_tag(features_df, DATASET, [TRAIN, TEST])


def baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five numeric features per listing, zero-filling null features and training prices."""
    listings = read_all_listings(spark, data_dir)
    train_df, test_df = build_feature_tables(
        listings, learn_features(listings, "baseline")
    )
    return union_with_tags({TRAIN: fill_missing(train_df), TEST: test_df}, DATASET)


def engineered_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prune: bool = False,
) -> DataFrame:
    """Run the feature pipeline on all listings and return the 27 fixed features.

    The data-dependent features listed by `engineered_columns` are written to `level_features` in
    sparse form: `indices` and `values` per listing, with all other entries 0. The `level_layout`
    table maps each position to its feature. `prune` drops low-importance features of both kinds.
    """
    listings = read_all_listings(spark, data_dir)
    fixed_features, level_features = EngineeredFeatures.learn(
        listings, prune=prune
    ).split()
    sparse_df = level_features.sparse(ensure_min_partitions(listings)).select(
        DATASET, KEY, f"{FEATURES}.*", LABEL
    )
    run_dir = output_dir or new_run_dir(spark, "engineered_features", data_dir)
    write_tables(
        spark,
        run_dir,
        {"level_features": sparse_df, "level_layout": level_features.layout(spark)},
    )
    train_df, test_df = build_feature_tables(listings, fixed_features)
    return union_with_tags({TRAIN: train_df, TEST: test_df}, DATASET)


def engineered_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data-dependent features by family and flag those retained after pruning."""
    return list_level_features(
        Vocabulary.learn(read_all_listings(spark, data_dir), ONE_HOT_COLS)
    )


def engineered_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prune: bool = True,
) -> DataFrame:
    """Write the full `train_features` and `test_features` tables and return their union.

    Category levels can contain arbitrary text, so column names are sanitized. The `feature_names`
    table maps each column to its original feature name.
    """
    listings = read_all_listings(spark, data_dir)
    features = learn_features(listings, "pruned" if prune else "unpruned")
    sorted_df = _sort_for_compression(listings, features.input_cols)
    train_df, test_df = build_feature_tables(
        sorted_df, features, sanitize_feature_names(features)
    )
    name_mapping_df = create_local_df(
        spark,
        [
            (position, *pair)
            for position, pair in enumerate(
                zip(train_df.columns[1:-1], features.names), start=1
            )
        ],
        "position int, column_name string, feature string",
    )
    written = write_tables(
        spark,
        output_dir or new_run_dir(spark, "engineered_matrix", data_dir),
        {
            "train_features": train_df,
            "test_features": test_df,
            "feature_names": name_mapping_df,
        },
    )
    return union_with_tags(
        {TRAIN: written["train_features"], TEST: written["test_features"]}, DATASET
    )


def _sort_for_compression(listings: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Sort listings within partitions so that Parquet can run-length encode their features.

    Rows are sorted before the feature joins widen them. The `observe` call prevents the optimizer
    from eliminating the sort as redundant below those joins.
    """
    sorted_splits = {}
    for tag, split_df in zip(
        [TRAIN, TEST], split_by_tag(listings, DATASET, [TRAIN, TEST])
    ):
        sorted_df = ensure_min_partitions(split_df).sortWithinPartitions(*input_cols)
        sorted_splits[tag] = sorted_df.observe(
            f"{tag} listings", F.count("*").alias("n_rows")
        )
    return union_with_tags(sorted_splits, DATASET)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each of the 27 fixed features with the training price."""
    features = learn_features(read_all_listings(spark, data_dir), "fixed")
    return correlate_with_label(read_labeled_listings(spark, data_dir), features, LABEL)
