"""Jobs that fit encoders, group statistics and scalers, and apply them to the listings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions import rowwise
from rooftree.functions.aggregates import weighted_sum
from rooftree.operators.encoders import (
    OneHotEncoder,
    OrdinalEncoder,
    OutOfFoldTargetEncoder,
    RankEncoder,
    TargetEncoder,
    hot_value_sql,
    rank_by_totals,
)
from rooftree.operators.group_features import (
    GroupLevelCounts,
    GroupMeans,
    weighted_level_totals,
)
from rooftree.operators.levels import Vocabulary, compare_levels, estimate_level_counts
from rooftree.operators.relational import align_columns, drop_null_rows
from rooftree.operators.scalers import SCALERS
from rooftree.operators.splits import FOLD, KFold
from rooftree.plans.listings import (
    CATEGORICAL_COLS,
    ROOM_COUNT_COLS,
    DATASET,
    VALUE_COLS,
    INPUT_COLS,
    KEY,
    LABEL,
    PAIR_COL,
    TEST,
    TRAIN,
    read_train_test,
    read_labeled_listings,
    read_all_listings,
    union_listings,
    with_pair,
)
from rooftree.plans.recipes import (
    LEVEL_COUNT_COLS_BY_KEY,
    ONE_HOT_COLS,
    TARGET_ENCODED_COLS,
    fit_rank_encoder,
    with_rank_sums,
)
from rooftree.sources.tables import write_table
from rooftree.workspace import run_concurrently, materialize, new_run_dir

_LEVEL_EXPRS = (
    "column_name",
    "int(level_no) AS level_no",
    "text_level",
    "number_level",
)
_LOCATION_WEIGHT_COL = "map_loc_sum_weighted"


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted levels of the five feature columns, with their frequencies."""
    vocabulary = Vocabulary.learn(read_all_listings(spark, data_dir), INPUT_COLS)
    return vocabulary.describe().selectExpr(*_LEVEL_EXPRS, "n_rows")


def level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test level frequencies to find levels unseen during training."""
    filters = {"train": F.col(DATASET) == TRAIN, "test": F.col(DATASET) == TEST}
    return compare_levels(
        read_all_listings(spark, data_dir), INPUT_COLS, filters
    ).selectExpr(
        *_LEVEL_EXPRS,
        "n_train",
        "n_test",
        "train_share",
        "test_share",
        "CASE WHEN n_test = 0 THEN 'train' WHEN n_train = 0 THEN 'test' ELSE 'both' END AS seen_in",
    )


def level_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each column and feature cross before encoding."""
    col_groups = {
        **{name: [name] for name in (*INPUT_COLS, PAIR_COL)},
        "all_five": INPUT_COLS,
    }
    return estimate_level_counts(
        with_pair(read_all_listings(spark, data_dir)), col_groups
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode location, title and their feature cross, fitting on the training listings."""
    train_df, test_df = read_train_test(spark, data_dir)
    model = OrdinalEncoder([*CATEGORICAL_COLS, PAIR_COL]).fit(with_pair(train_df))
    return model.transform(with_pair(union_listings(train_df, test_df))).drop(
        *VALUE_COLS
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each listing as the indices of its five active indicators.

    The `indicator_layout` table maps each index to its column and level.
    """
    listings_df = read_all_listings(spark, data_dir)
    model = OneHotEncoder(ONE_HOT_COLS).fit(listings_df)
    layout_df = model.vocabulary.describe().selectExpr(
        "position", *_LEVEL_EXPRS, "indicator"
    )
    target_dir = output_dir or new_run_dir(spark, "one_hot_encode", data_dir)
    write_table(layout_df, target_dir, "indicator_layout")
    return model.transform(listings_df).drop(*VALUE_COLS)


def align_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode test listings with the training vocabulary and count unseen values per row."""
    train_df, test_df = read_train_test(spark, data_dir)
    test_df = align_columns(test_df, [KEY, *ONE_HOT_COLS])
    encoded_df = (
        OneHotEncoder(ONE_HOT_COLS).fit(train_df).transform(test_df).drop(*ONE_HOT_COLS)
    )
    return encoded_df.withColumn(
        "n_unseen", len(ONE_HOT_COLS) - F.array_size("hot_positions")
    )


def weighted_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode location, using its rank sum instead of 1 as the active value."""
    listings_df = read_all_listings(spark, data_dir)
    totals_df = _aggregate_room_totals(listings_df, "loc")
    encoders = [OneHotEncoder(["loc"]), RankEncoder("loc", ROOM_COUNT_COLS)]
    one_hot_model, rank_model = run_concurrently(
        spark, [partial(encoder.fit, totals_df) for encoder in encoders]
    )
    encoded_df = with_rank_sums(
        rank_model.transform(one_hot_model.transform(listings_df)), ["loc"]
    )
    return encoded_df.selectExpr(
        DATASET,
        KEY,
        "width",
        "hot_positions[0] AS hot_position",
        f"{hot_value_sql('loc', _LOCATION_WEIGHT_COL)} AS weight",
    )


def group_weighted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the weighted location indicators for each title."""
    totals_df = _aggregate_room_totals(
        read_all_listings(spark, data_dir), "title", "loc"
    )
    weighted_df = with_rank_sums(
        RankEncoder("loc", ROOM_COUNT_COLS).fit(totals_df).transform(totals_df), ["loc"]
    )
    return weighted_level_totals(weighted_df, "title", "loc", _LOCATION_WEIGHT_COL)


def _aggregate_room_totals(listings_df: DataFrame, *group_cols: str) -> DataFrame:
    """Materialize room totals per group so that several encoders can share a single scan."""
    sum_exprs = [F.sum(name).alias(name) for name in ROOM_COUNT_COLS]
    return materialize(
        listings_df.groupBy(*group_cols).agg(F.count("*").alias("n_rows"), *sum_exprs)
    ).frame


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode location, title and bedroom count as the log of their mean training price."""
    train_df, test_df = read_train_test(spark, data_dir)
    model = TargetEncoder(TARGET_ENCODED_COLS, LABEL).fit(train_df)
    return model.transform(union_listings(train_df, test_df)).drop(*VALUE_COLS)


def target_encode_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode labeled listings using out-of-fold means to avoid target leakage."""
    labeled_df = KFold(5).assign(read_labeled_listings(spark, data_dir), KEY)
    encoded_df = (
        OutOfFoldTargetEncoder(TARGET_ENCODED_COLS, LABEL)
        .fit(labeled_df)
        .transform(labeled_df)
    )
    return encoded_df.select(
        KEY, FOLD, *(f"{name}_target" for name in TARGET_ENCODED_COLS)
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the room counts of all listings with the training mean and standard deviation."""
    return _scale_counts(spark, data_dir, "standard")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the room counts of all listings, mapping the training range to [0, 1]."""
    return _scale_counts(spark, data_dir, "minmax")


def _scale_counts(spark: SparkSession, data_dir: str, scaler_name: str) -> DataFrame:
    train_df, test_df = read_train_test(spark, data_dir)
    return (
        SCALERS[scaler_name](ROOM_COUNT_COLS)
        .fit(train_df)
        .transform(union_listings(train_df, test_df))
        .drop(*VALUE_COLS)
    )


def location_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by their room totals and report the log of their mean price."""
    rank_cols = {f"{name}_total": f"{name}_rank" for name in ROOM_COUNT_COLS}
    totals_df = (
        drop_null_rows(read_all_listings(spark, data_dir), ["loc"])
        .groupBy("loc")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                weighted_sum(name, None).alias(f"{name}_total")
                for name in ROOM_COUNT_COLS
            ),
            F.avg(LABEL).alias("mean_price"),
        )
    )
    return rank_by_totals(totals_df, "loc", rank_cols).select(
        "loc",
        "n_rows",
        *rank_cols,
        *rank_cols.values(),
        rowwise.row_sum(list(rank_cols.values())).alias("rank_sum"),
        rowwise.log1p_product(list(rank_cols.values())).alias("log_rank_product"),
        rowwise.natural_log("mean_price").alias("log_mean_price"),
    )


def rank_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each listing's location and title as their ranks by each room total."""
    listings_df = read_all_listings(spark, data_dir)
    return fit_rank_encoder(listings_df).transform(listings_df).drop(*VALUE_COLS)


def group_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the level counts of each listing's location group and title group."""
    listings_df = read_all_listings(spark, data_dir)
    counts_df = materialize(listings_df.groupBy(*INPUT_COLS).count()).frame
    vocabulary = Vocabulary.learn(
        counts_df, LEVEL_COUNT_COLS_BY_KEY["loc"], weight_col="count"
    )
    fit_tasks = [
        partial(
            GroupLevelCounts(group_col, level_cols, vocabulary, "count").fit, counts_df
        )
        for group_col, level_cols in LEVEL_COUNT_COLS_BY_KEY.items()
    ]
    for model in run_concurrently(spark, fit_tasks):
        listings_df = model.transform(listings_df)
    return listings_df.drop(*VALUE_COLS)


def group_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the mean room counts of each listing's (location, title) group."""
    listings_df = with_pair(read_all_listings(spark, data_dir))
    return (
        GroupMeans(PAIR_COL, ROOM_COUNT_COLS)
        .fit(listings_df)
        .transform(listings_df)
        .drop(*VALUE_COLS)
    )
