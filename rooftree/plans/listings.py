"""Table names, column names and readers for the listing tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rooftree.functions.columns import is_finite, nullify_non_finite
from rooftree.functions.rowwise import cross_categories
from rooftree.operators.relational import align_columns, union_with_tags
from rooftree.sources.tables import read_table
from rooftree.workspace import run_concurrently

TRAIN_TABLE = "housing_train"
TEST_TABLE = "housing_test"
TEMPLATE_TABLE = "sample_submission"
FEED_TABLE = "listing_feed"

KEY = "id"
LABEL = "price"
CATEGORICAL_COLS = ("loc", "title")
ROOM_COUNT_COLS = ("bedroom", "bathroom", "parking_space")
INPUT_COLS = (*CATEGORICAL_COLS, *ROOM_COUNT_COLS)
VALUE_COLS = (*INPUT_COLS, LABEL)

# Feature cross of location and title.
PAIR_COL = "pair"
# Tag column that distinguishes training from test rows after a union, and its two values.
DATASET, TRAIN, TEST = "dataset", "Train", "Test"


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training listings, replacing NaN and infinite values with null."""
    return nullify_non_finite(read_table(spark, data_dir, TRAIN_TABLE))


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test listings, replacing NaN and infinite values with null."""
    return nullify_non_finite(read_table(spark, data_dir, TEST_TABLE))


def read_labeled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training listings that have a finite price."""
    return nullify_non_finite(
        read_table(spark, data_dir, TRAIN_TABLE).filter(is_finite(LABEL))
    )


def read_train_test(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the training and test listings concurrently."""
    return run_concurrently(
        spark, [partial(reader, spark, data_dir) for reader in (read_train, read_test)]
    )


def read_all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all listings as one DataFrame, tagged by `dataset`."""
    return union_listings(*read_train_test(spark, data_dir))


def union_listings(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union training and test listings, dropping extra columns to prevent test label leakage."""
    splits = {
        TRAIN: align_columns(train_df, [KEY, *VALUE_COLS]),
        TEST: align_columns(test_df, [KEY, *INPUT_COLS]),
    }
    return union_with_tags(splits, DATASET)


def with_pair(listings: DataFrame) -> DataFrame:
    """Add the `pair` column, the feature cross of location and title."""
    return listings.withColumn(PAIR_COL, cross_categories(*CATEGORICAL_COLS))
