"""Jobs that union, project, sort and aggregate the listing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions import rowwise
from rooftree.functions.columns import nullify_non_finite
from rooftree.operators import relational
from rooftree.operators.lookup import Lookup
from rooftree.operators.ordering import number_rows, sort_order
from rooftree.plans.listings import (
    CATEGORICAL_COLS,
    ROOM_COUNT_COLS,
    DATASET,
    FEED_TABLE,
    INPUT_COLS,
    KEY,
    LABEL,
    PAIR_COL,
    TEMPLATE_TABLE,
    TEST,
    read_train_test,
    read_all_listings,
    read_test,
    read_train,
    with_pair,
)
from rooftree.plans.recipes import PRUNED_FIXED_FEATURES, ROOM_COUNT_THRESHOLD
from rooftree.sources.tables import read_table


def union_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union training and test listings, tagged by dataset, for shared downstream processing."""
    return read_all_listings(spark, data_dir)


def split_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the test listings from the union, with the schema of the training table."""
    (test,) = relational.split_by_tag(
        read_all_listings(spark, data_dir), DATASET, [TEST]
    )
    return test


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the pruned columns from the raw training listings, ignoring any that are absent."""
    return relational.drop_columns(read_train(spark, data_dir), PRUNED_FIXED_FEATURES)


def align_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key and input columns from the feed, in training schema order."""
    feed = nullify_non_finite(read_table(spark, data_dir, FEED_TABLE))
    return relational.align_columns(feed, [KEY, *INPUT_COLS])


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values in the training listings with 0."""
    return relational.fill_missing(read_train(spark, data_dir))


def sort_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the training listings by descending price, nulls last."""
    prices = read_train(spark, data_dir).select(KEY, LABEL)
    return number_rows(
        prices, sort_order(LABEL, ascending=False, ties=[KEY]), "rank_no"
    ).frame


def last_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the training listings by location, keeping the row with the highest id."""
    listings = relational.drop_null_rows(read_train(spark, data_dir), ["loc"])
    projected_df = listings.select("loc", KEY, "title", LABEL)
    deduplicated_df = relational.last_per_key(
        projected_df, ["loc"], [KEY], F.count("*").alias("n_rows")
    )
    return deduplicated_df.withColumnsRenamed(
        {name: f"last_{name}" for name in (KEY, "title", LABEL)}
    )


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the room counts by house type across all listings."""
    totals = relational.group_sum(
        read_all_listings(spark, data_dir), ["title"], ROOM_COUNT_COLS
    )
    return totals.withColumnsRenamed(
        {name: f"{name}_total" for name in ROOM_COUNT_COLS}
    )


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean training price per location."""
    return _mean_price_by_location(read_train(spark, data_dir))


def lookup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each test listing to its location's mean training price, or null if unmatched."""
    train, test = read_train_test(spark, data_dir)
    return Lookup.of(_mean_price_by_location(train), ["loc"]).attach(
        test.select(KEY, "loc")
    )


def _mean_price_by_location(train: DataFrame) -> DataFrame:
    return relational.group_mean(train, ["loc"], [LABEL]).withColumnRenamed(
        LABEL, "mean_price"
    )


def cross_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct source combinations per value of the location-title cross."""
    combinations = read_all_listings(spark, data_dir).groupBy(*CATEGORICAL_COLS).count()
    pairs = relational.drop_null_rows(with_pair(combinations), [PAIR_COL])
    return pairs.groupBy(PAIR_COL).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_sources")
    )


def row_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold flags, sum, mean and product of each listing's three room counts."""
    return _with_size_features(read_all_listings(spark, data_dir)).drop(
        *INPUT_COLS, LABEL
    )


def select_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold flags from the size features by column name substring."""
    return relational.select_like(
        row_statistics(spark, data_dir), "_check", keep=[DATASET, KEY]
    )


def label_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add size features to the training listings, keeping the price as the last column."""
    return relational.move_label_last(
        _with_size_features(read_train(spark, data_dir)), LABEL
    )


def _with_size_features(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {
            **{
                f"{name}_check": rowwise.threshold_flag(name, ROOM_COUNT_THRESHOLD)
                for name in ROOM_COUNT_COLS
            },
            "count_sum": rowwise.row_sum(ROOM_COUNT_COLS),
            "count_mean": rowwise.row_mean(ROOM_COUNT_COLS),
            "count_product": rowwise.row_product(ROOM_COUNT_COLS),
            "log_product": rowwise.log1p_product(ROOM_COUNT_COLS),
        }
    )


def attach_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the test listings with the template's price column on id."""
    template = nullify_non_finite(read_table(spark, data_dir, TEMPLATE_TABLE))
    template_prices = relational.group_mean(template, [KEY], [LABEL])
    return relational.attach_columns(read_test(spark, data_dir), template_prices, [KEY])


def submission_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the submission template's ids against the test listings."""
    template = read_table(spark, data_dir, TEMPLATE_TABLE)
    return validate_template(read_test(spark, data_dir), template)


def validate_template(test: DataFrame, template: DataFrame) -> DataFrame:
    """Classify each id as `ok`, `absent` from the template, `repeated` or `unknown`."""
    ids_by_source = {TEST: test.select(KEY), "Template": template.select(KEY)}
    ids = relational.union_with_tags(ids_by_source, DATASET)
    is_test = F.col(DATASET) == TEST
    id_counts = ids.groupBy(KEY).agg(
        F.bool_or(is_test).alias("in_test"), F.count_if(~is_test).alias("template_rows")
    )
    status = (
        F.when(~F.col("in_test"), "unknown")
        .when(F.col("template_rows") == 0, "absent")
        .when(F.col("template_rows") == 1, "ok")
        .otherwise("repeated")
    )
    return id_counts.withColumn("status", status)
