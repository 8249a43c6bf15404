"""Listing profiling jobs: missing values, price distributions, group means and correlations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.operators.ordering import head_rows
from rooftree.operators.relational import union_with_tags, table_shape, drop_null_rows
from rooftree.plans.listings import (
    CATEGORICAL_COLS,
    ROOM_COUNT_COLS,
    DATASET,
    VALUE_COLS,
    KEY,
    LABEL,
    TEST,
    TRAIN,
    read_train_test,
    read_labeled_listings,
    read_train,
)
from rooftree.profiling import boxes, correlation, distributions, means, missing
from rooftree.sources.tables import write_table
from rooftree.workspace import run_concurrently, ensure_min_partitions, new_run_dir

NUMERIC_COLS = (*ROOM_COUNT_COLS, LABEL)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five listings of the training and test tables, with each table's shape."""
    tables = dict(zip([TRAIN, TEST], read_train_test(spark, data_dir)))
    previews = {tag: head_rows(df, [KEY]) for tag, df in tables.items()}
    shapes = {tag: table_shape(df) for tag, df in tables.items()}
    preview_df = union_with_tags(previews, DATASET).join(
        union_with_tags(shapes, DATASET), DATASET
    )
    return preview_df.select(
        DATASET, "row_no", KEY, *VALUE_COLS, "table_rows", "table_columns"
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value rate per column of the training and test tables, highest first."""
    profiles = map(missing.missing_values, read_train_test(spark, data_dir))
    return union_with_tags(dict(zip([TRAIN, TEST], profiles)), DATASET)


def null_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price statistics for listings with and without a location or title."""
    cohort_filters = missing.null_cohorts(CATEGORICAL_COLS)
    stats_df = missing.describe_cohorts(
        read_train(spark, data_dir), cohort_filters, LABEL
    )
    return stats_df.withColumnRenamed("n_values", "n_priced")


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price histograms for listings with and without a location or title."""
    cohort_filters = missing.null_cohorts(CATEGORICAL_COLS)
    price_exprs = {
        cohort: F.when(condition, F.col(LABEL))
        for cohort, condition in cohort_filters.items()
    }
    bins_df = distributions.compute_histograms(
        read_labeled_listings(spark, data_dir), price_exprs
    )
    return bins_df.withColumnRenamed("series", "cohort")


def mean_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price and 95% confidence interval for each value of each room count."""
    intervals_df = means.compute_mean_intervals_per_column(
        read_labeled_listings(spark, data_dir), ROOM_COUNT_COLS, LABEL
    )
    return intervals_df.drop("text_level").withColumnRenamed(
        "number_level", "level_value"
    )


def mean_by_two_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price and 95% confidence interval per location and house type."""
    return means.compute_mean_intervals(
        read_labeled_listings(spark, data_dir), CATEGORICAL_COLS, LABEL
    )


def mean_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price and 95% nonparametric bootstrap confidence interval per house type."""
    listings_df = drop_null_rows(read_labeled_listings(spark, data_dir), ["title"])
    return means.compute_bootstrap_intervals(listings_df, ["title"], LABEL, KEY)


def bar_chart_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean prices and bootstrap intervals per room count and per (location, house type)."""

    def build_struct_sql(
        chart: str, level: str = "NULL", loc: str = "NULL", title: str = "NULL"
    ) -> str:
        fields = f"double({level}) + 0D AS level_value, string({loc}) loc, string({title}) title"
        return f"struct('{chart}' AS chart, {fields})"

    struct_exprs = [
        *(build_struct_sql(name, name) for name in ROOM_COUNT_COLS),
        build_struct_sql("loc_title", "NULL", *CATEGORICAL_COLS),
    ]
    df = ensure_min_partitions(read_labeled_listings(spark, data_dir))
    df = df.selectExpr(KEY, LABEL, f"inline(array({', '.join(struct_exprs)}))")
    df = df.filter("level_value IS NOT NULL OR (loc IS NOT NULL AND title IS NOT NULL)")
    return means.compute_bootstrap_intervals(
        df, ["chart", "level_value", *CATEGORICAL_COLS], LABEL, KEY
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of room counts and price using pairwise-complete rows."""
    return correlation.correlation_matrix(read_train(spark, data_dir), NUMERIC_COLS)


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics for the room counts and price."""
    return boxes.compute_box_stats(read_train(spark, data_dir), NUMERIC_COLS)


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box-plot outliers for the room counts and price."""
    return boxes.find_outliers(read_train(spark, data_dir), NUMERIC_COLS, [KEY])


def price_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's price quartiles in a single scan."""
    return boxes.approximate_quartiles(
        read_labeled_listings(spark, data_dir), ["loc"], LABEL
    )


def grouped_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price density per house type and bedroom count, as used in a violin plot."""
    return distributions.estimate_densities(
        read_labeled_listings(spark, data_dir), ["title", "bedroom"], LABEL
    )


def scatter_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of bedroom count and price for each house type."""
    return distributions.compute_histogram_2d(
        read_labeled_listings(spark, data_dir), "bedroom", LABEL, ["title"]
    )


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the training listings, then write and return the summary table `report`.

    Also writes `preview`, `missing_values`, `cohorts`, `price_histograms` and `mean_prices`.
    """
    target_dir = output_dir or new_run_dir(spark, "exploration_report", data_dir)
    train_df = read_train(spark, data_dir)
    sections = {
        "price_histograms": partial(price_histogram, spark, data_dir),
        "preview": partial(head_rows, train_df, [KEY]),
        "missing_values": partial(missing.missing_values, train_df),
        "cohorts": partial(null_cohorts, spark, data_dir),
        "mean_prices": partial(mean_by_category, spark, data_dir),
    }

    def write_section(name: str) -> DataFrame:
        return write_table(sections[name](), target_dir, name)

    *_, missing_df, cohorts_df, mean_prices_df = run_concurrently(
        spark, [partial(write_section, name) for name in sections]
    )
    summaries_by_topic = {
        "mean_price": mean_prices_df.selectExpr(
            "column_name AS subject", "level_value", "n_rows", "mean_price AS figure"
        ),
        "cohort": cohorts_df.selectExpr(
            "cohort AS subject", "n_priced AS n_rows", "mean_price AS figure"
        ),
        "missing": missing_df.selectExpr(
            "column_name AS subject", "n_missing AS n_rows", "missing_share AS figure"
        ),
    }
    return write_table(
        union_with_tags(summaries_by_topic, "topic"), target_dir, "report"
    )
