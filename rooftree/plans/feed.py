"""Batch jobs that join or merge the listing change feed with the training table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.columns import nullify_non_finite
from rooftree.operators import relational
from rooftree.operators.lookup import Lookup
from rooftree.plans.listings import FEED_TABLE, VALUE_COLS, KEY, read_train
from rooftree.sources.keyed_table import KeyedTable
from rooftree.sources.tables import read_table
from rooftree.workspace import run_concurrently, get_job_dir

EVENT_KEY = "event_id"
# A listing's events apply in this order, regardless of arrival order. Null timestamps sort first.
EVENT_ORDER = ("changed_at", EVENT_KEY)


def get_latest_events(feed_df: DataFrame) -> DataFrame:
    """Return the latest event for each listing, dropping events with a null listing id."""
    events = relational.drop_null_rows(feed_df, [KEY]).select(
        KEY, *EVENT_ORDER, *VALUE_COLS
    )
    return relational.last_per_key(nullify_non_finite(events), [KEY], EVENT_ORDER)


def join_with_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join training listings to their latest events, suffixing shared columns with `_new`."""
    latest_events = get_latest_events(read_table(spark, data_dir, FEED_TABLE)).drop(
        "changed_at"
    )
    return relational.join_with_suffix(
        read_train(spark, data_dir), latest_events, [KEY], "_new"
    )


def listing_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored copy of the training table and return the merged listings."""
    train_df = read_train(spark, data_dir)
    feed_df = read_table(spark, data_dir, FEED_TABLE)
    return merge_feed(
        train_df, feed_df, output_dir or get_job_dir(spark, "listing_upsert", data_dir)
    )


def merge_feed(train_df: DataFrame, feed_df: DataFrame, output_dir: str) -> DataFrame:
    """Upsert events into `<output_dir>/listings`, which is initialized from `train_df`.

    Each row records its source event and is only overwritten by a later one, so the merge is
    idempotent and independent of batching and arrival order. `change_kind` is relative to
    `train_df`. Events with a null listing id are quarantined in `<output_dir>/set_aside`.
    """
    spark = train_df.sparkSession
    target_table = KeyedTable(spark, f"{output_dir}/listings", [KEY])
    null_event_cols = [
        F.lit(None).cast(feed_df.schema[name].dataType).alias(name)
        for name in EVENT_ORDER
    ]
    initial_df = train_df.select(
        KEY, *VALUE_COLS, *null_event_cols, F.lit("kept").alias("change_kind")
    )
    quarantine_table = KeyedTable(spark, f"{output_dir}/set_aside", [EVENT_KEY])
    null_key_events = feed_df.filter(F.isnull(KEY)).distinct()
    tasks = [
        partial(target_table.create, initial_df),
        partial(quarantine_table.upsert, null_key_events),
        partial(Lookup.of, feed_df.select(KEY).distinct(), [KEY]),
    ]
    *_, feed_keys = run_concurrently(spark, tasks)

    matched_df = feed_keys.attach(target_table.read(), "left_semi")
    stored_events = matched_df.select(
        KEY, F.struct(*EVENT_ORDER).alias("stored_event"), "change_kind"
    )
    is_in_train = F.col("change_kind").isin("kept", "updated")
    changes_df = (
        get_latest_events(feed_df)
        .join(stored_events, KEY, "left")
        .filter(
            F.isnull("stored_event") | (F.struct(*EVENT_ORDER) > F.col("stored_event"))
        )
        .withColumn("change_kind", F.when(is_in_train, "updated").otherwise("inserted"))
    )
    target_table.upsert(changes_df.select(*initial_df.columns))
    return target_table.read().drop("changed_at")
