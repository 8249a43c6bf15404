"""Streaming jobs. Each processes all available input and returns its output table.

When rerun on the same tables, a job resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.learning.ensemble import PREDICTION
from rooftree.learning.validation import Experiment
from rooftree.operators.encoders import OrdinalEncoder, TargetEncoder
from rooftree.operators.lookup import LookupModel
from rooftree.operators.splits import NoHoldout
from rooftree.plans.deliveries import LAYOUTS, TEST_FILE, TRAIN_FILE
from rooftree.plans.experiment_logs import filter_scorable_predictions
from rooftree.plans.feed import EVENT_KEY, EVENT_ORDER
from rooftree.plans.listings import (
    CATEGORICAL_COLS,
    DATASET,
    FEED_TABLE,
    VALUE_COLS,
    INPUT_COLS,
    KEY,
    LABEL,
    TEST,
    TRAIN,
    TRAIN_TABLE,
    read_train,
)
from rooftree.plans.models import prepare
from rooftree.plans.recipes import TARGET_ENCODED_COLS
from rooftree.sources.csv_input import lay_out_files
from rooftree.sources.folders import write_once
from rooftree.sources.tables import read_table, stream_table
from rooftree.stages import Fitted
from rooftree.streaming import ingest, running
from rooftree.workspace import run_concurrently, get_job_dir


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream training and test CSV files from a landing directory into a typed table."""
    job_dir = output_dir or get_job_dir(spark, "stream_csv_ingest", data_dir)
    files = {TRAIN: TRAIN_FILE, TEST: TEST_FILE}
    write_files = partial(
        lay_out_files, read_table(spark, data_dir, "csv_lines"), list(files.values())
    )
    landing_dir = write_once(spark, f"{job_dir}/landing", write_files)
    sources = {
        tag: (f"{landing_dir}/{name}", LAYOUTS[name]) for tag, name in files.items()
    }
    return ingest.ingest_csv(spark, sources, DATASET, job_dir).catch_up()


def stream_latest_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each listing's latest state, handling late, duplicate and out-of-order events."""
    events = stream_table(spark, data_dir, FEED_TABLE).select(
        KEY, *EVENT_ORDER, *VALUE_COLS
    )
    job_dir = output_dir or get_job_dir(spark, "stream_latest_listings", data_dir)
    job = running.track_latest_per_key(events, KEY, EVENT_KEY, EVENT_ORDER, job_dir)
    return job.catch_up().drop("changed_at")


def stream_target_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the target-encoding lookup as labelled listings arrive."""
    listings = stream_table(spark, data_dir, TRAIN_TABLE)
    job_dir = output_dir or get_job_dir(spark, "stream_target_means", data_dir)
    return running.track_target_means(
        listings, TARGET_ENCODED_COLS, LABEL, job_dir
    ).catch_up()


def stream_daily_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the feed's missing-value rates by change date."""
    events = stream_table(spark, data_dir, FEED_TABLE)
    dated_events = events.withColumn("change_date", F.col("changed_at").cast("date"))
    job_dir = output_dir or get_job_dir(spark, "stream_daily_missing", data_dir)
    return running.track_daily_missing_rates(
        dated_events, EVENT_KEY, "change_date", VALUE_COLS, job_dir
    ).catch_up()


def stream_validation_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each experiment's cross-validated RMSE as its predictions are logged."""
    validation_predictions = filter_scorable_predictions(
        stream_table(spark, data_dir, "past_predictions"), "valid"
    )
    job_dir = output_dir or get_job_dir(spark, "stream_validation_error", data_dir)
    return running.track_cv_rmse(
        validation_predictions, "run_id", "listing_id", job_dir
    ).catch_up()


def stream_encode_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode incoming listings with saved ordinal and target encoders fitted on training data."""

    def fit_model() -> LookupModel:
        train = read_train(spark, data_dir)
        encoders = [
            OrdinalEncoder(CATEGORICAL_COLS),
            TargetEncoder(TARGET_ENCODED_COLS, LABEL),
        ]
        return LookupModel.combine(
            run_concurrently(spark, [partial(e.fit, train) for e in encoders])
        )

    output_cols = [f"{name}_code" for name in CATEGORICAL_COLS]
    output_cols += [f"{name}_target" for name in TARGET_ENCODED_COLS]
    job_dir = output_dir or get_job_dir(spark, "stream_encode_listings", data_dir)
    return _apply_model_to_feed(spark, data_dir, fit_model, output_cols, job_dir)


def stream_score_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict prices for incoming listings with a saved model trained on all labelled listings."""

    def fit_model() -> Fitted:
        experiment = Experiment(*prepare(spark, data_dir, "baseline", NoHoldout()))
        return experiment.run("leaf_boost").ensemble

    job_dir = output_dir or get_job_dir(spark, "stream_score_listings", data_dir)
    return _apply_model_to_feed(spark, data_dir, fit_model, [PREDICTION], job_dir)


def _apply_model_to_feed(
    spark: SparkSession,
    data_dir: str,
    fit_model: Callable[[], Fitted],
    output_cols: Sequence[str],
    job_dir: str,
) -> DataFrame:
    """Apply a saved model to the feed. The model is fitted once and reused across restarts."""
    model = Fitted.load(
        write_once(spark, f"{job_dir}/model", lambda path: fit_model().save(path))
    )

    def apply_model(df: DataFrame) -> DataFrame:
        return model.transform(df).select(EVENT_KEY, KEY, *output_cols)

    events = stream_table(spark, data_dir, FEED_TABLE).select(
        EVENT_KEY, KEY, *INPUT_COLS
    )
    return ingest.transform_events(events, EVENT_KEY, apply_model, job_dir).catch_up()
