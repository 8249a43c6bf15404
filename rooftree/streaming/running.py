"""Streaming aggregations whose results are independent of arrival order and batch boundaries.

No watermark is set, because late and duplicate events must be handled however late they arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.aggregates import rmse
from rooftree.functions.columns import column, nullify_non_finite
from rooftree.functions.rowwise import natural_log
from rooftree.operators.levels import aggregate_non_null_levels
from rooftree.operators.relational import align_columns, last_per_key, drop_null_rows
from rooftree.sources.keyed_table import KeyedTable
from rooftree.streaming.sinks import StreamJob, build_update_job, build_upsert_job


def track_latest_per_key(
    events: DataFrame,
    key: str,
    event_key: str,
    order_by: Sequence[str],
    output_dir: str,
) -> StreamJob:
    """Upsert each key's latest event by `order_by`. Null keys go to `<output_dir>/set_aside`."""
    table = KeyedTable(events.sparkSession, f"{output_dir}/table", [key])
    quarantine_table = KeyedTable(
        events.sparkSession, f"{output_dir}/set_aside", [event_key]
    )

    def write_batch(updates: DataFrame, version: int) -> None:
        batch = updates.withColumn("_stray", F.isnotnull("_stray")).persist()
        try:
            table.upsert(batch.filter("NOT _stray").drop("_stray"), version)
            quarantine_table.upsert(batch.filter("_stray").drop("_stray"), version)
        finally:
            batch.unpersist()

    # Group null-key events by their event key, so that they are deduplicated as well.
    fallback_key = F.when(column(key).isNull(), column(event_key))
    keyed_events = nullify_non_finite(events).withColumn("_stray", fallback_key)
    return build_update_job(
        last_per_key(keyed_events, [key, "_stray"], order_by),
        output_dir,
        write_batch,
        table.read,
    )


def track_daily_missing_rates(
    events: DataFrame,
    event_key: str,
    day_col: str,
    columns: Sequence[str],
    output_dir: str,
) -> StreamJob:
    """Maintain daily `n_events` and `<column>_missing` rates, skipping events with a null date."""
    null_flags = {
        f"{name}_missing": column(name).isNull().cast("int") for name in columns
    }
    flagged = drop_null_rows(nullify_non_finite(events), [day_col]).withColumns(
        null_flags
    )
    daily_rates = (
        align_columns(flagged, [event_key, day_col, *null_flags])
        .dropDuplicates([event_key])
        .groupBy(column(day_col))
        .agg(
            F.count("*").alias("n_events"),
            *(F.avg(column(name)).alias(name) for name in null_flags),
        )
    )
    return build_upsert_job(daily_rates, output_dir, [day_col])


def track_target_means(
    df: DataFrame, columns: Sequence[str], label: str, output_dir: str
) -> StreamJob:
    """Maintain the row count, mean label and log mean label for each level of `columns`."""
    label_mean = F.avg(column(label))
    level_stats = aggregate_non_null_levels(
        drop_null_rows(nullify_non_finite(df), [label]),
        columns,
        F.count("*").alias("n_rows"),
        label_mean.alias(f"mean_{label}"),
        natural_log(label_mean).alias(f"log_mean_{label}"),
    )
    return build_upsert_job(
        level_stats, output_dir, ["column_name", "text_level", "number_level"]
    )


def track_cv_rmse(
    predictions: DataFrame, run_col: str, item_col: str, output_dir: str
) -> StreamJob:
    """Maintain each run's cross-validated RMSE from held-out `fold`, `actual`, `predicted` rows.

    The stream maintains one row per fold in `<output_dir>/folds`. Each micro-batch then recomputes
    the metrics of the affected runs.
    """
    folds_table = KeyedTable(
        predictions.sparkSession, f"{output_dir}/folds", [run_col, "fold"]
    )
    runs_table = KeyedTable(predictions.sparkSession, f"{output_dir}/table", [run_col])

    def write_batch(updates: DataFrame, version: int) -> None:
        updated_folds = folds_table.upsert(updates, version)
        run_metrics = (
            folds_table.read()
            .join(updated_folds, run_col, "left_semi")
            .groupBy(column(run_col))
            .agg(
                F.count("*").alias("n_folds"),
                F.sum("n_rows").alias("n_rows"),
                F.avg("rmse").alias("cv_rmse"),
                F.max("rmse").alias("worst_rmse"),
            )
        )
        runs_table.upsert(run_metrics, version)

    fold_metrics = (
        align_columns(predictions, [run_col, "fold", item_col, "actual", "predicted"])
        .dropDuplicates([run_col, "fold", item_col])
        .groupBy(column(run_col), "fold")
        .agg(F.count("*").alias("n_rows"), rmse("actual", "predicted").alias("rmse"))
    )
    return build_update_job(fold_metrics, output_dir, write_batch, runs_table.read)
