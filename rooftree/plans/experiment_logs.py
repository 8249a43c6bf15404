"""Jobs that evaluate past experiments from logged predictions, curves and feature importances.

The logs may contain duplicate rows. Every job counts duplicates only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.aggregates import (
    HUBER_THRESHOLDS,
    bias,
    huber_loss,
    mae,
    mape,
    mse,
    rmse,
)
from rooftree.functions.columns import finite_or_null, is_finite
from rooftree.learning.ensemble import average_predictions
from rooftree.operators import importances
from rooftree.operators.curves import apply_early_stopping, best_scores
from rooftree.operators.lookup import Lookup
from rooftree.operators.ordering import number_rows_per_group
from rooftree.operators.relational import union_with_tags
from rooftree.sources.csv_output import read_csv, write_csv
from rooftree.sources.tables import read_table
from rooftree.workspace import get_job_dir

_ACTUAL_PREDICTED_COLS = ("actual", "predicted")
_FOLD_KEYS = ("run_id", "fold")


def filter_scorable_predictions(
    predictions_df: DataFrame, *row_kinds: str
) -> DataFrame:
    """Filter predictions to the given row kinds with finite actual and predicted prices."""
    matches_kind = F.col("row_kind").isin(*row_kinds)
    return predictions_df.filter(
        matches_kind & is_finite("actual") & is_finite("predicted")
    )


def _read_scorable_predictions(
    spark: SparkSession, data_dir: str, row_kinds: tuple[str, ...], *extra_cols: str
) -> DataFrame:
    predictions_df = filter_scorable_predictions(
        read_table(spark, data_dir, "past_predictions"), *row_kinds
    )
    return predictions_df.select(
        *_FOLD_KEYS, "listing_id", *_ACTUAL_PREDICTED_COLS, *extra_cols
    ).distinct()


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation RMSE and MAE per fold to detect overfitting."""
    predictions_df = _read_scorable_predictions(
        spark, data_dir, ("fit", "valid"), "row_kind"
    )
    return predictions_df.groupBy(*_FOLD_KEYS, "row_kind").agg(
        F.count("*").alias("n_rows"),
        rmse(*_ACTUAL_PREDICTED_COLS).alias("rmse"),
        mae(*_ACTUAL_PREDICTED_COLS).alias("mae"),
    )


def extended_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation MSE, MAPE and Huber losses per fold."""
    predictions_df = _read_scorable_predictions(spark, data_dir, ("valid",))
    return predictions_df.groupBy(*_FOLD_KEYS).agg(
        F.count("*").alias("n_rows"),
        mse(*_ACTUAL_PREDICTED_COLS).alias("mse"),
        mape(*_ACTUAL_PREDICTED_COLS).alias("mape"),
        *(
            huber_loss(*_ACTUAL_PREDICTED_COLS, threshold).alias(name)
            for name, threshold in HUBER_THRESHOLDS.items()
        ),
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by cross-validated RMSE within each feature set. Incomplete runs are unranked."""
    scores_df = (
        _read_scorable_predictions(spark, data_dir, ("valid",))
        .groupBy(*_FOLD_KEYS)
        .agg(F.count("*").alias("n_rows"), mse(*_ACTUAL_PREDICTED_COLS).alias("mse"))
        .groupBy("run_id")
        .agg(
            F.expr("count(1) AS n_folds"),
            F.expr("avg(sqrt(mse)) AS cv_rmse"),
            F.expr("sqrt(sum(mse * n_rows) / sum(n_rows)) AS pooled_rmse"),
        )
    )
    runs_df = (
        read_table(spark, data_dir, "model_runs")
        .join(scores_df, "run_id", "left")
        .selectExpr(
            "run_id",
            "model_kind",
            "feature_set",
            "coalesce(n_folds, 0) AS n_folds",
            "cv_rmse",
            "pooled_rmse",
            "coalesce(n_folds = num_splits, false) AS is_complete",
        )
    )
    order_by = [F.round("cv_rmse", 3), "run_id"]
    ranked_df = number_rows_per_group(
        runs_df, ["is_complete", "feature_set"], order_by, "rank_no"
    )
    return ranked_df.withColumn(
        "rank_no", F.when(F.col("is_complete"), F.col("rank_no"))
    )


def error_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation RMSE, MAE and bias per model type and location."""
    runs_df = read_table(spark, data_dir, "model_runs").select("run_id", "model_kind")
    predictions_df = _read_scorable_predictions(
        spark, data_dir, ("valid",), "loc"
    ).filter("loc IS NOT NULL")
    return (
        Lookup.of(runs_df, ["run_id"])
        .attach(predictions_df, "inner")
        .groupBy("model_kind", "loc")
        .agg(
            F.count("*").alias("n_rows"),
            rmse(*_ACTUAL_PREDICTED_COLS).alias("rmse"),
            mae(*_ACTUAL_PREDICTED_COLS).alias("mae"),
            bias(*_ACTUAL_PREDICTED_COLS).alias("bias"),
        )
    )


def ensemble_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average test predictions across folds per run and listing, and write `ensemble.csv`."""
    predictions_df = (
        read_table(spark, data_dir, "past_predictions")
        .filter(F.col("row_kind") == "test")
        .select(
            *_FOLD_KEYS, "listing_id", finite_or_null("predicted").alias("predicted")
        )
        .distinct()
    )
    ensemble_df = average_predictions(
        predictions_df, ["run_id", "listing_id"], "predicted", "price"
    )
    target_dir = output_dir or get_job_dir(spark, "ensemble_submission", data_dir)
    path = write_csv(ensemble_df, target_dir, "ensemble")
    return read_csv(spark, path, ensemble_df.schema)


def _read_eval_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    curves_df = read_table(spark, data_dir, "eval_curves").filter(is_finite("score"))
    return curves_df.select(*_FOLD_KEYS, "metric", "iteration", "score")


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each run's early stopping rule to the logged evaluation curve of each fold."""
    rules_df = read_table(spark, data_dir, "model_runs").filter(
        "stop_metric IS NOT NULL"
    )
    rules_df = rules_df.selectExpr("run_id", "stop_metric AS metric", "patience")
    curves_df = Lookup.of(rules_df, ["run_id", "metric"]).attach(
        _read_eval_curves(spark, data_dir), "inner"
    )
    return apply_early_stopping(curves_df, _FOLD_KEYS, "patience")


def best_metric_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and final score of each tracked metric per fold."""
    return best_scores(
        _read_eval_curves(spark, data_dir).distinct(), [*_FOLD_KEYS, "metric"]
    )


def _read_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    importance = F.coalesce(finite_or_null("importance"), F.lit(0.0)).alias(
        "importance"
    )
    importances_df = read_table(spark, data_dir, "fold_importances")
    return importances_df.select(*_FOLD_KEYS, "feature", importance).distinct()


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 20 and bottom 20 features by mean importance across folds."""
    means_df = importances.mean_over_folds(_read_importances(spark, data_dir), "run_id")
    rankings = {
        "top": importances.top_features(means_df, "run_id"),
        "bottom": importances.top_features(means_df, "run_id", ascending=True),
    }
    combined_df = union_with_tags(rankings, "direction")
    return combined_df.select(
        "run_id", "direction", "rank_no", "feature", "mean_importance"
    )


def weak_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature's relative importance across runs to identify pruning candidates."""
    return importances.shares_across_runs(_read_importances(spark, data_dir), "run_id")
