"""Jobs that split the labeled listings, then train and evaluate price models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.learning.cells import FoldedRows
from rooftree.learning.ensemble import PREDICTION
from rooftree.learning.features import ColumnFeatures, FeatureSet, PrunedFeatures
from rooftree.learning.presets import BOOSTERS, ModelChoice, validate_model
from rooftree.learning.validation import Experiment, ValidationResult, validate_scaler
from rooftree.operators.curves import best_scores
from rooftree.operators.relational import union_with_tags
from rooftree.operators.splits import FOLD, Holdout, KFold, Split, split_from_name
from rooftree.plans.listings import (
    ROOM_COUNT_COLS,
    INPUT_COLS,
    KEY,
    LABEL,
    read_labeled_listings,
    read_all_listings,
    read_test,
    read_train,
)
from rooftree.plans.recipes import (
    BaselineFeatures,
    learn_features,
    sanitize_feature_names,
)
from rooftree.sources.tables import write_table, write_tables
from rooftree.workspace import run_concurrently, new_run_dir, create_local_df

FIVE_FOLD_CV = KFold(5)
DEFAULT_HOLDOUT = Holdout(share=0.2, seed=42)

# On the small baseline feature set, shallow trees use a lower learning rate and far more iterations.
BASELINE_BOOSTERS = {
    **BOOSTERS,
    "leaf_boost": replace(BOOSTERS["leaf_boost"], learning_rate=0.08, max_trees=5000),
}
# The fast booster, configured to track additional metrics for learning curves.
TRACKING_BOOSTER = replace(BOOSTERS["fast_boost"], track=("mae", "mape"))
# Early stopping (`watch`) and additional (`track`) metrics per booster in `tracked_metrics_cv`.
METRICS_BY_BOOSTER = {
    "slow_boost": {"watch": ["rmse"], "track": ["mae", "huber_05"]},
    "leaf_boost": {"watch": ["mae", "mse", "huber_09"]},
    "fast_boost": {"watch": ["mape"], "track": ["mae", "rmse"]},
}
# Number of least important features to report for each model in a comparison.
N_WEAKEST = {"slow_boost": 40, "leaf_boost": 50, "fast_boost": 20}

_SCORE_SCHEMA = "n_rows bigint, cv_rmse double, naive_rmse double"


def prepare(
    spark: SparkSession, data_dir: str, feature_set: str, split: Split
) -> tuple[FoldedRows, FeatureSet]:
    """Split the labeled listings and fit a feature set. The baseline needs no test listings."""
    train_df = read_train(spark, data_dir)

    def fit_features() -> FeatureSet:
        if feature_set == "baseline":
            return BaselineFeatures.learn(train_df)
        return learn_features(read_all_listings(spark, data_dir), feature_set)

    assign_folds = partial(FoldedRows.of, train_df, INPUT_COLS, LABEL, KEY, split)
    fold_data, features = run_concurrently(spark, [assign_folds, fit_features])
    return fold_data, features


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a seeded, exact-size 20% random sample of the labeled listings to the holdout set."""
    split_df = DEFAULT_HOLDOUT.assign(read_labeled_listings(spark, data_dir), KEY)
    return split_df.select(KEY, (F.col(FOLD) == 1).alias("is_holdout"))


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the labeled listings in id order and assign them to five contiguous folds."""
    return FIVE_FOLD_CV.number(read_labeled_listings(spark, data_dir).select(KEY), KEY)


def gbt_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one boosted model on the engineered features, save it, and predict all labeled listings.

    The saved `model` includes its encoders and can be loaded with `FoldEnsemble.load`.
    """
    fitted = Experiment(*prepare(spark, data_dir, "pruned", DEFAULT_HOLDOUT)).run(
        "slow_boost"
    )
    run_dir = output_dir or new_run_dir(spark, "gbt_regression", data_dir)
    save_model = partial(fitted.ensemble.save, f"{run_dir}/model")
    _, predictions = run_concurrently(
        spark, [save_model, partial(_get_holdout_predictions, fitted)]
    )
    return predictions


def forest_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a random forest on the baseline features and predict all labeled listings.

    Also writes the `holdout_errors` and `importances` tables.
    """
    fitted = Experiment(*prepare(spark, data_dir, "baseline", DEFAULT_HOLDOUT)).run(
        "forest"
    )

    def write_reports() -> None:
        tables = {
            "holdout_errors": fitted.fold_errors(),
            "importances": fitted.importances(),
        }
        write_tables(
            spark,
            output_dir or new_run_dir(spark, "forest_regression", data_dir),
            tables,
        )

    _, predictions = run_concurrently(
        spark, [write_reports, partial(_get_holdout_predictions, fitted)]
    )
    return predictions


def _get_holdout_predictions(fitted: ValidationResult) -> DataFrame:
    predictions = fitted.fold_predictions()
    return predictions.selectExpr(KEY, LABEL, "is_validation AS is_holdout", PREDICTION)


def holdout_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quickly estimate model error from a single holdout split.

    The `best_scores` table records each tracked metric's best value across boosting iterations.
    """
    fitted = Experiment(*prepare(spark, data_dir, "baseline", DEFAULT_HOLDOUT)).run(
        TRACKING_BOOSTER
    )
    run_dir = output_dir or new_run_dir(spark, "holdout_score", data_dir)
    curve_df = write_table(fitted.curves(), run_dir, "curve")
    scores_df = curve_df.unpivot(
        "iteration", TRACKING_BOOSTER.metrics, "metric", "score"
    )
    write_table(best_scores(scores_df, ["metric"]), run_dir, "best_scores")
    (totals,) = fitted.totals.values()
    return curve_df.filter("is_best").select(
        F.lit(totals.n_fit).cast("bigint").alias("n_fit"),
        F.lit(totals.n_held_out).cast("bigint").alias("n_holdout"),
        "rmse",
        "mae",
        F.lit(fitted.folded.label_deviation()).alias("sd_price"),
    )


def boosting_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first fold's validation errors per iteration and save the best `model`."""
    fold_data, features = prepare(spark, data_dir, "baseline", FIVE_FOLD_CV)
    fitted = Experiment(replace(fold_data, held_out=[1]), features).run(
        TRACKING_BOOSTER
    )
    run_dir = output_dir or new_run_dir(spark, "boosting_curve", data_dir)
    fitted.ensemble.save(f"{run_dir}/model")
    return fitted.curves().drop(FOLD)


def cv_score(
    spark: SparkSession,
    data_dir: str,
    model: ModelChoice = "leaf_boost",
    scaler: str | None = None,
    split_method: str = "kfold",
) -> DataFrame:
    """Cross-validate one model on the engineered features and return per-fold errors."""
    validate_model(model)
    validate_scaler(scaler)
    fold_data, features = prepare(
        spark, data_dir, "pruned", split_from_name(split_method)
    )
    return Experiment(fold_data, features, scaler).run(model).fold_errors()


def leak_free_cv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate without leaking validation labels into target encoding or early stopping."""
    fold_data, features = prepare(spark, data_dir, "pruned", FIVE_FOLD_CV)
    experiment = Experiment(fold_data, features.with_targets_from)
    return experiment.run(replace(BOOSTERS["leaf_boost"], nested=True)).fold_errors()


def mape_stopped_cv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the fast booster with MAPE early stopping to give low prices more weight."""
    experiment = Experiment(*prepare(spark, data_dir, "pruned", FIVE_FOLD_CV))
    return experiment.run(replace(BOOSTERS["fast_boost"], watch=["mape"])).fold_errors()


def scaled_cv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate one model without scaling, with standard scaling and with min-max scaling."""
    fold_data, features = prepare(spark, data_dir, "baseline", FIVE_FOLD_CV)

    def evaluate_scaler(scaler: str | None) -> tuple:
        fitted = Experiment(fold_data, features, scaler).run("fast_boost")
        return (scaler or "none", *astuple(fitted.score()))

    rows = run_concurrently(
        spark, [partial(evaluate_scaler, name) for name in (None, "standard", "minmax")]
    )
    return create_local_df(spark, rows, f"scaler string, {_SCORE_SCHEMA}")


def linear_cv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate linear regression on the room counts as a baseline for the tree models."""
    train_df = read_labeled_listings(spark, data_dir).fillna(0, subset=ROOM_COUNT_COLS)
    fold_data = FoldedRows.of(train_df, ROOM_COUNT_COLS, LABEL, KEY, FIVE_FOLD_CV)
    fitted = Experiment(fold_data, ColumnFeatures(ROOM_COUNT_COLS)).run("linear")
    (member,) = fitted.ensemble.members
    coef_cols = ["intercept", *(f"{name}_coef" for name in ROOM_COUNT_COLS)]
    coefs_df = create_local_df(
        spark,
        [
            (fold, model.intercept, *model.coefficients.toArray().tolist())
            for fold, model in zip(member.models.folds, member.models.models)
        ],
        ", ".join(["fold int", *(f"{name} double" for name in coef_cols)]),
    )
    errors_df = fitted.fold_errors().join(coefs_df, FOLD)
    return errors_df.select(FOLD, "n_rows", *coef_cols, "rmse", "mae", "cv_rmse")


def fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold model's predictions for all labeled listings, flagging validation rows."""
    fitted = Experiment(*prepare(spark, data_dir, "baseline", FIVE_FOLD_CV)).run(
        "slow_boost"
    )
    return fitted.fold_predictions().select(
        KEY, FOLD, "is_validation", LABEL, PREDICTION
    )


def kfold_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per test listing and fold model, without averaging."""
    fitted = Experiment(*prepare(spark, data_dir, "pruned", FIVE_FOLD_CV)).run(
        "patient_leaf_boost"
    )
    return fitted.ensemble.predict_each(read_test(spark, data_dir)).select(
        KEY, FOLD, PREDICTION
    )


def holdout_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test listing with the fast booster that `holdout_score` evaluates."""
    fitted = Experiment(*prepare(spark, data_dir, "baseline", DEFAULT_HOLDOUT)).run(
        "fast_boost"
    )
    return fitted.ensemble.transform(read_test(spark, data_dir)).select(KEY, PREDICTION)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the engineered features by mean importance across the five fold models."""
    experiment = Experiment(*prepare(spark, data_dir, "pruned", FIVE_FOLD_CV))
    return experiment.run("slow_boost").importances()


def importance_pruning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_dropped: int = 50,
) -> DataFrame:
    """Drop the least important features, and cross-validate before and after on the same folds.

    The most important feature is always retained. The `pruning_list` table lists the dropped
    features' names and positions, for use with `PrunedFeatures`.
    """
    fold_data, features = prepare(spark, data_dir, "unpruned", FIVE_FOLD_CV)
    unpruned_result = Experiment(fold_data, features).run("leaf_boost")
    layout_df = create_local_df(
        spark,
        enumerate(sanitize_feature_names(features)),
        "position int, feature string",
    )
    is_retained = F.col("rank_no") <= max(1, features.width - n_dropped)
    ranked_df = unpruned_result.rank_features(layout_df).withColumn("kept", is_retained)
    run_dir = output_dir or new_run_dir(spark, "importance_pruning", data_dir)
    dropped_df = write_table(
        ranked_df.filter("NOT kept").select(layout_df.columns), run_dir, "pruning_list"
    )

    pruned_features = PrunedFeatures(
        features, [row.position for row in dropped_df.collect()]
    )
    score_before = unpruned_result.score()
    score_after = Experiment(fold_data, pruned_features).run("leaf_boost").score()
    errors = {
        "cv_rmse_before": score_before.cv_rmse,
        "cv_rmse_after": score_after.cv_rmse,
        "naive_rmse": score_before.naive_rmse,
    }
    return ranked_df.drop("position").withColumns(
        {name: F.lit(rmse) for name, rmse in errors.items()}
    )


def tracked_metrics_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate the three boosters and return the best score per model, fold and metric.

    The `curves` table records each metric's validation `score` at every iteration.
    """
    boosters = {
        kind: replace(BOOSTERS[kind], **metrics)
        for kind, metrics in METRICS_BY_BOOSTER.items()
    }
    fitted = Experiment(*prepare(spark, data_dir, "pruned", FIVE_FOLD_CV)).run_all(
        boosters
    )
    curves_by_model = {
        kind: result.curves().unpivot(
            [FOLD, "iteration"], boosters[kind].metrics, "metric", "score"
        )
        for kind, result in fitted.items()
    }
    run_dir = output_dir or new_run_dir(spark, "tracked_metrics_cv", data_dir)
    curves_df = write_table(
        union_with_tags(curves_by_model, "model_kind"), run_dir, "curves"
    )
    naive_scores_df = union_with_tags(
        {kind: result.naive_scores() for kind, result in fitted.items()}, "model_kind"
    )

    keys = ["model_kind", FOLD, "metric"]
    best = F.min(F.when(F.isnotnull("score"), F.struct("score", "iteration")))
    agg_exprs = {
        "n_rounds": F.max("iteration"),
        "best_iteration": best["iteration"],
        "best_score": best["score"],
    }
    best_scores_df = curves_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return best_scores_df.join(naive_scores_df, keys).select(
        *keys, "n_rows", *agg_exprs, "naive_score"
    )


def model_comparison_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three boosters on the baseline features, over the same twenty folds."""
    experiment = Experiment(*prepare(spark, data_dir, "baseline", KFold(20)))
    return _rank_models(spark, experiment.run_all(BASELINE_BOOSTERS))


def model_comparison_engineered(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the three boosters on the engineered features, over the same five folds.

    The `weakest_features` table lists each model's least important features.
    """
    fitted = Experiment(*prepare(spark, data_dir, "pruned", FIVE_FOLD_CV)).run_all(
        BOOSTERS
    )
    least_important = {
        kind: result.importances().filter(
            F.col("rank_no") > result.features.width - N_WEAKEST[kind]
        )
        for kind, result in fitted.items()
    }
    run_dir = output_dir or new_run_dir(spark, "model_comparison_engineered", data_dir)
    write_table(
        union_with_tags(least_important, "model_kind"), run_dir, "weakest_features"
    )
    return _rank_models(spark, fitted)


def _rank_models(
    spark: SparkSession, fitted: Mapping[str, ValidationResult]
) -> DataFrame:
    scores = dict(
        zip(
            fitted,
            run_concurrently(spark, [result.score for result in fitted.values()]),
        )
    )
    ranking = sorted(scores, key=lambda kind: (scores[kind].cv_rmse, kind))
    rows = [
        (kind, *astuple(scores[kind]), rank)
        for rank, kind in enumerate(ranking, start=1)
    ]
    return create_local_df(
        spark, rows, f"model_kind string, {_SCORE_SCHEMA}, rank_no int"
    )
