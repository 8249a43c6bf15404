"""The end-to-end pricing pipeline, from listings to a predictions file, and simplified variants."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.learning.cells import FoldedRows
from rooftree.learning.ensemble import PREDICTION, FoldEnsemble
from rooftree.learning.features import FEATURES
from rooftree.learning.presets import ModelChoice, validate_model, resolve_learner
from rooftree.learning.validation import Experiment, validate_scaler
from rooftree.operators.ordering import number_rows
from rooftree.operators.relational import split_by_tag, union_with_tags
from rooftree.operators.scalers import SCALERS
from rooftree.operators.splits import FOLD, Split, split_from_name
from rooftree.plans.deliveries import LAYOUTS, write_delivery_files
from rooftree.plans.feed import EVENT_KEY, get_latest_events
from rooftree.plans.listings import (
    DATASET,
    FEED_TABLE,
    VALUE_COLS,
    INPUT_COLS,
    KEY,
    LABEL,
    TEST,
    TRAIN,
    read_train_test,
    read_test,
    union_listings,
)
from rooftree.plans.models import FIVE_FOLD_CV, prepare
from rooftree.plans.recipes import validate_feature_set, learn_features
from rooftree.sources import csv_input
from rooftree.sources.csv_output import read_csv, write_csv
from rooftree.sources.tables import read_table, write_table, write_tables
from rooftree.workspace import (
    run_concurrently,
    get_job_dir,
    new_unique_dir,
    materialize,
    new_run_dir,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PricingSettings:
    """Pricing job configuration, validated on construction to fail fast.

    `scoring_model` compares the baseline features with `feature_set`, and `predicting_model`
    predicts test prices using `feature_set`. A `verbosity` above 0 logs per-fold errors.
    """

    split_method: str = "kfold"
    n_folds: int = 5
    seed: int = 0
    verbosity: int = 0
    scoring_model: ModelChoice = "slow_boost"
    predicting_model: ModelChoice = "patient_leaf_boost"
    feature_set: str = "pruned"
    scaler: str | None = None

    def __post_init__(self) -> None:
        self.split()
        validate_model(self.scoring_model)
        validate_model(self.predicting_model)
        validate_feature_set(self.feature_set)
        validate_scaler(self.scaler)

    def split(self) -> Split:
        """Build the configured split strategy."""
        return split_from_name(self.split_method, self.n_folds, self.seed)


class PricingJob:
    """Evaluates baseline and engineered features on the same folds and predicts test prices.

    `order_col` is a unique numeric column of `train` used to assign folds.
    """

    def __init__(
        self,
        train: DataFrame,
        test: DataFrame,
        settings: PricingSettings = PricingSettings(),
        order_col: str = KEY,
    ) -> None:
        self._spark = train.sparkSession
        self._test = test
        self._settings = settings
        listings = union_listings(train, test)
        tasks = [
            partial(
                FoldedRows.of, train, INPUT_COLS, LABEL, order_col, settings.split()
            ),
            partial(learn_features, listings, "baseline"),
            partial(learn_features, listings, settings.feature_set),
        ]
        fold_data, *feature_sets = run_concurrently(self._spark, tasks)
        tasks = [
            partial(Experiment, fold_data, features, settings.scaler)
            for features in feature_sets
        ]
        self._experiments = dict(
            zip(["baseline", "engineered"], run_concurrently(self._spark, tasks))
        )

    def run(self, output_dir: str, report_dir: str) -> DataFrame:
        """Run evaluation and prediction concurrently, and return the predictions."""
        tasks = [partial(self.score, report_dir), partial(self.predict, output_dir)]
        _, predictions = run_concurrently(self._spark, tasks)
        return predictions

    def score(self, report_dir: str) -> DataFrame:
        """Evaluate both feature sets, write `fold_errors` and `scores`, and return the scores."""
        tasks = [
            partial(self._fold_errors, experiment)
            for experiment in self._experiments.values()
        ]
        errors = dict(zip(self._experiments, run_concurrently(self._spark, tasks)))
        fold_errors = write_table(
            union_with_tags(errors, "feature_set"), report_dir, "fold_errors"
        )
        mean_errors = fold_errors.groupBy(
            "feature_set", F.col("n_priced").alias("n_rows"), "n_features"
        ).agg(F.avg("rmse").alias("cv_rmse"), F.avg("naive_rmse").alias("naive_rmse"))
        scores = write_table(mean_errors, report_dir, "scores")
        if self._settings.verbosity > 0:
            for fold in sorted(
                fold_errors.select("feature_set", "fold", "rmse", "mae").collect()
            ):
                log.info("%s features, fold %d: RMSE %.1f, MAE %.1f", *fold)
        for score in sorted(
            scores.select("feature_set", "n_features", "cv_rmse").collect()
        ):
            log.info("%s features: %d columns besides id and price, RMSE %.1f", *score)
        log.info("reports are in %s", report_dir)
        return scores

    def predict(self, output_dir: str) -> DataFrame:
        """Price the test listings from the engineered features, and write `predictions.csv`."""
        learner = resolve_learner(self._settings.predicting_model, self._settings.seed)
        result = self._experiments["engineered"].run(learner)
        return write_predictions(result.ensemble, self._test, output_dir)

    def _fold_errors(self, experiment: Experiment) -> DataFrame:
        result = experiment.run(
            resolve_learner(self._settings.scoring_model, self._settings.seed)
        )
        return result.fold_errors().withColumns(
            {
                "n_priced": F.lit(result.n_rows).cast("bigint"),
                "n_features": F.lit(result.features.width),
            }
        )


def write_predictions(
    ensemble: FoldEnsemble,
    test: DataFrame,
    output_dir: str,
    header: Sequence[str] = ("ID", LABEL),
) -> DataFrame:
    """Write each listing's id and mean predicted price as `predictions.csv`, and read it back."""
    predictions = ensemble.transform(test).select(KEY, PREDICTION).toDF(*header)
    path = write_csv(predictions, output_dir, "predictions")
    return read_csv(test.sparkSession, path, predictions.schema).toDF(KEY, LABEL)


def predict_from_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    settings: PricingSettings = PricingSettings(),
    file_names: Sequence[str] = tuple(LAYOUTS),
) -> DataFrame:
    """Run the pricing job on a directory containing training, test and template CSV files.

    Overwrites `predictions.csv`. Each run also creates a `run-<time>` directory for its scores
    and the `delivery` table, which holds the parsed rows and rejected lines.
    """
    report_dir = new_unique_dir(spark, "run", output_dir)
    layouts = dict(zip(file_names, LAYOUTS.values(), strict=True))
    parsed_lines = csv_input.parse_files(spark, csv_dir, layouts)
    accepted_df = csv_input.filter_accepted_rows(
        csv_input.write_parsed_lines(parsed_lines, report_dir, "delivery")
    )
    train, test = split_by_tag(accepted_df, "file_name", file_names[:2])
    # Files may contain duplicate ids or lines, so assign folds by row number.
    sort_keys = [KEY, *VALUE_COLS, F.monotonically_increasing_id()]
    train = number_rows(train, sort_keys, "row_no").frame
    return PricingJob(train, test, settings, order_col="row_no").run(
        output_dir, report_dir
    )


def end_to_end_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the input CSV files and return fold-averaged predictions."""
    csv_dir = write_delivery_files(spark, data_dir)
    job_dir = output_dir or get_job_dir(spark, "end_to_end_predictions", data_dir)
    return predict_from_csv(spark, csv_dir, job_dir)


def end_to_end_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare RMSE and feature count for baseline and engineered features on the same folds."""
    train, test = read_train_test(spark, data_dir)
    run_dir = output_dir or new_run_dir(spark, "end_to_end_scores", data_dir)
    return PricingJob(train, test).score(run_dir)


def holdout_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pricing job with a holdout split and return the single model's predictions."""
    train, test = read_train_test(spark, data_dir)
    job_dir = output_dir or get_job_dir(spark, "holdout_submission", data_dir)
    job = PricingJob(train, test, PricingSettings(split_method="holdout"))
    return job.run(job_dir, new_unique_dir(spark, "run", job_dir))


def baseline_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write predictions from the baseline features, averaged over five fold models."""
    return _build_submission(spark, data_dir, "baseline", output_dir)


def unpruned_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write predictions from all engineered features, averaged over five fold models."""
    return _build_submission(spark, data_dir, "unpruned", output_dir)


def forest_cv_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate a random forest and write test predictions averaged over five fold models.

    The result also includes the out-of-fold prediction for each labelled listing.
    `fold_errors` and `importances` are written to a `run-<time>` directory.
    """
    result = Experiment(*prepare(spark, data_dir, "baseline", FIVE_FOLD_CV)).run(
        "forest"
    )
    job_dir = output_dir or get_job_dir(spark, "forest_cv_submission", data_dir)
    reports = {"fold_errors": result.fold_errors(), "importances": result.importances()}
    write_tables(spark, new_unique_dir(spark, "run", job_dir), reports)
    oof_predictions = result.held_out_predictions().select(KEY, FOLD, LABEL, PREDICTION)
    test_predictions = write_predictions(
        result.ensemble, read_test(spark, data_dir), job_dir
    )
    return union_with_tags(
        {TRAIN: oof_predictions, TEST: test_predictions.toDF(KEY, PREDICTION)}, DATASET
    )


def scaled_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scalers: Sequence[str] = tuple(SCALERS),
) -> DataFrame:
    """Return test predictions made with per-fold scaling, along with each model's scaled inputs.

    Each scaler's fold-averaged predictions are written to `<scaler>/predictions.csv`.
    """
    for scaler in scalers:
        validate_scaler(scaler)
    fold_data, features = prepare(spark, data_dir, "baseline", FIVE_FOLD_CV)
    test = read_test(spark, data_dir).select(KEY, *INPUT_COLS)
    job_dir = output_dir or get_job_dir(spark, "scaled_submission", data_dir)
    scaled_names = [f"{name}_scaled" for name in features.names]

    def run_with_scaler(scaler: str) -> DataFrame:
        ensemble = Experiment(fold_data, features, scaler).run("fast_boost").ensemble
        write_predictions(ensemble, test, f"{job_dir}/{scaler}")
        fold_predictions = features.prepare(ensemble.predict_each(test, mean_col=LABEL))
        exprs_by_fold = [
            [
                F.when(F.col(FOLD) == fold, F.expr(sql))
                for _, sql in model.features.features
            ]
            for fold, model in zip(ensemble.folds, ensemble.members, strict=True)
        ]
        scaled_cols = [
            F.coalesce(*exprs).alias(name)
            for name, *exprs in zip(scaled_names, *exprs_by_fold)
        ]
        return fold_predictions.select(FOLD, KEY, *scaled_cols, PREDICTION, LABEL)

    results = run_concurrently(
        spark, [partial(run_with_scaler, scaler) for scaler in scalers]
    )
    return union_with_tags(dict(zip(scalers, results)), "scaler")


def saved_recipe_pricing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the feature set and fold models, then reload them to predict on the feed."""
    result = Experiment(*prepare(spark, data_dir, "pruned", FIVE_FOLD_CV)).run(
        "patient_leaf_boost"
    )
    job_dir = output_dir or get_job_dir(spark, "saved_recipe_pricing", data_dir)
    model_dir = f"{new_unique_dir(spark, 'run', job_dir)}/model"
    result.ensemble.save(model_dir)
    return price_feed(model_dir, read_table(spark, data_dir, FEED_TABLE), job_dir)


def price_feed(model_dir: str, feed: DataFrame, output_dir: str) -> DataFrame:
    """Price each listing's latest event with a saved model, and write `predictions.csv`.

    Nothing is fitted, and no other table is read. The result also shows the `feature_values`.
    """
    ensemble = FoldEnsemble.load(model_dir)
    listings = materialize(
        get_latest_events(feed).select(KEY, EVENT_KEY, *INPUT_COLS)
    ).frame
    predictions = ensemble.transform(listings)
    write_csv(
        predictions.select(KEY, PREDICTION).toDF("ID", LABEL), output_dir, "predictions"
    )
    features_df = ensemble.members[0].features.transform(predictions)
    return features_df.select(
        KEY, EVENT_KEY, F.col(FEATURES).alias("feature_values"), PREDICTION
    )


def _build_submission(
    spark: SparkSession, data_dir: str, feature_set: str, output_dir: str | None
) -> DataFrame:
    result = Experiment(*prepare(spark, data_dir, feature_set, FIVE_FOLD_CV)).run(
        "slow_boost"
    )
    job_dir = output_dir or get_job_dir(spark, f"{feature_set}_submission", data_dir)
    return write_predictions(result.ensemble, read_test(spark, data_dir), job_dir)
