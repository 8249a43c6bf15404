"""Cross-validation and holdout validation, with metrics, predictions and feature importances."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions import aggregates
from rooftree.functions.columns import column, nullify_non_finite
from rooftree.learning.boosting import BoostedModels, BoostedTrees, to_eval_points
from rooftree.learning.cells import PARTS, WEIGHT, FoldedRows, exclude_folds
from rooftree.learning.curves import evaluate_stages
from rooftree.learning.ensemble import PREDICTION, FoldEnsemble, EnsembleMember
from rooftree.learning.features import ColumnFeatures, FeatureSet, ScaledFeatures
from rooftree.learning.presets import ModelChoice, resolve_learner
from rooftree.learning.training import DataByFold, FoldPredictors, TrainingData
from rooftree.operators.lookup import Lookup
from rooftree.operators.ordering import number_rows
from rooftree.operators.scalers import SCALERS
from rooftree.operators.splits import FOLD, KFold, Split
from rooftree.workspace import run_concurrently, create_local_df

# Fits features on one fold's training data: the input columns, a mean label and a weight column.
FeatureFitter = Callable[[DataFrame, str], FeatureSet]


def validate_scaler(scaler: str | None) -> None:
    """Refuse an unknown scaler."""
    if scaler is not None and scaler not in SCALERS:
        raise ValueError(
            f"unknown scaler {scaler!r}; choose one of {', '.join(SCALERS)}"
        )


def cross_validate(
    train: DataFrame,
    label_col: str,
    key_col: str,
    model: ModelChoice,
    split: Split = KFold(),
    scaler: str | None = None,
    features: FeatureSet | None = None,
) -> ValidationResult:
    """Cross-validate one model. `features` defaults to all columns except the key and label."""
    if not isinstance(train, DataFrame):
        raise TypeError(f"train must be a Spark DataFrame, not {type(train).__name__}")
    learner = resolve_learner(model)
    validate_scaler(scaler)
    features = features or ColumnFeatures(
        [c for c in train.columns if c not in (key_col, label_col)]
    )
    folded = FoldedRows.of(train, features.input_cols, label_col, key_col, split)
    return Experiment(folded, features, scaler).run(learner)


class Experiment:
    """Folds and features that are prepared once and shared by any number of models.

    `features` is either one fitted feature set for all folds, or a function that fits one per
    fold. A scaler is always fitted per fold, excluding that fold's held-out rows.
    """

    def __init__(
        self,
        folded: FoldedRows,
        features: FeatureSet | FeatureFitter,
        scaler: str | None = None,
    ) -> None:
        validate_scaler(scaler)
        self._spark = folded.rows.sparkSession
        totals = folded.fold_totals()

        def prepare_fold(fold: int) -> TrainingData:
            train_df = exclude_folds(folded.cells.frame, [fold], folded.label)
            fold_features = (
                features
                if isinstance(features, FeatureSet)
                else features(train_df, WEIGHT)
            )
            if scaler:
                fold_features = ScaledFeatures.learn(
                    fold_features, scaler, train_df, WEIGHT
                )
            return TrainingData(folded, fold_features, {fold: totals[fold]})

        if isinstance(features, FeatureSet) and not scaler:
            self._data = [TrainingData(folded, features, totals)]
        else:
            self._data = run_concurrently(
                self._spark, [partial(prepare_fold, fold) for fold in totals]
            )

    def run(self, model: ModelChoice) -> ValidationResult:
        """Fit one model per fold. Boosted folds share Spark jobs even if their features differ."""
        learner = resolve_learner(model)
        if isinstance(learner, BoostedTrees):
            models = learner.fit_folds(DataByFold(self._data))
            return ValidationResult(
                self._data, [models.only(data.folds) for data in self._data]
            )
        tasks = [partial(learner.fit_folds, data) for data in self._data]
        return ValidationResult(self._data, run_concurrently(self._spark, tasks))

    def run_all(self, models: Mapping[str, ModelChoice]) -> dict[str, ValidationResult]:
        """Fit several models concurrently on the same folds."""
        tasks = [partial(self.run, resolve_learner(model)) for model in models.values()]
        return dict(zip(models, run_concurrently(self._spark, tasks)))


@dataclass(frozen=True)
class Score:
    """Unweighted means of the per-fold RMSEs. The naive baseline predicts the mean label."""

    n_rows: int
    cv_rmse: float
    naive_rmse: float


class ValidationResult:
    """The fitted models of an experiment."""

    def __init__(
        self, data: Sequence[TrainingData], models: Sequence[FoldPredictors]
    ) -> None:
        self._fits = list(zip(data, models))
        self._spark = data[0].cells.sparkSession
        self.folded = data[0].folded
        self.features = data[0].features
        self.totals = {
            fold: totals for dataset in data for fold, totals in dataset.totals.items()
        }
        self.n_rows = max(
            totals.n_fit + totals.n_held_out for totals in self.totals.values()
        )
        self.ensemble = FoldEnsemble(
            [
                EnsembleMember(dataset.features, predictors)
                for dataset, predictors in self._fits
            ]
        )

    def score(self) -> Score:
        """Compute the RMSE from cell aggregates, without rescanning the rows."""

        def rmse(prediction: Column) -> Column:
            stats = F.col("_part")
            squared_error = stats["scatter"] + stats["n_rows"] * F.pow(
                stats["mean"] - prediction, 2
            )
            return F.sqrt(F.sum(squared_error) / F.sum(stats["n_rows"]))

        by_fold = self._held_out_parts().groupBy(FOLD)
        _, rmses, naive_rmses = zip(
            *by_fold.agg(rmse(F.col(PREDICTION)), rmse(self._naive())).collect()
        )
        return Score(self.n_rows, fmean(rmses), fmean(naive_rmses))

    def fold_errors(self) -> DataFrame:
        """Return each fold's `n_rows`, `rmse`, `mae` and `naive_rmse`, plus the mean `cv_rmse`."""
        label_col = self.folded.label
        errors_df = (
            self.held_out_predictions()
            .groupBy(FOLD)
            .agg(
                F.count("*").alias("n_rows"),
                aggregates.rmse(label_col, PREDICTION).alias("rmse"),
                aggregates.mae(label_col, PREDICTION).alias("mae"),
                aggregates.rmse(label_col, self._naive()).alias("naive_rmse"),
            )
        )
        summary_df = errors_df.selectExpr(
            "collect_list(struct(*)) AS folds", "avg(rmse) AS cv_rmse"
        )
        return summary_df.selectExpr("inline(sort_array(folds))", "cv_rmse")

    def held_out_predictions(self) -> DataFrame:
        """Return the held-out rows with their out-of-fold `prediction`."""
        join_keys = self.folded.input_cols
        folds = list(self.totals)
        # Keep one row per cell: repeating its inputs for every fold would inflate the broadcast.
        predictions = F.array(
            *(F.max(F.when(F.col(FOLD) == fold, F.col(PREDICTION))) for fold in folds)
        )
        cells_df = (
            self._held_out_parts()
            .groupBy(*map(column, join_keys))
            .agg(predictions.alias("_each"))
        )
        held_out_df = self.folded.rows.filter(F.col(FOLD).isin(folds))
        joined_df = Lookup.of(cells_df, join_keys, match_nulls=True).attach(
            held_out_df, "inner"
        )
        fold_index = _lookup_by_fold({fold: index for index, fold in enumerate(folds)})
        return joined_df.withColumn(PREDICTION, F.col("_each")[fold_index]).drop(
            "_each"
        )

    def fold_predictions(self) -> DataFrame:
        """Return every model's `prediction` for every row, flagged `is_validation` if held out."""
        scored_df = self.ensemble.predict_each(
            self.folded.rows.withColumnRenamed(FOLD, "_own_fold")
        )
        return scored_df.withColumn(
            "is_validation", F.col(FOLD) == F.col("_own_fold")
        ).drop("_own_fold")

    def importances(self) -> DataFrame:
        """Rank features by mean `importance` across the models, breaking ties by name."""
        return self.rank_features(self.features.layout(self._spark)).drop("position")

    def rank_features(self, layout_df: DataFrame) -> DataFrame:
        """Add `importance` and `rank_no` to a DataFrame of `position` and `feature` name."""
        totals = Counter()
        for data, models in self._fits:
            for importances in models.importances(data):
                totals.update(importances)
        means = [
            (position, total / len(self.totals)) for position, total in totals.items()
        ]
        importance_df = create_local_df(
            self._spark, means, "position int, importance double"
        )
        joined_df = layout_df.join(importance_df, "position", "left").fillna(
            0.0, "importance"
        )
        ranked_df = number_rows(
            joined_df, [F.desc("importance"), "feature", "position"], "rank_no"
        ).frame
        return ranked_df.withColumn("rank_no", F.col("rank_no").cast("int"))

    def curves(self) -> DataFrame:
        """Return the boosted models' validation metrics for each fold and `iteration`.

        `is_best` marks the iteration that a fold's model uses for prediction.
        """
        metrics = self._recorded_metrics()
        rows = [
            (fold, iteration, *scores, iteration == booster.best_iteration)
            for _, models in self._fits
            for fold, booster in zip(models.folds, models.boosters)
            for iteration, scores in enumerate(booster.curve.tolist(), start=1)
        ]
        metric_fields = "".join(f"{metric} double, " for metric in metrics)
        schema = f"{FOLD} int, iteration int, {metric_fields}is_best boolean"
        return nullify_non_finite(create_local_df(self._spark, rows, schema))

    def naive_scores(self) -> DataFrame:
        """Score the training-mean baseline on each fold's `n_rows`, for each recorded `metric`."""
        metrics = self._recorded_metrics()

        def evaluate_baseline(fold: int) -> list[tuple]:
            totals = self.totals[fold]
            baseline = F.array(F.lit(totals.fit_mean))
            points = to_eval_points(
                self.folded.rows_of(fold), self.folded.label, baseline
            )
            (scores,) = evaluate_stages(points, metrics, 1).tolist()
            return [
                (fold, name, totals.n_held_out, score)
                for name, score in zip(metrics, scores)
            ]

        fold_scores = run_concurrently(
            self._spark, [partial(evaluate_baseline, fold) for fold in self.totals]
        )
        schema = f"{FOLD} int, metric string, n_rows bigint, naive_score double"
        return nullify_non_finite(
            create_local_df(self._spark, sum(fold_scores, []), schema)
        )

    def _recorded_metrics(self) -> Sequence[str]:
        _, models = self._fits[0]
        if not isinstance(models, BoostedModels):
            raise TypeError("only boosted trees have learning curves")
        return models.metrics

    def _naive(self) -> Column:
        return _lookup_by_fold(
            {fold: totals.fit_mean for fold, totals in self.totals.items()}
        )

    def _held_out_parts(self) -> DataFrame:
        """Return one row per cell and `fold`, with its `_part` stats and out-of-fold prediction."""
        scored_dfs = []
        for data, models in self._fits:
            fold_index = _lookup_by_fold(
                {fold: index for index, fold in enumerate(models.folds)}
            )
            cells_df = data.cells.filter(
                F.arrays_overlap(f"{PARTS}.fold", F.lit(list(models.folds)))
            )
            scored_dfs.append(
                models.predict(cells_df, "_each", wanted=F.col(f"{PARTS}.fold"))
                .withColumn("_part", F.explode(PARTS))
                .withColumn(FOLD, F.col("_part.fold"))
                .filter(fold_index.isNotNull())
                .withColumn(PREDICTION, F.col("_each")[fold_index])
            )
        return reduce(DataFrame.union, scored_dfs)


def _lookup_by_fold(values: Mapping[int, float]) -> Column:
    """Map each row's fold to its entry in `values`, or to null if there is none."""
    return F.create_map(*(F.lit(item) for pair in values.items() for item in pair))[
        F.col(FOLD)
    ]
