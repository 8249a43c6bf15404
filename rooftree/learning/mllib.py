"""Adapter that exposes any `pyspark.ml` regressor as a `Learner`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.learning.cells import WEIGHT, exclude_folds
from rooftree.learning.features import FEATURES, to_sparse_vector
from rooftree.learning.training import TrainingData
from rooftree.operators.splits import FOLD
from rooftree.workspace import run_concurrently, ensure_min_partitions

_VECTOR, _PREDICTION = "_vector", "_prediction"


@dataclass(frozen=True)
class MLlibRegressor:
    """Fit a copy of `estimator` for each fold.

    With `on_cells`, train on weighted cells instead of individual rows. This is equivalent under
    squared-error loss, but unsuitable for estimators that resample, as they must sample rows.
    """

    estimator: Estimator
    on_cells: bool = False

    def fit_folds(self, data: TrainingData) -> MLlibModels:
        """Fit one model per fold, holding out that fold's rows."""
        fill_values = _missing_value_sentinels(data)
        tasks = [
            partial(self._fit_fold, data, fold, fill_values) for fold in data.folds
        ]
        models = run_concurrently(data.cells.sparkSession, tasks)
        return MLlibModels(data.folds, data.n_features, fill_values, models)

    def _fit_fold(
        self, data: TrainingData, fold: int, fill_values: Sequence[float]
    ) -> Model:
        col_params = {
            "featuresCol": _VECTOR,
            "labelCol": "_label",
            "predictionCol": _PREDICTION,
        }
        if self.on_cells:
            train_df = exclude_folds(data.cells, [fold], "_label")
            col_params["weightCol"] = WEIGHT
        else:
            rows_df = data.folded.rows.filter(F.col(FOLD) != fold)
            train_df = data.features.sparse(ensure_min_partitions(rows_df))
            train_df = train_df.withColumnRenamed(data.folded.label, "_label")
        params = {
            self.estimator.getParam(name): value for name, value in col_params.items()
        }
        return self.estimator.fit(
            _with_vector(train_df, data.n_features, fill_values), params
        )


@dataclass(frozen=True)
class MLlibModels:
    """Fitted MLlib models, one per fold, and the fill values for missing features."""

    folds: Sequence[int]
    n_features: int
    fills: Sequence[float]
    models: Sequence[Model]

    def predict(
        self, df: DataFrame, output_col: str, wanted: Column | None = None
    ) -> DataFrame:
        """Add an array column with one prediction per fold. `wanted` is ignored."""
        scored_df = _with_vector(df, self.n_features, self.fills)
        fold_cols = [f"{_PREDICTION}_{fold}" for fold in self.folds]
        for model, fold_col in zip(self.models, fold_cols):
            scored_df = model.transform(scored_df).withColumnRenamed(
                _PREDICTION, fold_col
            )
        return scored_df.withColumn(output_col, F.array(*fold_cols)).drop(
            _VECTOR, *fold_cols
        )

    def importances(self, data: TrainingData) -> list[dict[int, float]]:
        """Return each tree model's feature importances."""
        if not hasattr(type(self.models[0]), "featureImportances"):
            raise TypeError(
                f"{type(self.models[0]).__name__} has no feature importances"
            )
        vectors = [model.featureImportances for model in self.models]
        return [
            dict(zip(vector.indices.tolist(), vector.values.tolist()))
            for vector in vectors
        ]


def _missing_value_sentinels(data: TrainingData) -> list[float]:
    """Return a sentinel for each named feature, since MLlib does not accept missing values.

    Each sentinel is below the feature's minimum, so that a split can isolate it. Per-level features
    are never negative and use -1.
    """
    n_named = len(data.features.features)
    values_df = data.cells.select(
        F.inline(F.arrays_zip(f"{FEATURES}.indices", f"{FEATURES}.values"))
    )
    minima = dict(
        values_df.filter(f"indices < {n_named}")
        .groupBy("indices")
        .min("values")
        .collect()
    )
    return [(minima.get(feature) or 0.0) - 1 for feature in range(n_named)]


def _with_vector(
    df: DataFrame, n_features: int, fill_values: Sequence[float]
) -> DataFrame:
    def fill_missing(index: Column, value: Column) -> Column:
        return F.coalesce(value, F.get(F.lit(list(fill_values)), index), F.lit(-1.0))

    indices = F.col(FEATURES)["indices"]
    values = F.zip_with(indices, F.col(FEATURES)["values"], fill_missing)
    dense = F.when(F.size(indices) == n_features, array_to_vector(values))
    return df.withColumn(
        _VECTOR, dense.otherwise(to_sparse_vector(n_features, indices, values))
    )
