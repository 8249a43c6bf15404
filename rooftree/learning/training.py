"""Training data containers and the protocols for learners and fitted models."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable, Mapping, Sequence
from typing import Any, Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.learning.cells import FoldedRows, FoldTotals, repartition_cells
from rooftree.learning.features import FEATURES, FeatureSet
from rooftree.workspace import materialize


class TrainingData:
    """Cells with sparse feature vectors, materialized once and shared across folds and models."""

    def __init__(
        self, folded: FoldedRows, features: FeatureSet, totals: Mapping[int, FoldTotals]
    ) -> None:
        self.folded = folded
        self.features = features
        self.totals = totals
        self.folds = list(totals)
        self.n_features = features.width
        repartitioned_df = repartition_cells(
            folded.cells, folded.input_cols, self.n_features
        )
        self.cells = materialize(features.sparse(repartitioned_df)).frame
        self.n_partitions = self.cells.rdd.getNumPartitions()
        self._derived, self._lock = {}, threading.RLock()

    def once(self, func: Callable[..., Any], *args: Hashable) -> Any:
        """Return `func(self, *args)`, memoized across all models that share this data."""
        with self._lock:
            if (func, args) not in self._derived:
                self._derived[func, args] = func(self, *args)
            return self._derived[func, args]

    def of(self, fold: int) -> TrainingData:
        """Return the training data for `fold`. All folds share this instance."""
        return self


class DataByFold:
    """Training data for folds that split the same rows but each have their own features."""

    def __init__(self, datasets: Sequence[TrainingData]) -> None:
        self._parts = {fold: dataset for dataset in datasets for fold in dataset.folds}
        self.folded = datasets[0].folded
        self.totals = {
            fold: dataset.totals[fold] for fold, dataset in self._parts.items()
        }
        self.folds = list(self.totals)

    def of(self, fold: int) -> TrainingData:
        """Return the training data for `fold`."""
        return self._parts[fold]


class FoldPredictors(Protocol):
    """One fitted model for each of `folds`, all using the same features."""

    folds: Sequence[int]

    def predict(
        self, df: DataFrame, output_col: str, wanted: Column | None = None
    ) -> DataFrame:
        """Add an array column with one prediction per fold. `df` must contain feature vectors.

        `wanted` is an optional array of folds per row. Predictions for other folds may be skipped.
        """

    def importances(self, data: TrainingData) -> list[dict[int, float]]:
        """Return each model's feature importances, keyed by feature index and summing to 1."""


@runtime_checkable
class Learner(Protocol):
    """A regression algorithm and its hyperparameters."""

    def fit_folds(self, data: TrainingData) -> FoldPredictors:
        """Fit one model per fold, holding out that fold's rows."""


def predict_by_fold(
    predictors: Mapping[int, Callable[[pa.StructArray], np.ndarray]],
    wanted: Column | None,
) -> Column:
    """Return an array column of per-fold predictions, with NaN for folds not in `wanted`."""

    @F.arrow_udf("array<double>")
    def predict_batch(vectors: pa.Array, requested: pa.Array) -> pa.Array:
        row_indices = requested.value_parent_indices().to_numpy()
        folds = requested.flatten().to_numpy()
        predictions = np.full((len(vectors), len(predictors)), np.nan)
        for fold_index, (fold, predict) in enumerate(predictors.items()):
            fold_rows = row_indices[folds == fold]
            predictions[fold_rows, fold_index] = predict(vectors.take(fold_rows))
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(predictors)
        return pa.ListArray.from_arrays(offsets, predictions.ravel())

    return predict_batch(
        FEATURES, F.lit(list(predictors)) if wanted is None else wanted
    )
