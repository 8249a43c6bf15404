"""Ensemble prediction across cross-validation fold models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.columns import nullify_non_finite
from rooftree.learning.cells import repartition_cells
from rooftree.learning.features import FEATURES, FeatureSet
from rooftree.learning.training import FoldPredictors
from rooftree.operators.lookup import Lookup
from rooftree.operators.relational import align_columns
from rooftree.operators.splits import FOLD
from rooftree.stages import Fitted
from rooftree.workspace import materialize

PREDICTION = "prediction"
_FOLD_PREDICTIONS = "_predictions"


@dataclass(frozen=True)
class EnsembleMember:
    """Fold models and the feature set they were trained on."""

    features: FeatureSet
    models: FoldPredictors


@dataclass(eq=False)
class FoldEnsemble(Fitted):
    """An ensemble of fold models and their encoders that can be saved or applied to raw rows.

    `transform` adds `prediction`, the mean across folds. Streaming DataFrames are supported.
    """

    members: Sequence[EnsembleMember]

    @property
    def folds(self) -> list[int]:
        """The fold IDs, in model order."""
        return [fold for member in self.members for fold in member.models.folds]

    def predict_each(self, df: DataFrame, mean_col: str | None = None) -> DataFrame:
        """Explode each row into one row per model, with that model's `fold` and `prediction`.

        If `mean_col` is set, also add the mean prediction across models under that name.
        """
        scored_df = self._with_predictions(df).withColumns(
            {mean_col: self._mean()} if mean_col else {}
        )
        exploded_df = scored_df.select(
            "*", F.posexplode(_FOLD_PREDICTIONS).alias(FOLD, PREDICTION)
        )
        return exploded_df.withColumn(FOLD, F.lit(self.folds)[F.col(FOLD)]).drop(
            _FOLD_PREDICTIONS
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            self._with_predictions(dataset)
            .withColumn(PREDICTION, self._mean())
            .drop(_FOLD_PREDICTIONS)
        )

    def _mean(self) -> Column:
        sum_sql = " + ".join(
            f"{_FOLD_PREDICTIONS}[{i}]" for i in range(len(self.folds))
        )
        return F.expr(f"({sum_sql}) / {len(self.folds)}")

    def _with_predictions(self, df: DataFrame) -> DataFrame:
        """Score distinct inputs and join the predictions back. Streams are scored directly."""
        features = self.members[0].features
        cleaned_df = nullify_non_finite(df)
        if cleaned_df.isStreaming:
            return self._score(cleaned_df)
        distinct_df = materialize(
            align_columns(cleaned_df, features.input_cols).distinct()
        )
        scored_df = self._score(
            repartition_cells(distinct_df, features.input_cols, features.width)
        )
        return Lookup.of(scored_df, features.input_cols, match_nulls=True).attach(
            cleaned_df
        )

    def _score(self, df: DataFrame) -> DataFrame:
        output_cols = [f"{_FOLD_PREDICTIONS}_{i}" for i in range(len(self.members))]
        for member, output_col in zip(self.members, output_cols):
            df = member.models.predict(member.features.sparse(df), output_col).drop(
                FEATURES
            )
        return df.withColumn(_FOLD_PREDICTIONS, F.concat(*output_cols)).drop(
            *output_cols
        )


def average_predictions(
    predictions_df: DataFrame, key_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Average stored per-fold predictions by key. `n_models` counts the non-null predictions."""
    return predictions_df.groupBy(*key_cols).agg(
        F.count(value_col).alias("n_models"), F.avg(value_col).alias(output_col)
    )
