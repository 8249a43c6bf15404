"""Named model presets."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.regression import LinearRegression, RandomForestRegressor, Regressor

from rooftree.learning.boosting import BoostedTrees
from rooftree.learning.forest import MAX_FOREST_DEPTH, RandomForest
from rooftree.learning.mllib import MLlibRegressor
from rooftree.learning.training import Learner

# Three boosting presets: low learning rate, shallower trees, and high learning rate.
BOOSTERS = {
    "slow_boost": BoostedTrees(depth=6, learning_rate=0.043, max_trees=1000),
    "leaf_boost": BoostedTrees(depth=5, learning_rate=0.1, max_trees=100),
    "fast_boost": BoostedTrees(depth=6, learning_rate=0.3, max_trees=100),
}
# For final predictions, train the shallow preset without early stopping, then pick the best iteration.
_NAMED_BOOSTERS = {
    **BOOSTERS,
    "patient_leaf_boost": replace(BOOSTERS["leaf_boost"], patience=100),
}
MODEL_NAMES = (*_NAMED_BOOSTERS, "forest", "linear")

ModelChoice = str | Learner | Regressor


def random_forest(
    n_trees: int = 100, depth: int = 8, max_bins: int = 64, seed: int = 42
) -> Learner:
    """Create a random forest that trains each tree on a bootstrap sample of rows and all features.

    Each feature has at most `max_bins` - 1 thresholds. Increase it to distinguish more codes.
    Depths that `RandomForest` does not support fall back to MLlib, which is far slower on many rows.
    """
    if 1 <= depth <= MAX_FOREST_DEPTH:
        return RandomForest(n_trees, depth, max_bins, seed)
    forest = RandomForestRegressor(
        numTrees=n_trees,
        featureSubsetStrategy="all",
        maxDepth=depth,
        maxBins=max_bins,
        seed=seed,
    )
    return MLlibRegressor(forest)


def validate_model(model: ModelChoice) -> None:
    """Raise unless `model` is a preset name, a `Learner` or a `pyspark.ml` regressor."""
    if not isinstance(model, ModelChoice):
        raise TypeError(f"{type(model).__name__} is not a regression model")
    if isinstance(model, str) and model not in MODEL_NAMES:
        raise ValueError(
            f"unknown model {model!r}; choose one of {', '.join(MODEL_NAMES)}"
        )


def resolve_learner(model: ModelChoice, seed: int = 42) -> Learner:
    """Resolve `model` to a `Learner`. `seed` applies only to the forest preset."""
    validate_model(model)
    if isinstance(model, Regressor):
        return MLlibRegressor(model)
    if model == "forest":
        return random_forest(seed=seed)
    if model == "linear":
        return MLlibRegressor(
            LinearRegression(solver="normal", tol=1e-12), on_cells=True
        )
    return _NAMED_BOOSTERS[model] if isinstance(model, str) else model
