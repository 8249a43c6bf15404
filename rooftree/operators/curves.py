"""Learning curve analysis on tables of `iteration` and `score`, where a lower score is better."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.columns import ColumnOrName, column


def best_scores(points: DataFrame, curve_keys: Sequence[str]) -> DataFrame:
    """Return each curve's `n_points`, `best_score`, earliest `best_iteration` and `last_score`."""
    best_point = F.min(F.struct("score", "iteration"))
    return points.groupBy(*map(column, curve_keys)).agg(
        F.count("*").alias("n_points"),
        best_point["score"].alias("best_score"),
        best_point["iteration"].alias("best_iteration"),
        F.max_by("score", "iteration").alias("last_score"),
    )


def apply_early_stopping(
    points: DataFrame, curve_keys: Sequence[str], patience: ColumnOrName
) -> DataFrame:
    """Simulate early stopping on each curve to find its stopping point and best iteration.

    Training stops at the first point that does not improve the score and is at least `patience`
    iterations after the best point so far. A null patience disables early stopping. Curves may
    have gaps and duplicate points. Each curve has one point per tree, so it fits in one task after
    a single shuffle. Returns `best_iteration`, `best_score`, `stop_iteration` and `stopped_early`.
    """
    iterations_since_best = F.col("iteration").cast("bigint") - F.col("_best.iteration")
    state = F.struct("iteration", "_best")
    running_window = Window.partitionBy(*map(column, curve_keys)).orderBy("iteration")
    end_states = (
        points.withColumn(
            "_best", F.min(F.struct("score", "iteration")).over(running_window)
        )
        .groupBy(*map(column, curve_keys))
        .agg(
            F.min(
                F.when(
                    (iterations_since_best > 0)
                    & (iterations_since_best >= column(patience)),
                    state,
                )
            ).alias("_stop"),
            F.max(state).alias("_last"),
        )
    )
    final_state = F.coalesce("_stop", "_last")
    return end_states.select(
        *map(column, curve_keys),
        final_state["_best"]["iteration"].alias("best_iteration"),
        final_state["_best"]["score"].alias("best_score"),
        final_state["iteration"].alias("stop_iteration"),
        F.col("_stop").isNotNull().alias("stopped_early"),
    )
