"""Errors after every boosting iteration, added up as arrays in one pass."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.aggregates import HUBER_THRESHOLDS

# Squared error follows from a cell's mean and scatter. The other metrics need the rows.
SQUARED_METRICS = ("rmse", "mse")
METRICS = (*SQUARED_METRICS, "mae", "mape", *HUBER_THRESHOLDS)


def evaluate_stages(
    points: DataFrame, metrics: Sequence[str], n_stages: int
) -> np.ndarray:
    """Give a row per stage with the value of each metric, or NaN where it is undefined.

    A point stands for `n_rows` rows, with their labels' `mean` and `scatter` (the sum of squared
    deviations), and has `stages`: an array of predictions.
    """

    def totals(batch: pa.RecordBatch) -> np.ndarray:
        n_rows, actual, scatter = (
            batch[name].to_numpy() for name in ("n_rows", "mean", "scatter")
        )
        predicted = batch["stages"].flatten().to_numpy().reshape(-1, n_stages)
        return total_losses(metrics, predicted, n_rows, actual, scatter.sum())

    needed = points.select("n_rows", "mean", "scatter", "stages")
    return mean_losses(
        metrics, sum_over_batches(needed, totals, (2, n_stages, len(metrics)))
    )


def total_losses(
    metrics: Sequence[str],
    predicted: np.ndarray,
    n_rows: np.ndarray,
    actual: np.ndarray,
    scatter: float,
) -> np.ndarray:
    """Give the losses and their weights by stage and metric, for a column per stage."""
    misses = np.abs(predicted - actual[:, None])
    sums = np.zeros((2, predicted.shape[1], len(metrics)))
    for slot, metric in enumerate(metrics):
        weights = n_rows * (actual != 0) if metric == "mape" else n_rows
        within = scatter if metric in SQUARED_METRICS else 0
        sums[0, :, slot] = weights @ _losses(metric, misses, actual[:, None]) + within
        sums[1, :, slot] = weights.sum()
    return sums


class CellLosses:
    """The `total_losses` of cells whose predictions stay from `low` to `high`, at a cost per cell.

    Each cell has `n_parts` consecutive points. Squared errors follow from its mean and scatter.
    Any other loss of a label well outside the cell's range is linear in the prediction, so those
    labels add up to one slope per cell, and only the labels near the range are visited again.
    """

    def __init__(
        self,
        metrics: Sequence[str],
        low: np.ndarray,
        high: np.ndarray,
        n_parts: np.ndarray,
        n_rows: np.ndarray,
        actual: np.ndarray,
        scatter: float,
    ) -> None:
        self._metrics = metrics
        self._low = low
        self._lines = {}
        starts = n_parts.cumsum() - n_parts
        n_rows = n_rows.astype(float)
        self._sizes = np.add.reduceat(n_rows, starts)
        first = actual[starts]
        excess = np.add.reduceat(n_rows * (actual - first.repeat(n_parts)), starts)
        self._means = first + excess / self._sizes
        self._scatter = scatter + _dot(
            n_rows, (actual - self._means.repeat(n_parts)) ** 2
        )

        margin = max(HUBER_THRESHOLDS.values())
        offsets = actual - low.repeat(n_parts)
        sides = 1.0 * (offsets < -margin) - (actual - high.repeat(n_parts) > margin)
        near = np.flatnonzero(sides == 0)
        self._near_cells = starts.searchsorted(near, "right") - 1
        self._near_actual = actual[near]
        for metric in set(metrics).difference(SQUARED_METRICS):
            weights = n_rows * (actual != 0) if metric == "mape" else n_rows
            at_low = _dot(
                weights * np.abs(sides), _losses(metric, np.abs(offsets), actual)
            )
            limit = HUBER_THRESHOLDS.get(metric)
            per_unit = limit * sides if limit else _losses(metric, sides, actual)
            slopes = np.add.reduceat(weights * per_unit, starts)
            self._lines[metric] = at_low, slopes, weights[near], weights.sum()

    def at(self, predicted: np.ndarray) -> np.ndarray:
        """Give the totals of one stage, which has a prediction for each cell."""
        sums = np.zeros((2, 1, len(self._metrics)))
        misses = np.abs(predicted.take(self._near_cells) - self._near_actual)
        for slot, metric in enumerate(self._metrics):
            if metric in SQUARED_METRICS:
                loss = _dot(self._sizes, (predicted - self._means) ** 2) + self._scatter
                sums[:, 0, slot] = loss, self._sizes.sum()
            else:
                at_low, slopes, near_weights, weight = self._lines[metric]
                near = _dot(near_weights, _losses(metric, misses, self._near_actual))
                sums[:, 0, slot] = (
                    at_low + _dot(slopes, predicted - self._low) + near,
                    weight,
                )
        return sums


def _dot(first: np.ndarray, second: np.ndarray) -> float:
    """Multiply and add without BLAS, whose threads would compete with the other tasks."""
    return (first * second).sum()


def mean_losses(metrics: Sequence[str], totals: np.ndarray) -> np.ndarray:
    """Turn the sum of all `total_losses` into each stage's metrics."""
    losses, weights = totals
    means = losses / np.where(weights > 0, weights, np.nan)
    return np.where(np.array(metrics) == "rmse", np.sqrt(means), means)


def _losses(metric: str, misses: np.ndarray, actual: np.ndarray) -> np.ndarray:
    if metric in SQUARED_METRICS:
        return misses**2
    if metric == "mape":
        return misses / np.where(actual != 0, np.abs(actual), 1)
    if limit := HUBER_THRESHOLDS.get(metric):
        return np.where(misses <= limit, misses**2 / 2, (misses - limit / 2) * limit)
    return misses


def sum_over_batches(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum an array of a fixed shape over all batches: first in each task, then by a shuffle."""

    def per_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(summarise, batches), np.zeros(shape)).ravel()
        yield pa.record_batch({"slot": np.arange(total.size), "total": total})

    sums = (
        df.mapInArrow(per_task, "slot bigint, total double")
        .groupBy("slot")
        .agg(F.sum("total"))
    )
    result = np.zeros(shape)
    slots, totals = (values.to_numpy() for values in sums.toArrow().columns)
    result.flat[slots] = totals
    return result


def find_early_stop(curve: np.ndarray, patience: int) -> tuple[int, int | None]:
    """Give the best iteration and the one at which to stop, or None to go on. Both count from 1.

    `curve` has a column per watched metric. The first one to go `patience` iterations without a
    strictly lower value stops the fit and names the best iteration. Until then, column 0 names it.
    """
    best = np.zeros(curve.shape[1], int)
    for iteration, scores in enumerate(curve):
        best[scores < curve[best, range(len(best))]] = iteration
        if iteration - best.min() >= patience:
            return int(best.min()) + 1, iteration + 1
    return int(best[0]) + 1, None
