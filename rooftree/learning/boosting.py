"""Gradient-boosted regression trees that stop early, grown on the weighted cells.

Each tree depends on the one before, so the time goes into starting jobs. The models of all folds
therefore advance together and share every job. Their residuals stay cached on the executors, and
so do the held-out labels, which are measured whenever a model could have run out of patience.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.columns import column
from rooftree.learning.blocks import CachedBlocks, map_batches, sum_by_key
from rooftree.learning.cells import CellParts
from rooftree.learning.curves import (
    METRICS,
    SQUARED_METRICS,
    CellLosses,
    find_early_stop,
    mean_losses,
)
from rooftree.learning.grid import Axes, SplitGrid, learn_grids, with_level_hashes
from rooftree.learning.growth import (
    Examples,
    TreeSequence,
    Tree,
    build_examples,
    grow_trees,
)
from rooftree.learning.training import DataByFold, TrainingData, predict_by_fold
from rooftree.learning.trees import leaves
from rooftree.workspace import run_concurrently

log = logging.getLogger(__name__)

MAX_DEPTH = 8
MAX_STAGE_TREES = 20
# A task with fewer cells than this, over all models, takes longer to start than to run.
_MIN_CELLS_PER_TASK = 50_000
_MAX_SLOTS_PER_TASK = 16_000_000


class _FitSpec(NamedTuple):
    """The folds that a model leaves out, its own first; the one it stops on; its most trees."""

    left_out: Sequence[int]
    watched: int | None
    max_trees: int


class _ModelInit(NamedTuple):
    """What tasks need to lay out a model's cells: its number, fit, axes and first guess."""

    no: int
    fit: _FitSpec
    axes: Axes
    base: float


@dataclass(frozen=True)
class BoostedTrees:
    """Squared-error boosting.

    Fitting ends after `max_trees`, or once a metric in `watch` has not fallen on the held-out
    fold for `patience` trees in a row. The model predicts with the trees up to that metric's best
    iteration. The metrics in `track` are recorded too. Each feature offers at most `max_bins` - 1
    thresholds, at its quantiles, and missing values sort lowest.

    Stopping on the fold that is then scored flatters the score. With `nested`, a trial fit stops
    on another fold, and the model is then grown to that number of trees.
    """

    depth: int = 6
    learning_rate: float = 0.1
    max_trees: int = 100
    patience: int = 20
    max_bins: int = 256
    watch: Sequence[str] = ("rmse",)
    track: Sequence[str] = ()
    nested: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.depth <= MAX_DEPTH:
            raise ValueError(
                f"depth must lie between 1 and {MAX_DEPTH}, not {self.depth}"
            )
        if not 0 < self.learning_rate <= 2:
            raise ValueError("the learning rate must lie in (0, 2]")
        if min(self.max_trees, self.patience, self.max_bins - 1) <= 0:
            raise ValueError(
                "max_trees and patience must be positive, and max_bins above 1"
            )
        if not self.watch or not set(self.metrics) <= set(METRICS):
            raise ValueError(
                f"watch at least one metric, and use only {', '.join(METRICS)}"
            )

    @property
    def metrics(self) -> list[str]:
        """All recorded metrics, the watched ones first."""
        return list(dict.fromkeys([*self.watch, *self.track]))

    def fit_folds(self, data: TrainingData | DataByFold) -> BoostedModels:
        """Fit one model per fold, all in step, each on the rows outside that fold."""
        folds = data.folded.folds
        if self.nested:
            if len(folds) < 3:
                raise ValueError("nested stopping needs at least three folds")
            pairs = [(fold, folds[folds.index(fold) - 1]) for fold in data.folds]
            trials = [_FitSpec(pair, pair[1], self.max_trees) for pair in pairs]
            fits = [_FitSpec([fold], None, self.max_trees) for fold in data.folds]
            trial_grids, grids = batched(self._grids(data, trials + fits), len(fits))
            sizes = [
                trial.best_iteration for trial in self._boost(data, trials, trial_grids)
            ]
            fits = [fit._replace(max_trees=size) for fit, size in zip(fits, sizes)]
        else:
            watched = [
                fold if data.totals[fold].n_held_out else None for fold in data.folds
            ]
            fits = [
                _FitSpec([fold], own, self.max_trees)
                for fold, own in zip(data.folds, watched)
            ]
            grids = self._grids(data, fits)
        boosters = self._boost(data, fits, grids)
        log.info(
            "%s kept %s trees", self, [booster.best_iteration for booster in boosters]
        )
        return BoostedModels(data.folds, self.metrics, boosters)

    def _boost(
        self,
        data: TrainingData | DataByFold,
        fits: Sequence[_FitSpec],
        grids: Sequence[SplitGrid],
    ) -> list[Booster]:
        bases = [data.folded.totals_outside(fit.left_out)[1] for fit in fits]
        sources = [
            (
                source,
                [
                    _ModelInit(no, fit, grids[no].axes, bases[no])
                    for no, fit in own.items()
                ],
            )
            for source, own in _group_fits_by_source(data, fits).items()
        ]
        examples = [
            _initial_residuals(*source, n_sources=len(sources)) for source in sources
        ]
        labels = [self._held_out(*source) for source in sources]
        trees = [[] for _ in fits]
        curves = [np.zeros((0, len(self.metrics))) for _ in fits]
        series = {
            no: TreeSequence(grid, self.learning_rate) for no, grid in enumerate(grids)
        }
        ends = [fit.max_trees for fit in fits]
        best = [1 if fit.watched else fit.max_trees for fit in fits]
        with (
            CachedBlocks(_zip_partitions(examples)) as residuals,
            CachedBlocks(reduce(RDD.union, labels)) as held_out,
        ):
            n_grown, stage = 0, []
            while growing := {
                no: own for no, own in series.items() if n_grown < ends[no]
            }:
                stage.append(grow_trees(residuals.rdd, growing, self.depth))
                residuals.update(
                    partial(_update_residuals, stage[-1], self.learning_rate)
                )
                for no, tree in stage[-1].items():
                    trees[no].append(tree)
                n_grown += 1
                # Before this, some model is sure to go on, and the others share its jobs.
                earliest_end = max(
                    min(ends[no], best[no] + self.patience) for no in growing
                )
                if n_grown < earliest_end and len(stage) < MAX_STAGE_TREES:
                    continue
                if any(fit.watched for fit in fits):
                    for no, scores in self._measure(held_out, stage).items():
                        curves[no] = np.vstack([curves[no], scores])
                        watched = curves[no][:, : len(set(self.watch))]
                        best[no], stop = find_early_stop(watched, self.patience)
                        ends[no] = stop or ends[no]
                stage = []
        return [
            Booster.of(
                bases[no], self.learning_rate, trees[no][:end], curves[no][:end], at
            )
            for no, (end, at) in enumerate(zip(ends, best))
        ]

    def _grids(
        self, data: TrainingData | DataByFold, fits: Sequence[_FitSpec]
    ) -> list[SplitGrid]:
        by_source = _group_fits_by_source(data, fits)

        def learn(source: TrainingData) -> list[SplitGrid]:
            left_out = tuple(tuple(fit.left_out) for fit in by_source[source].values())
            return source.once(learn_grids, left_out, self.max_bins)

        steps = [partial(learn, source) for source in by_source]
        found = run_concurrently(next(iter(by_source)).cells.sparkSession, steps)
        grids = dict(
            pair for own in zip(by_source.values(), found) for pair in zip(*own)
        )
        return [grids[no] for no in range(len(fits))]

    def _held_out(self, data: TrainingData, starts: Sequence[_ModelInit]) -> RDD:
        """Give the watched folds' cells, with the label of every row if a metric needs them."""
        cells = data.cells
        is_watched = any(start.fit.watched for start in starts)
        if is_watched and not set(self.metrics) <= set(SQUARED_METRICS):
            cells = data.features.sparse(
                data.folded.cells_with_labels(data.n_partitions)
            )

        def blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
            parts = CellParts.of(batch)
            for no, fit, axes, base in starts:
                if fit.watched:
                    own = parts.inside(fit.watched)
                    present, n_parts = np.unique(own.cell, return_counts=True)
                    slots = axes.slots(batch).take(present, axis=1)
                    figures = n_parts, own.n_rows, own.mean, own.scatter.sum()
                    yield no, (slots, figures, np.full(len(present), base), None)

        return map_batches(with_level_hashes(cells, data.folded.input_cols), blocks)

    def _measure(
        self, held_out: CachedBlocks, stage: Sequence[Mapping[int, Tree]]
    ) -> dict[int, np.ndarray]:
        """Apply the latest trees to the held-out cells, and give the metrics after each."""
        metrics, rate = self.metrics, self.learning_rate

        def advance(block: tuple) -> Iterator[tuple]:
            no, (slots, figures, predictions, earlier) = block
            steps = [rate * trees[no].predict(slots) for trees in stage if no in trees]
            if not steps:
                return
            course = list(accumulate(steps, initial=predictions))
            span = reduce(np.minimum, course[1:]), reduce(np.maximum, course[1:])
            by_cell = CellLosses(metrics, *span, *figures)
            losses = [None if earlier is None else earlier[:, -1:]]
            for before, after in pairwise(course):
                # Rounding must not let unchanged predictions pass for an improvement.
                is_known = losses[-1] is not None and np.array_equal(before, after)
                losses.append(losses[-1] if is_known else by_cell.at(after))
            yield no, (slots, figures, course[-1], np.hstack(losses[1:]))

        held_out.update(advance)
        losses = held_out.rdd.mapValues(itemgetter(-1))
        totals = sum_by_key(
            losses, n_bytes=16 * len(stage) * len(metrics) * len(stage[0])
        )
        return {no: mean_losses(metrics, own) for no, own in totals.items()}


def _group_fits_by_source(
    data: TrainingData | DataByFold, fits: Sequence[_FitSpec]
) -> dict[TrainingData, dict[int, _FitSpec]]:
    """Group the numbered fits by what they learn from."""
    by_source = {}
    for no, fit in enumerate(fits):
        by_source.setdefault(data.of(fit.left_out[0]), {})[no] = fit
    return by_source


def _zip_partitions(sources: Sequence[RDD]) -> RDD:
    """Put the n-th partitions of all sources into one, so that more sources take no more tasks."""
    if len(sources) == 1:
        return sources[0]

    def number(task: int, blocks: Iterator[tuple]) -> Iterator[tuple]:
        return ((task, block) for block in blocks)

    numbered = reduce(
        RDD.union, (source.mapPartitionsWithIndex(number) for source in sources)
    )
    return numbered.partitionBy(
        max(source.getNumPartitions() for source in sources), int
    ).values()


def _initial_residuals(
    data: TrainingData, starts: Sequence[_ModelInit], n_sources: int
) -> RDD:
    """Give each model's training cells, with what its first guess leaves of their labels."""

    def blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, Examples]]:
        parts = CellParts.of(batch)
        for no, fit, axes, base in starts:
            own = parts.outside(fit.left_out)
            totals = own._replace(mean=own.mean - base).per_cell(len(batch))
            yield no, build_examples(axes.slots(batch), *totals)

    def join(blocks: Iterator[tuple[int, Examples]]) -> Iterator[tuple[int, Examples]]:
        for no, own in groupby(sorted(blocks, key=itemgetter(0)), itemgetter(0)):
            yield no, tuple(map(np.hstack, zip(*map(itemgetter(1), own))))

    examples = map_batches(
        with_level_hashes(data.cells, data.folded.input_cols), blocks
    )
    n_cells = n_sources * data.folded.cells.n_rows
    cores = examples.context.defaultParallelism
    n_axes = sum(len(start.axes.starts) for start in starts)
    to_use_cores = min(cores, n_cells * len(starts) // _MIN_CELLS_PER_TASK)
    to_bound_tasks = math.ceil(n_cells * n_axes / _MAX_SLOTS_PER_TASK)
    n_tasks = _balanced_task_count(
        data.n_partitions, max(2, to_use_cores, to_bound_tasks)
    )
    return examples.coalesce(n_tasks).mapPartitions(join)


def _balanced_task_count(n_partitions: int, at_least: int) -> int:
    """Give a number of tasks at which none gets more partitions than its share of `at_least`."""
    return math.ceil(n_partitions / max(1, n_partitions // at_least))


def _update_residuals(
    trees: Mapping[int, Tree], rate: float, block: tuple[int, Examples]
) -> Iterator:
    no, (slots, weights, sums) = block
    if no in trees:
        yield no, (slots, weights, sums - rate * trees[no].predict(slots) * weights)


def to_eval_points(rows: DataFrame, label: str, stages: Column) -> DataFrame:
    """Present single rows to `measure_stages`."""
    figures = F.lit(1), column(label).cast("double"), F.lit(0.0), stages
    return rows.select(*figures).toDF("n_rows", "mean", "scatter", "stages")


@dataclass(frozen=True)
class Booster:
    """One fold's trees up to the stop, with a row of held-out metrics for each.

    `gains` has the squared error that each feature's splits remove, up to the best iteration.
    """

    base: float
    learning_rate: float
    trees: np.ndarray
    curve: np.ndarray
    best_iteration: int
    gains: np.ndarray | None = None

    @classmethod
    def of(
        cls,
        base: float,
        rate: float,
        trees: Sequence[Tree],
        curve: np.ndarray,
        best: int,
    ) -> Booster:
        """Keep what predictions and reports need of the grown trees."""
        nodes = np.stack([tree.nodes for tree in trees])
        by_node = np.concatenate([tree.gains for tree in trees[:best]])
        gains = np.bincount(nodes[:best]["feature"].ravel(), by_node)
        return cls(base, rate, nodes, curve, best, gains)

    def predict(self, vectors: pa.StructArray) -> np.ndarray:
        """Predict sparse feature vectors as of the best iteration."""
        scores = np.full(len(vectors), self.base)
        trees = self.trees[: self.best_iteration]
        for tree, nodes in zip(trees, leaves(trees, vectors)):
            scores += self.learning_rate * tree["value"].take(nodes)
        return scores

    def importances(self) -> dict[int, float]:
        """Give each used feature's share of the error reduction."""
        total = self.gains.sum()
        return {
            int(no): float(self.gains[no] / total) for no in np.flatnonzero(self.gains)
        }


@dataclass(frozen=True)
class BoostedModels:
    """The boosters of several folds. `metrics` names the columns of their curves."""

    folds: Sequence[int]
    metrics: Sequence[str]
    boosters: Sequence[Booster]

    def only(self, folds: Sequence[int]) -> BoostedModels:
        """Keep the boosters of some folds."""
        boosters = dict(zip(self.folds, self.boosters))
        return BoostedModels(folds, self.metrics, [boosters[fold] for fold in folds])

    def predict(
        self, df: DataFrame, output: str, wanted: Column | None = None
    ) -> DataFrame:
        """Add an array with one prediction per fold, which is NaN for folds outside `wanted`."""
        predictors = {
            fold: booster.predict for fold, booster in zip(self.folds, self.boosters)
        }
        return df.withColumn(output, predict_by_fold(predictors, wanted))

    def importances(self, data: TrainingData) -> list[dict[int, float]]:
        """Give each model's shares of the error reduction; none for a model without splits."""
        return [booster.importances() for booster in self.boosters]
