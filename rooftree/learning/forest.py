"""A random forest that bootstraps individual rows and grows its trees on per-cell aggregates.

A tree only needs the sampled row count and label sum of each cell, so rows are scanned for
sampling only, rather than at every tree level.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame

from rooftree.learning.blocks import CachedBlocks, map_batches
from rooftree.learning.cells import CellParts
from rooftree.learning.grid import SplitGrid, learn_grids, with_level_hashes
from rooftree.learning.growth import Examples, build_examples, grow_trees
from rooftree.learning.training import TrainingData, predict_by_fold
from rooftree.learning.trees import leaves

# Trees are stored as complete binary trees, so each extra level doubles their size.
MAX_FOREST_DEPTH = 10
# A task holds one copy of each of its cells per tree.
_MAX_DRAWN_CELLS_PER_TASK = 10_000_000


@dataclass(frozen=True)
class RandomForest:
    """Squared-error regression trees, each fitted on a full-size bootstrap of the training rows.

    Every split considers all features. Each feature has at most `max_bins` - 1 candidate
    thresholds, placed at its quantiles. Missing values sort lowest.
    """

    n_trees: int
    depth: int
    max_bins: int
    seed: int

    def __post_init__(self) -> None:
        if not 1 <= self.depth <= MAX_FOREST_DEPTH:
            raise ValueError(
                f"depth must lie between 1 and {MAX_FOREST_DEPTH}, not {self.depth}"
            )
        if min(self.n_trees, self.max_bins - 1) <= 0:
            raise ValueError("n_trees must be positive, and max_bins above 1")

    def fit_folds(self, data: TrainingData) -> ForestModels:
        """Fit one forest per fold, holding out that fold's rows."""
        grids = learn_grids(data, [[fold] for fold in data.folds], self.max_bins)
        fold_axes = {fold: grid.axes for fold, grid in zip(data.folds, grids)}

        def build_blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
            rows = CellParts.of(batch)
            slots = {fold: axes.slots(batch) for fold, axes in fold_axes.items()}
            yield slots, np.bincount(rows.cell), rows.fold, rows.mean

        def assign_block_ids(
            partition_id: int, blocks: Iterable[tuple]
        ) -> Iterator[tuple]:
            return (((partition_id, i), block) for i, block in enumerate(blocks))

        n_sampled_cells = data.folded.cells.n_rows * self.n_trees
        n_tasks = max(
            data.n_partitions, math.ceil(n_sampled_cells / _MAX_DRAWN_CELLS_PER_TASK)
        )
        cells_df = data.features.sparse(data.folded.cells_with_labels(n_tasks))
        blocks_rdd = map_batches(
            with_level_hashes(cells_df, data.folded.input_cols), build_blocks
        )
        with CachedBlocks(
            blocks_rdd.mapPartitionsWithIndex(assign_block_ids)
        ) as cached:
            forests = [
                self._fit(cached.rdd, fold, grid)
                for fold, grid in zip(data.folds, grids)
            ]
        return ForestModels(data.folds, forests)

    def _fit(self, blocks_rdd: RDD, fold: int, grid: SplitGrid) -> Forest:
        examples = self._resample(blocks_rdd, fold).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        try:
            trees = grow_trees(
                examples, dict.fromkeys(range(self.n_trees), grid), self.depth
            )
        finally:
            examples.unpersist()
        nodes, gains, _ = zip(*trees.values())
        return Forest(np.stack(nodes), np.stack(gains))

    def _resample(self, blocks_rdd: RDD, fold: int) -> RDD:
        """Randomly allocate each tree's bootstrap draws to blocks, then sample within each one."""
        seed = [self.seed % 2**64, fold]
        counts_rdd = blocks_rdd.mapValues(
            lambda block: np.count_nonzero(block[2] != fold)
        )
        block_ids, sizes = zip(*counts_rdd.filter(lambda pair: pair[1]).collect())
        probs = np.divide(sizes, sum(sizes))
        allocations = np.random.default_rng(seed).multinomial(
            sum(sizes), probs, self.n_trees
        )
        sample_sizes = dict(zip(block_ids, allocations.T))

        def sample_block(block: tuple) -> Iterator[tuple[int, Examples]]:
            block_id, (slots, n_rows, folds, labels) = block
            rng = np.random.default_rng(
                np.random.SeedSequence(seed, spawn_key=block_id)
            )
            cells = np.arange(len(n_rows)).repeat(n_rows)[folds != fold]
            train_cells, starts = np.unique(cells, return_index=True)
            train_slots = slots[fold].take(train_cells, axis=1)
            train_labels = labels[folds != fold]
            for tree_id, size in enumerate(sample_sizes.get(block_id, ())):
                counts = np.bincount(
                    rng.integers(len(cells), size=size), minlength=len(cells)
                )
                totals = (
                    np.add.reduceat(arr, starts)
                    for arr in (counts, counts * train_labels)
                )
                yield tree_id, build_examples(train_slots, *totals)

        return blocks_rdd.flatMap(sample_block)


@dataclass(frozen=True)
class Forest:
    """One fold's trees, with each node's squared-error reduction on its bootstrap sample."""

    trees: np.ndarray
    gains: np.ndarray

    def predict(self, vectors: pa.StructArray) -> np.ndarray:
        """Return the mean prediction across trees for each sparse feature vector."""
        tree_leaves = zip(self.trees, leaves(self.trees, vectors))
        return sum(tree["value"].take(nodes) for tree, nodes in tree_leaves) / len(
            self.trees
        )

    def importances(self) -> dict[int, float]:
        """Return each used feature's importance: its mean share of per-tree error reduction."""
        total_gains = self.gains.sum(axis=1, keepdims=True)
        normalized_gains = self.gains / np.where(total_gains > 0, total_gains, 1)
        scores = np.bincount(self.trees["feature"].ravel(), normalized_gains.ravel())
        return {int(i): float(scores[i] / scores.sum()) for i in np.flatnonzero(scores)}


@dataclass(frozen=True)
class ForestModels:
    """Fitted forests, one per fold."""

    folds: Sequence[int]
    forests: Sequence[Forest]

    def predict(
        self, df: DataFrame, output_col: str, wanted: Column | None = None
    ) -> DataFrame:
        """Add an array column of per-fold predictions, with NaN for folds not in `wanted`."""
        predictors = {
            fold: forest.predict for fold, forest in zip(self.folds, self.forests)
        }
        return df.withColumn(output_col, predict_by_fold(predictors, wanted))

    def importances(self, data: TrainingData) -> list[dict[int, float]]:
        """Return each forest's feature importances, which are empty if it has no splits."""
        return [forest.importances() for forest in self.forests]
