"""Histogram-based training of many squared-error trees, sharing one Spark job per level or two.

Tasks aggregate cell weights and label sums by node and bin (slot). Only these histograms, whose
size is independent of the row count, are collected to the driver, which picks each node's split.
Each entry is a complex number, weight + label sum * 1j, so that one pass accumulates both parts.

With few axes and few bins per axis, tasks aggregate by pairs of bins instead. The child histograms
of any split can be derived from these, so that one job grows two levels.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from rooftree.learning.blocks import sum_by_key
from rooftree.learning.grid import SplitGrid
from rooftree.learning.tallies import PairHistogram, SlotHistogram, subtract_histograms
from rooftree.learning.trees import empty_tree

_MAX_TOTALS_BYTES = 16 << 20
# Above these limits, pair histograms cost more time than the Spark job they save.
_MAX_PAIR_BYTES = 8 << 20
_MAX_PAIRED_AXES = 6
_MAX_FORECAST_LEVELS = 3
# Candidate splits evaluated per batch, sized so that their statistics fit in the CPU cache.
_SPLIT_BATCH_SIZE = 20_000
# Relative tolerance for rounding error in gains. Ties go to the first feature and threshold.
_TIE_TOLERANCE = 1e-9

# A block of cells: bin indices, row counts and label sums.
Examples = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_examples(
    bins: np.ndarray, weights: np.ndarray, label_sums: np.ndarray
) -> Examples:
    """Build a block of training examples, dropping cells with zero weight."""
    nonzero = np.flatnonzero(weights)
    dtype = np.min_scalar_type(int(weights.max(initial=0)))
    return (
        bins.take(nonzero, axis=1),
        weights[nonzero].astype(dtype),
        label_sums[nonzero],
    )


class Routes(NamedTuple):
    """Routing table for a partial tree: each node's split axis and bitmask of bins sent right."""

    axes: np.ndarray
    bits: np.ndarray

    def begins_with(self, prefix: Routes) -> bool:
        """Return whether the top levels match `prefix`."""
        return all(
            np.array_equal(field[: len(other)], other)
            for field, other in zip(self, prefix)
        )

    def follow(self, bins: np.ndarray) -> np.ndarray:
        """Return each cell's leaf index, counted from the left of the deepest level."""
        n_nodes, n_cells = len(self.axes), bins.shape[1]
        if not n_nodes:
            return np.zeros(n_cells, int)
        children = (
            np.unpackbits(self.bits, axis=1) + np.arange(1, 2 * n_nodes, 2)[:, None]
        )
        internal = children[: n_nodes // 2]
        node_starts = internal * children.shape[1]
        axis_starts = (self.axes * n_cells).take(internal)
        positions = bins[self.axes[0]].astype(int)
        cell_indices = np.arange(n_cells)
        for _ in range(n_nodes.bit_length() - 1):
            bin_offsets = axis_starts.take(positions)
            bin_offsets += cell_indices
            positions = node_starts.take(positions)
            positions += bins.take(bin_offsets)
        return (children - n_nodes).take(positions)


class Tree(NamedTuple):
    """A fitted tree: its nodes, their gains (squared-error reduction) and its routing table."""

    nodes: np.ndarray
    gains: np.ndarray
    routes: Routes

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value for each cell."""
        return self.nodes["value"][len(self.routes.axes) :].take(
            self.routes.follow(bins)
        )


@dataclass
class TreeSequence:
    """Boosting state for successive trees fitted to residuals on one grid, at learning rate `rate`.

    After each tree, `likely` holds a forecast of the next tree's top splits. The first job builds
    histograms for the nodes below them, which also verifies the forecast. A correct forecast saves
    jobs, but the forecast never determines which splits are chosen.
    """

    grid: SplitGrid
    rate: float
    likely: Routes | None = None


def grow_trees(
    examples: RDD, grids: Mapping[int, SplitGrid | TreeSequence], depth: int
) -> dict[int, Tree]:
    """Grow one tree per key in `grids`, trained on the `Examples` blocks with that key."""
    sequences = {
        key: spec for key, spec in grids.items() if isinstance(spec, TreeSequence)
    }
    forecasts = {key: sequence.likely for key, sequence in sequences.items()}
    grids = {**grids, **{key: sequence.grid for key, sequence in sequences.items()}}
    tree_bytes = (
        16 * 2 ** max(depth - 2, 0) * max(grid.n_slots for grid in grids.values())
    )
    in_pairs = _should_use_pair_histograms(grids.values(), depth)
    trees = {}
    for keys in batched(grids, max(1, _MAX_TOTALS_BYTES // tree_bytes)):
        builders = {
            key: _TreeBuilder(grids[key], depth, in_pairs, forecasts.get(key))
            for key in keys
        }
        while requests := {
            key: builder.request()
            for key, builder in builders.items()
            if not builder.is_grown
        }:
            n_bytes = sum(
                16 * math.prod(request.shape) for request in requests.values()
            )
            histograms = sum_by_key(
                examples.flatMap(partial(_compute_node_histograms, requests)), n_bytes
            )
            for key in requests:
                builders[key].grow(histograms[key])
        for key, builder in builders.items():
            trees[key] = Tree(builder.nodes, builder.gains, builder.routes)
            if key in sequences and not in_pairs:
                sequences[key].likely = builder.forecast(sequences[key].rate)
    return trees


def _should_use_pair_histograms(grids: Collection[SplitGrid], depth: int) -> bool:
    if depth < 2 or not all(
        2 <= len(grid.starts) - 1 <= _MAX_PAIRED_AXES for grid in grids
    ):
        return False
    width = sum(PairHistogram(grid.starts).width for grid in grids)
    return 16 * 4 ** ((depth - 1) // 2) * width <= _MAX_PAIR_BYTES


class _HistogramRequest(NamedTuple):
    """A partial tree's routing table, a mask of leaves to aggregate, and the histogram layout."""

    routes: Routes
    is_counted: np.ndarray
    tally: SlotHistogram | PairHistogram

    @property
    def shape(self) -> tuple[int, int]:
        return int(self.is_counted.sum()), self.tally.width


def _compute_node_histograms(
    asked: Mapping[int, _HistogramRequest], block: tuple[int, Examples]
) -> Iterator[tuple]:
    key, examples = block
    if key in asked:
        routes, is_requested, layout = asked[key]
        nodes = routes.follow(examples[0])
        if not is_requested.all():
            cell_indices = np.flatnonzero(is_requested.take(nodes))
            nodes, *examples = (
                array.take(cell_indices, axis=-1) for array in (nodes, *examples)
            )
        bins, weights, label_sums = examples
        cell_stats = np.empty(len(nodes), complex)
        histograms = np.zeros(asked[key].shape, complex)
        cell_stats.real, cell_stats.imag = weights, label_sums
        offsets = ((is_requested.cumsum() - 1) * layout.width).take(nodes)
        layout.add(histograms.reshape(-1), offsets, bins, cell_stats)
        yield key, histograms


class _TreeBuilder:
    def __init__(
        self, grid: SplitGrid, depth: int, in_pairs: bool, likely: Routes | None
    ) -> None:
        self.nodes = empty_tree(depth)
        self.gains = np.zeros(len(self.nodes))
        empty_bits = np.zeros((0, (grid.longest_axis + 7) // 8), np.uint8)
        self.routes = Routes(np.zeros(0, int), empty_bits)
        self._tally = (PairHistogram if in_pairs else SlotHistogram)(grid.starts)
        self._grid = grid
        self._depth = depth
        self._likely = likely
        self._totals = self._sizes = None

    @property
    def is_grown(self) -> bool:
        return len(self.routes.axes) == len(self.nodes) // 2

    def request(self) -> _HistogramRequest:
        """Request the root or all forecast leaves, then all but each node's heaviest descendant."""
        if self._totals is None:
            routes = self._likely or self.routes
            return _HistogramRequest(
                routes, np.ones(len(routes.axes) + 1, bool), self._tally
            )
        sizes = self._sizes.reshape(len(self._totals), -1)
        is_requested = (
            sizes.argmax(axis=1, keepdims=True) != range(sizes.shape[1])
        ).ravel()
        return _HistogramRequest(self.routes, is_requested, self._tally)

    def grow(self, collected: np.ndarray) -> None:
        """Add levels from the collected histograms, deriving the omitted ones by subtraction."""
        if self._totals is None and self._likely:
            self._grow_while_likely(collected)
            return
        histograms = collected
        if self._totals is not None:
            by_ancestor = collected.reshape(len(self._totals), -1, collected.shape[1])
            remainder = subtract_histograms(self._totals, by_ancestor.sum(axis=1))
            histograms = remainder.repeat(by_ancestor.shape[1] + 1, axis=0)
            histograms[self.request().is_counted] = collected
        self._totals = histograms
        bin_totals = self._tally.by_slot(histograms)
        self._split_level(bin_totals)
        if isinstance(self._tally, PairHistogram) and not self.is_grown:
            axes, bits = (field[-len(histograms) :] for field in self.routes)
            goes_right = np.unpackbits(bits, axis=1)
            self._split_level(
                self._tally.children(histograms, bin_totals, axes, goes_right)
            )

    def forecast(self, learning_rate: float) -> Routes | None:
        """Estimate the next tree's top splits from the residuals after this boosting step.

        How the final splits divide the bins of other axes is unknown and assumed to be uniform.
        """
        if self._depth == 1:
            return None
        starts = self._grid.starts
        histograms = self._totals.copy()
        leaf_values = self.nodes["value"][len(self.routes.axes) :].reshape(-1, 2)
        means = (leaf_values * self._sizes).sum(axis=1) / np.maximum(
            self._sizes.sum(axis=1), 1
        )
        updates = means[:, None].repeat(starts[-1], axis=1)
        axes, bits = (field[-len(histograms) :] for field in self.routes)
        for update, leaf_pair, axis, sides in zip(
            updates, leaf_values, axes, np.unpackbits(bits, axis=1)
        ):
            start, end = starts[axis : axis + 2]
            update[start:end] = leaf_pair.take(sides[: end - start])
        histograms.imag -= learning_rate * updates * histograms.real
        n_levels = min(self._depth - 1, _MAX_FORECAST_LEVELS)
        builder = _TreeBuilder(self._grid, n_levels, in_pairs=False, likely=self.routes)
        builder.grow(histograms)
        return builder.routes

    def _grow_while_likely(self, leaf_histograms: np.ndarray) -> None:
        """Add levels from the forecast's leaf histograms until a split deviates from it."""
        while not self.is_grown and self._likely.begins_with(self.routes):
            n_nodes = len(self.routes.axes) + 1
            self._totals = leaf_histograms.reshape(
                n_nodes, -1, leaf_histograms.shape[1]
            ).sum(axis=1)
            self._split_level(self._totals)

    def _split_level(self, histograms: np.ndarray) -> None:
        """Split each node of the deepest level to maximize the squared-error reduction."""
        grid, offset = self._grid, len(self.routes.axes)
        node_totals = histograms[:, : grid.starts[1]].sum(axis=1)
        centred = histograms.copy()
        weight = node_totals.real
        mean = node_totals.imag / np.maximum(node_totals.real, 1)
        centred.imag -= mean[:, None] * histograms.real
        best_splits, gains, side_totals = _find_best_splits(grid, centred, weight)

        parents = np.flatnonzero(gains > (_TIE_TOLERANCE * mean) ** 2)
        splits = grid.splits[best_splits[parents]]
        n_side = side_totals.real[parents]
        residual_sum = side_totals.imag[parents]
        for field in ("feature", "threshold"):
            self.nodes[field][offset + parents] = splits[field]
        self.nodes["value"][offset + parents] = 0
        self.gains[offset + parents] = (gains * weight)[parents]
        values, sizes = np.zeros((2, offset + 1, 2))
        values[:, 0], sizes[:, 0] = mean, weight
        side = (splits["threshold"] >= 0).astype(int)
        n_other = weight[parents] - n_side
        values[parents, side], sizes[parents, side] = (
            mean[parents] + residual_sum / n_side,
            n_side,
        )
        values[parents, 1 - side], sizes[parents, 1 - side] = (
            mean[parents] - residual_sum / n_other,
            n_other,
        )
        self.nodes["value"][2 * offset + 1 : 4 * offset + 3] = values.ravel()
        self._sizes = sizes

        axes = np.zeros(offset + 1, int)
        goes_right = np.zeros((offset + 1, grid.longest_axis), bool)
        axes[parents] = splits["axis"]
        for node, split in zip(parents, splits):
            goes_right[node] = grid.goes_right(split)
        bits = np.vstack([self.routes.bits, np.packbits(goes_right, axis=1)])
        self.routes = Routes(np.append(self.routes.axes, axes), bits)


def _find_best_splits(
    grid: SplitGrid, centred: np.ndarray, weight: np.ndarray
) -> list[np.ndarray]:
    """Return each node's best split index, its gain per row, and its `side_totals` entry."""
    results = []
    batch_size = max(1, _SPLIT_BATCH_SIZE // len(grid.splits))
    for start in range(0, len(weight), batch_size):
        side_totals = grid.side_totals(centred[start : start + batch_size])
        weight_products = side_totals.real * (
            weight[start : start + batch_size, None] - side_totals.real
        )
        weight_products[weight_products == 0] = np.inf
        gains = side_totals.imag**2 / weight_products
        best_splits = (
            gains >= gains.max(axis=1, keepdims=True) * (1 - _TIE_TOLERANCE)
        ).argmax(axis=1)
        best_indices = np.arange(len(best_splits)), best_splits
        results.append((best_splits, gains[best_indices], side_totals[best_indices]))
    return list(map(np.concatenate, zip(*results)))
