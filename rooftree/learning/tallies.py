"""Histogram layouts for aggregating a tree node's cells by bin (slot) or by pair of bins.

`starts` holds the first bin of each axis, followed by the total number of bins. A node's histogram
is a row of `width` complex numbers, each encoding weight + label sum * 1j.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np


def subtract_histograms(parent: np.ndarray, subset: np.ndarray) -> np.ndarray:
    """Subtract histograms, zeroing the label sums of empty bins to remove rounding error."""
    remainder = parent - subset
    remainder.imag *= remainder.real > 0
    return remainder


class SlotHistogram(NamedTuple):
    """Histogram layout with one entry per bin."""

    starts: np.ndarray

    @property
    def width(self) -> int:
        """The number of histogram entries per node."""
        return int(self.starts[-1])

    def add(
        self,
        histograms: np.ndarray,
        offsets: np.ndarray,
        bins: np.ndarray,
        cell_stats: np.ndarray,
    ) -> None:
        """Add `cell_stats` to the flat `histograms`. `offsets` locates each cell's node."""
        for axis_bins, start in zip(bins, self.starts):
            np.add.at(histograms[start:], offsets + axis_bins, cell_stats)

    def by_slot(self, histograms: np.ndarray) -> np.ndarray:
        """Return each node's per-bin totals."""
        return histograms


class PairHistogram(NamedTuple):
    """Joint histogram layout with one entry per pair of bins from different axes."""

    starts: np.ndarray

    @property
    def width(self) -> int:
        """The number of histogram entries per node."""
        return int(np.diff(self.starts) @ (self.starts[-1] - self.starts[1:]))

    def add(
        self,
        histograms: np.ndarray,
        offsets: np.ndarray,
        bins: np.ndarray,
        cell_stats: np.ndarray,
    ) -> None:
        """Add `cell_stats` to the flat `histograms`. `offsets` locates each cell's node."""
        for axis, (start, end) in enumerate(pairwise(self.starts[:-1])):
            inner_layout = SlotHistogram(self.starts[axis + 1 :] - end)
            inner_offsets = offsets + bins[axis].astype(int) * inner_layout.width
            inner_layout.add(histograms, inner_offsets, bins[axis + 1 :], cell_stats)
            histograms = histograms[(end - start) * inner_layout.width :]

    def by_slot(self, histograms: np.ndarray) -> np.ndarray:
        """Return each node's per-bin totals by marginalizing the pairs involving the first axis."""
        n_first, n_second = np.diff(self.starts[:3])
        pairs = histograms[:, : n_first * (self.starts[-1] - n_first)].reshape(
            len(histograms), n_first, -1
        )
        return np.hstack([pairs[:, :, :n_second].sum(axis=2), pairs.sum(axis=1)])

    def children(
        self,
        histograms: np.ndarray,
        bin_totals: np.ndarray,
        axes: np.ndarray,
        goes_right: np.ndarray,
    ) -> np.ndarray:
        """Return both children's per-bin totals, given each node's split axis and bin mask."""
        pair_indices = _pair_indices(tuple(self.starts.tolist()))
        right = np.empty_like(bin_totals)
        for node, axis in enumerate(axes):
            start, end = self.starts[axis : axis + 2]
            right_mask = goes_right[node, : end - start] > 0
            other_totals = (
                histograms[node].take(pair_indices[axis][right_mask]).sum(axis=0)
            )
            right[node, :start], right[node, end:] = (
                other_totals[:start],
                other_totals[start:],
            )
            right[node, start:end] = bin_totals[node, start:end] * right_mask
        return np.hstack([subtract_histograms(bin_totals, right), right]).reshape(
            2 * len(histograms), -1
        )


@lru_cache(maxsize=32)
def _pair_indices(starts: tuple[int, ...]) -> list[np.ndarray]:
    """Return, for each axis, the histogram indices pairing its bins with those of other axes."""
    blocks, offset = [[] for _ in starts[1:]], 0
    for axis, (start, end) in enumerate(pairwise(starts)):
        shape = end - start, starts[-1] - end
        indices = offset + np.arange(shape[0] * shape[1]).reshape(shape)
        blocks[axis].append(indices)
        for other_axis, (low, high) in enumerate(
            pairwise(starts[axis + 1 :]), axis + 1
        ):
            blocks[other_axis].append(indices[:, low - end : high - end].T)
        offset += indices.size
    return list(map(np.hstack, blocks))
