"""Best-fit decreasing bin packing and bin count lower bounds, computed within a single task."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

# Orders k of the dual feasible rounding functions evaluated for the lower bound.
_ORDERS = range(1, 21)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, largest first, to the fullest bin it fits in, and return the bin ids.

    Bin ids start at 0. Items of equal size are placed in input order.
    """
    order = np.argsort(-sizes, kind="stable")
    # Bit r of `free_space_mask` is set while some bin has exactly r units of free space.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    n_bins = 0
    assignments = []
    for size in sizes[order].tolist():
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
        assignments.append(bin_id)
    bin_ids = np.empty(len(sizes), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required (Fekete and Schepers, 2001).

    A dual feasible function transforms the sizes so that items which fit in a bin still do. The
    transformed total therefore also gives a bound, often a tighter one than the original total.
    """
    sizes, counts = np.unique(sizes.astype(np.int64), return_counts=True)
    totals = []
    # Items below the threshold count as zero, and those above capacity - threshold as a full bin.
    for threshold in [0, *sizes[2 * sizes <= capacity].tolist()]:
        adjusted = np.where(
            sizes > capacity - threshold, capacity, sizes * (sizes >= threshold)
        )
        totals.append((adjusted @ counts, capacity))
    # Round sizes down to multiples of 1 / (k + 1), then rescale them to multiples of 1 / k.
    for k in _ORDERS:
        steps, rem = np.divmod(sizes * (k + 1), capacity)
        totals.append(
            (np.where(rem == 0, sizes * k, steps * capacity) @ counts, capacity * k)
        )
    return max(-(-int(total) // bin_size) for total, bin_size in totals)
