"""Candidate tree splits and the histogram layout used to evaluate them.

Cells are bucketed along a few axes, and each bucket is called a slot. Most features are determined
by a single input column, such as location, so they share one axis with a slot per level of that
column. Every other feature gets its own axis, binned by its thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.columns import column
from rooftree.learning.blocks import map_batches
from rooftree.learning.cells import PARTS, CellParts
from rooftree.learning.features import FEATURES
from rooftree.learning.training import TrainingData
from rooftree.learning.trees import feature_values

_LEVELS = "_levels"
# Above this cardinality, a feature's quantiles are approximated by merging adjacent values.
_MAX_COUNTED_VALUES = 1 << 16
# A column is not used as an axis if its lookup table (features x levels) exceeds this size.
_MAX_TABLE_SIZE = 1 << 21
# The cost of an axis, measured in slots, since each axis requires a pass over all cells.
_SLOTS_PER_AXIS = 64
# `members[start:end]` holds the slots on the side of the split that does not contain the value 0.
_SPLIT = np.dtype(
    [
        ("feature", int),
        ("threshold", float),
        ("axis", int),
        ("start", int),
        ("end", int),
    ]
)
# (features determined by an input column, its level hashes, each feature's value per level)
_LevelTable = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Axes:
    """Histogram axes: `levels` for selected input columns, `thresholds` for remaining features."""

    levels: Mapping[int, np.ndarray]
    thresholds: Mapping[int, np.ndarray]

    @property
    def starts(self) -> np.ndarray:
        """The slot offset of each axis, followed by the total slot count."""
        n_bins = [len(cuts) + 1 for cuts in self.thresholds.values()]
        return np.cumsum([0, *map(len, self.levels.values()), *n_bins])

    def slots(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return axis-relative slot indices (axes x cells) for a batch from `with_level_hashes`."""
        hashes = _level_hashes(batch)
        values = feature_values(np.array(list(self.thresholds), int), batch[FEATURES])
        indices = [
            levels.searchsorted(hashes[col_idx])
            for col_idx, levels in self.levels.items()
        ]
        indices += map(np.searchsorted, self.thresholds.values(), values)
        return np.array(indices).astype(
            np.min_scalar_type(np.diff(self.starts).max() - 1)
        )


class SplitGrid:
    """A model's candidate `splits`, sorted by feature and threshold, and the slots each selects."""

    def __init__(
        self, thresholds: Mapping[int, np.ndarray], tables: Sequence[_LevelTable]
    ) -> None:
        levels, feature_axes = {}, {}
        for col_idx, (features, hashes, values) in enumerate(tables):
            rows = zip(features.tolist(), values)
            eligible = {
                f: (len(levels), row)
                for f, row in rows
                if f in thresholds and f not in feature_axes
            }
            separate_axes_cost = sum(
                len(thresholds[f]) + 1 + _SLOTS_PER_AXIS for f in eligible
            )
            if eligible and len(hashes) + _SLOTS_PER_AXIS <= separate_axes_cost:
                levels[col_idx] = hashes
                feature_axes.update(eligible)
        binned = {
            f: cuts for f, cuts in sorted(thresholds.items()) if f not in feature_axes
        }
        for axis, (feature, cuts) in enumerate(binned.items(), len(levels)):
            feature_axes[feature] = axis, np.append(cuts, np.inf)
        self.axes = Axes(levels, binned)
        self.starts = self.axes.starts
        self.n_slots, self.longest_axis = int(self.starts[-1]), int(
            np.diff(self.starts).max()
        )

        members, splits = [], []
        for feature, (axis, values) in sorted(feature_axes.items()):
            order = np.flatnonzero(values)
            order = order[values[order].argsort(kind="stable")]
            start = len(members)
            end = len(members) + len(order)
            members.extend(self.starts[axis] + order)
            boundaries = start + values[order].searchsorted(
                thresholds[feature], "right"
            )
            for threshold, boundary in zip(thresholds[feature], boundaries):
                span = (start, boundary) if threshold < 0 else (boundary, end)
                splits.append((feature, threshold, axis, *span))
        self.members = np.array(members, int)
        self.splits = np.array(splits, _SPLIT)

    def side_totals(self, totals: np.ndarray) -> np.ndarray:
        """Sum each row of per-slot totals over the side of each split that excludes the value 0."""
        cumsum = np.zeros((len(totals), len(self.members) + 1), totals.dtype)
        totals.take(self.members, axis=1).cumsum(axis=1, out=cumsum[:, 1:])
        return cumsum.take(self.splits["end"], axis=1) - cumsum.take(
            self.splits["start"], axis=1
        )

    def goes_right(self, split: np.void) -> np.ndarray:
        """Return a boolean mask of the slots on the split's axis that are above its threshold."""
        is_member = np.zeros(self.longest_axis, bool)
        is_member[
            self.members[split["start"] : split["end"]] - self.starts[split["axis"]]
        ] = True
        return ~is_member if split["threshold"] < 0 else is_member


def with_level_hashes(cells_df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Select each cell's features and parts, plus an array with one hash per input column."""
    hashes = F.array(*(F.xxhash64(column(name)) for name in input_cols))
    return cells_df.select(FEATURES, PARTS, hashes.alias(_LEVELS))


def learn_grids(
    data: TrainingData, left_out: Sequence[Sequence[int]], max_bins: int
) -> list[SplitGrid]:
    """Build one grid per list of held-out folds, fitting thresholds on all remaining rows."""
    cells_df = with_level_hashes(data.cells, data.folded.input_cols)
    train_sizes = [data.folded.totals_outside(folds)[0] for folds in left_out]

    def count_values(batch: pa.RecordBatch) -> Iterator[tuple]:
        parts = CellParts.of(batch)
        weights = np.array(
            [parts.outside(folds).per_cell(len(batch))[0] for folds in left_out]
        )
        indices = np.unique(batch[FEATURES].field("indices").flatten().to_numpy())
        for feature, values in zip(
            indices.tolist(), feature_values(indices, batch[FEATURES])
        ):
            yield feature, _merge_counts((values[values != 0], weights[:, values != 0]))

    def find_thresholds(counts: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        zero_counts = np.zeros(1), (train_sizes - counts[1].sum(axis=1))[:, None]
        values, weights = _merge_counts(counts, zero_counts)
        return [
            _candidate_thresholds(values[w > 0], w[w > 0], max_bins) for w in weights
        ]

    counts_rdd = map_batches(cells_df, count_values).reduceByKey(
        _merge_counts, data.n_partitions
    )
    cuts = (
        counts_rdd.mapValues(find_thresholds)
        .filter(lambda pair: any(map(len, pair[1])))
        .collectAsMap()
    )
    features = np.array(sorted(cuts), int)

    def build_tables(batch: pa.RecordBatch) -> Iterator[tuple[int, _LevelTable]]:
        values = feature_values(features, batch[FEATURES])
        return enumerate(
            _level_table(features, hashes, values) for hashes in _level_hashes(batch)
        )

    tables_rdd = map_batches(cells_df, build_tables).reduceByKey(
        _merge_tables, data.n_partitions
    )
    tables = [table for _, table in sorted(tables_rdd.collect())]
    candidates = [
        {f: c[i] for f, c in cuts.items() if len(c[i])} for i in range(len(left_out))
    ]
    # If all features are constant, use a no-op split so that the grid still has an axis.
    return [
        SplitGrid(thresholds or {0: np.array([np.inf])}, tables)
        for thresholds in candidates
    ]


def _level_table(
    features: np.ndarray, hashes: np.ndarray, values: np.ndarray
) -> _LevelTable:
    levels, first_idx, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    is_determined = (values == values.take(first_idx[inverse], axis=1)).all(axis=1)
    if not 0 < is_determined.sum() * len(levels) <= _MAX_TABLE_SIZE:
        return features[:0], levels[:0], np.zeros((0, 0))
    return features[is_determined], levels, values[np.ix_(is_determined, first_idx)]


def _merge_tables(*tables: _LevelTable) -> _LevelTable:
    features, levels, values = zip(*tables)
    common, left_idx, right_idx = np.intersect1d(*features, return_indices=True)
    return _level_table(
        common,
        np.hstack(levels),
        np.hstack([values[0][left_idx], values[1][right_idx]]),
    )


def _level_hashes(batch: pa.RecordBatch) -> np.ndarray:
    return batch[_LEVELS].flatten().to_numpy().reshape(len(batch), -1).T


def _merge_counts(
    *counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge value counts into sorted distinct values and one row of weights per model."""
    values, weights = map(np.hstack, zip(*counts))
    distinct, inverse = np.unique(values, return_inverse=True)
    if len(distinct) > _MAX_COUNTED_VALUES:
        cum_weights = np.bincount(inverse, weights.sum(axis=0)).cumsum()
        buckets = cum_weights * (_MAX_COUNTED_VALUES // 2) // max(cum_weights[-1], 1)
        _, first_idx, bucket_idx = np.unique(
            buckets, return_index=True, return_inverse=True
        )
        distinct, inverse = distinct[first_idx], bucket_idx[inverse]
    return distinct, np.array(
        [np.bincount(inverse, w, len(distinct)) for w in weights], float
    )


def _candidate_thresholds(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints between values. Above `max_bins` values, keep those nearest to quantiles."""
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= max_bins:
        return midpoints
    thresholds = []
    cum_weights = weights.cumsum().tolist()
    for midpoint, lower_rank, upper_rank in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if (
            lower_rank + upper_rank
            > 2 * cum_weights[-1] * (len(thresholds) + 1) / max_bins
        ):
            thresholds.append(midpoint)
    return np.array(thresholds)
