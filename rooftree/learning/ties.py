"""Deterministic tie-breaking between equivalent splits on different features.

When two features split a node's training rows identically, rounding error decides which one MLlib
picks. Fitted values are unaffected, but predictions differ for combinations unseen in training.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rooftree.learning.features import FEATURES
from rooftree.learning.trees import feature_values, leaves

_PER_TREE_SCHEMA = "tree bigint, data binary"


def break_split_ties(trees: np.ndarray, train_df: DataFrame) -> np.ndarray:
    """Reassign each split to the lowest-index feature in `trees` that splits its rows identically."""
    used_features = np.unique(trees["feature"])
    n_leaves = trees.shape[1] // 2 + 1

    def compute_leaf_ranges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for vectors in (batch[FEATURES] for batch in batches if len(batch)):
            values = feature_values(used_features, vectors).T.copy()
            for tree_index, nodes in enumerate(leaves(trees, vectors)):
                ranges = np.full((n_leaves, 2, len(used_features)), -np.inf)
                for node in np.unique(nodes):
                    leaf_rows = values[nodes == node]
                    ranges[node - (n_leaves - 1)] = -leaf_rows.min(
                        axis=0
                    ), leaf_rows.max(axis=0)
                yield pa.record_batch(
                    {"tree": [tree_index], "data": [ranges.tobytes()]}
                )

    def resolve_ties(partials: pa.Table) -> pa.Table:
        tree_index = partials["tree"][0].as_py()
        ranges = reduce(
            np.maximum, (np.frombuffer(blob.as_py()) for blob in partials["data"])
        )
        tree = _break_tree_ties(
            trees[tree_index], ranges.reshape(n_leaves, 2, -1), used_features
        )
        return pa.table({"tree": [tree_index], "data": [tree.tobytes()]})

    ranges_df = train_df.select(FEATURES).mapInArrow(
        compute_leaf_ranges, _PER_TREE_SCHEMA
    )
    resolved_trees = (
        ranges_df.groupBy("tree").applyInArrow(resolve_ties, _PER_TREE_SCHEMA).collect()
    )
    return np.stack(
        [np.frombuffer(data, trees.dtype) for _, data in sorted(resolved_trees)]
    )


def _break_tree_ties(
    tree: np.ndarray, leaf_ranges: np.ndarray, used_features: np.ndarray
) -> np.ndarray:
    """Break ties in one tree. Ranges are stored as (-min, max), so `np.maximum` merges both."""
    tree, ranges = tree.copy(), dict(enumerate(leaf_ranges, len(tree) // 2))
    for node in reversed(range(len(tree) // 2)):
        left = ranges[2 * node + 1]
        right = ranges[2 * node + 2]
        ranges[node] = np.maximum(left, right)
        is_ordered = left[1] < -right[0]
        is_reversed = right[1] < -left[0]
        thresholds = np.minimum(left[1], right[1])
        is_candidate = (
            (is_ordered | is_reversed)
            & np.isfinite(thresholds)
            & (used_features < tree["feature"][node])
        )
        if is_candidate.any():
            first = is_candidate.argmax()
            tree[node] = used_features[first], thresholds[first], 0
            if is_reversed[first]:
                _swap_children(tree, node)
    return tree


def _swap_children(tree: np.ndarray, node: int) -> None:
    start, width = 2 * node + 1, 1
    while start < len(tree):
        level = slice(start, start + 2 * width)
        tree[level] = np.roll(tree[level], width)
        start, width = 2 * start + 1, 2 * width
