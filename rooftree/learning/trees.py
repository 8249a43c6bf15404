"""Fitted trees stored as NumPy arrays.

This representation is compact enough to persist and to send to tasks, and allows any number of
trees to be applied in sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Sentinel for missing features. It is below all other values, so that a split can isolate it.
MISSING = -1e300

# Trees are complete binary trees, where node n has children 2n + 1 and 2n + 2. An unsplit node
# routes all rows to its left child.
_NODE = np.dtype(
    [("feature", np.int32), ("threshold", np.float64), ("value", np.float64)]
)


def empty_tree(depth: int) -> np.ndarray:
    """Return the node array for a tree with no splits yet."""
    tree = np.zeros(2 ** (depth + 1) - 1, _NODE)
    tree["threshold"] = np.inf
    return tree


def feature_values(used_features: np.ndarray, vectors: pa.StructArray) -> np.ndarray:
    """Return a dense feature-by-vector matrix for `used_features`, which must be sorted."""
    indices, values = vectors.flatten()
    features = indices.flatten().to_numpy()
    vector_ids = np.repeat(np.arange(len(vectors)), indices.value_lengths().to_numpy())
    is_used = np.isin(features, used_features)
    dense = np.zeros((len(used_features), len(vectors)))
    flat_values = values.flatten().fill_null(MISSING).to_numpy()
    dense[np.searchsorted(used_features, features[is_used]), vector_ids[is_used]] = (
        flat_values[is_used]
    )
    return dense


def leaves(trees: np.ndarray, vectors: pa.StructArray) -> Iterator[np.ndarray]:
    """Yield, for each tree, the leaf node index of every sparse feature vector."""
    used_features, feature_rows = np.unique(trees["feature"], return_inverse=True)
    dense = feature_values(used_features, vectors)
    vector_ids = np.arange(len(vectors))
    for tree, offsets in zip(trees, feature_rows.reshape(trees.shape) * len(vectors)):
        nodes = np.zeros(len(vectors), int)
        for _ in range(len(tree).bit_length() - 1):
            goes_right = dense.take(offsets.take(nodes) + vector_ids) > tree[
                "threshold"
            ].take(nodes)
            nodes = 2 * nodes + 1 + goes_right
        yield nodes
