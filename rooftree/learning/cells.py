"""Pre-aggregation of training rows into cells, which accounts for nearly all the training cost.

A cell is a distinct combination of raw input column values. Its rows share the same features, so
their per-fold count, label mean and sum of squared deviations are sufficient statistics for a
squared-error learner. A single aggregation therefore replaces the table for every fold, model and
iteration without changing any result. With categorical inputs, the cell count plateaus as the row
count grows, and map-side aggregation handles hot keys like any other key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.columns import column, is_finite, nullify_non_finite, quoted
from rooftree.operators.lookup import Lookup
from rooftree.operators.relational import align_columns
from rooftree.operators.splits import FOLD, NEVER_HELD_OUT, Split
from rooftree.workspace import MaterializedTable, materialize

WEIGHT = "_weight"
# Partial aggregates, one per fold with rows in the cell: struct<fold, n_rows, mean, scatter>.
PARTS = "_parts"

_MIN_CELLS_PER_TASK = 10_000
_MAX_VALUES_PER_TASK = 16_000_000
_LABELS_PER_PIECE = 10_000
_LABELS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class FoldedRows:
    """Labeled rows with their fold assignments, and the cells aggregated from them.

    One model is fitted per fold in `held_out`, which equals `folds` unless restricted to a subset.
    """

    rows: DataFrame
    input_cols: Sequence[str]
    label: str
    folds: Sequence[int]
    held_out: Sequence[int]
    cells: MaterializedTable

    @classmethod
    def of(
        cls,
        df: DataFrame,
        input_cols: Sequence[str],
        label_col: str,
        key: str,
        split: Split,
    ) -> FoldedRows:
        """Assign folds to the rows with a finite label and aggregate them into cells."""
        if FOLD in (key, *input_cols, label_col):
            raise ValueError(f"the column name {FOLD!r} is reserved")
        labeled_df = align_columns(
            df, list(dict.fromkeys([key, *input_cols, label_col]))
        )
        rows = split.assign(
            nullify_non_finite(labeled_df.filter(is_finite(label_col))), key
        )
        keys = list(map(column, input_cols))
        label = column(label_col).cast("double")
        cells = (
            rows.groupBy(*keys, FOLD)
            .agg(
                F.struct(
                    FOLD,
                    F.count("*").alias("n_rows"),
                    F.avg(label).alias("mean"),
                    (F.var_pop(label) * F.count("*")).alias("scatter"),
                ).alias("_part")
            )
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list("_part")).alias(PARTS))
        )
        return cls(
            rows, input_cols, label_col, split.folds, split.folds, materialize(cells)
        )

    def rows_of(self, fold: int) -> DataFrame:
        """Return the held-out rows for the given fold."""
        return self.rows.filter(F.col(FOLD) == fold)

    def label_deviation(self) -> float:
        """Compute the population standard deviation of all labels from the cell statistics."""
        parts_df = self.cells.frame.select(F.inline(PARTS))
        (mean,) = parts_df.selectExpr("sum(n_rows * mean) / sum(n_rows)").first()
        sum_squares = F.col("scatter") + F.col("n_rows") * F.pow(
            F.col("mean") - mean, 2
        )
        return parts_df.agg(F.sqrt(F.sum(sum_squares) / F.sum("n_rows"))).first()[0]

    def fold_totals(self) -> dict[int, FoldTotals]:
        """Return the held-out row count, training row count and mean training label per fold."""
        return {
            fold: FoldTotals(self._sums[fold][0], *self.totals_outside([fold]))
            for fold in self.held_out
        }

    def totals_outside(self, folds: Sequence[int]) -> tuple[int, float]:
        """Return the row count and mean label, excluding the given folds."""
        train_sums = (sums for fold, sums in self._sums.items() if fold not in folds)
        n_train, label_sum = map(sum, zip(*train_sums))
        if not n_train:
            fold_names = " and ".join(map(str, folds))
            raise ValueError(
                f"holding out fold {fold_names} leaves no labelled row to learn from"
            )
        return n_train, label_sum / n_train

    def cells_with_labels(self, min_partitions: int) -> DataFrame:
        """Return the cells in deterministic order, with one struct<fold, mean> per input row.

        Large cells are salted into multiple chunks to bound both array size and task size.
        """
        keys = list(map(column, self.input_cols))
        cell_size = F.expr(
            f"aggregate({PARTS}, 0L, (total, part) -> total + part.n_rows)"
        )
        salt_counts = self.cells.frame.select(
            *keys, F.ceil(cell_size / _LABELS_PER_PIECE).alias("_pieces")
        )
        hot_keys = Lookup.of(
            salt_counts.filter("_pieces > 1"), self.input_cols, match_nulls=True
        )
        salt = F.pmod(F.xxhash64(*map(column, self.rows.columns)), "_pieces").alias(
            "_piece"
        )
        part = F.struct(FOLD, column(self.label).cast("double").alias("mean"))
        n_tasks = max(
            min_partitions, math.ceil(self.totals_outside([])[0] / _LABELS_PER_TASK)
        )
        # groupBy reuses this partitioning. Its default partition count ignores the row count.
        salted_df = hot_keys.attach(self.rows).select(*keys, salt, part.alias("_part"))
        grouped = salted_df.repartition(n_tasks, *keys, "_piece").groupBy(
            *keys, "_piece"
        )
        cells_df = grouped.agg(F.sort_array(F.collect_list("_part")).alias(PARTS))
        return cells_df.sortWithinPartitions(*keys, "_piece").drop("_piece")

    @cached_property
    def _sums(self) -> dict[int, tuple[int, float]]:
        by_fold = self.cells.frame.select(F.inline(PARTS)).groupBy(FOLD)
        fold_sums = by_fold.agg(F.sum("n_rows"), F.expr("sum(n_rows * mean)")).collect()
        defaults = dict.fromkeys([NEVER_HELD_OUT, *self.folds], (0, 0.0))
        return defaults | {
            fold: (n_rows, label_sum) for fold, n_rows, label_sum in fold_sums
        }


class CellParts(NamedTuple):
    """Partial aggregates for a batch of cells, as arrays. `cell` holds each entry's cell index."""

    cell: np.ndarray
    fold: np.ndarray
    n_rows: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> CellParts:
        """Read partial aggregates from an Arrow batch. Entries without a count are single rows."""
        parts = batch[PARTS].flatten()
        defaults = {
            "n_rows": np.ones(len(parts), np.uint8),
            "scatter": np.zeros(len(parts)),
        }
        fields = {
            f.name: values.to_numpy() for f, values in zip(parts.type, parts.flatten())
        }
        return cls(batch[PARTS].value_parent_indices().to_numpy(), **defaults | fields)

    def inside(self, fold: int) -> CellParts:
        """Select the partial aggregates for the given fold."""
        return self._where(self.fold == fold)

    def outside(self, folds: Sequence[int]) -> CellParts:
        """Exclude the partial aggregates for the given folds."""
        return self._where(~np.isin(self.fold, folds))

    def per_cell(self, n_cells: int) -> list[np.ndarray]:
        """Return the row count and label sum for each cell."""
        stats = self.n_rows, self.n_rows * self.mean
        return [np.bincount(self.cell, stat, n_cells) for stat in stats]

    def _where(self, mask: np.ndarray) -> CellParts:
        return CellParts(*(field[mask] for field in self))


@dataclass(frozen=True)
class FoldTotals:
    """A fold's held-out row count, training row count and mean training label."""

    n_held_out: int
    n_fit: int
    fit_mean: float


def exclude_folds(cells: DataFrame, folds: Sequence[int], label_col: str) -> DataFrame:
    """Return the cells as weighted rows with a mean label, excluding the given folds."""
    train_parts = (
        f"filter({PARTS}, part -> part.fold NOT IN ({', '.join(map(str, folds))}))"
    )
    weight = f"aggregate({train_parts}, 0L, (total, part) -> total + part.n_rows)"
    label_sum = f"aggregate({train_parts}, 0D, (total, part) -> total + part.n_rows * part.mean)"
    weighted_df = cells.selectExpr("*", f"{weight} AS {WEIGHT}").filter(f"{WEIGHT} > 0")
    return weighted_df.selectExpr(
        "*", f"{label_sum} / {WEIGHT} AS {quoted(label_col)}"
    ).drop(PARTS)


def repartition_cells(
    cells: MaterializedTable, keys: Sequence[str], n_features: int
) -> DataFrame:
    """Repartition and sort the narrow cell table deterministically for heavier feature processing."""
    n_cores = cells.frame.sparkSession.sparkContext.defaultParallelism
    tasks_by_cores = min(n_cores, math.ceil(cells.n_rows / _MIN_CELLS_PER_TASK))
    tasks_by_size = math.ceil(cells.n_rows * n_features / _MAX_VALUES_PER_TASK)
    df = cells.frame.repartition(
        max(2, tasks_by_cores, tasks_by_size), *map(column, keys)
    )
    return df.sortWithinPartitions(*map(column, keys))
