"""Train/validation splits that assign each row to a fold.

Fold boundaries are computed as exact order statistics of the key. The `fold` column is then a
deterministic expression: it needs no shuffle, and a retried task assigns the same folds. Fold
sizes are exact if the key is unique. Rows with the same key are assigned to the same fold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.columns import column
from rooftree.operators.ordering import number_rows
from rooftree.operators.quantiles import order_statistics

FOLD = "fold"
# Fold number for rows that are always in the training set.
NEVER_HELD_OUT = 0


@dataclass(frozen=True)
class KFold:
    """Consecutive, unshuffled folds by ascending key. The first (n mod k) get one extra row."""

    n_folds: int = 5

    def __post_init__(self) -> None:
        if self.n_folds < 2:
            raise ValueError(
                f"cross-validation needs at least two folds, not {self.n_folds}"
            )

    @property
    def folds(self) -> list[int]:
        """The validation fold numbers, starting at 1."""
        return list(range(1, self.n_folds + 1))

    def assign(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add the `fold` column. The key must be numeric."""
        key_stats = order_statistics(df, {key_col: key_col}, self._later_starts)[
            key_col
        ]
        boundaries = [
            key_stats.at[start] for start in self._later_starts(key_stats.count)
        ]
        return df.withColumn(FOLD, _bisect_fold(column(key_col), boundaries))

    def number(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add the `row_no` and `fold` columns. Requires a sort, but supports any key type."""
        numbered = number_rows(df, [key_col], "row_no")
        boundaries = [start + 1 for start in self._later_starts(numbered.n_rows)]
        return numbered.frame.withColumn(
            FOLD, _bisect_fold(F.col("row_no"), boundaries)
        )

    def _later_starts(self, n_rows: int) -> list[int]:
        """Return the 0-based start offset of every fold except the first."""
        if n_rows < self.n_folds:
            raise ValueError(f"cannot cut {n_rows} rows into {self.n_folds} folds")
        fold_size, remainder = divmod(n_rows, self.n_folds)
        return [i * fold_size + min(i, remainder) for i in range(1, self.n_folds)]


def _bisect_fold(value: Column, boundaries: list, first_fold: int = 1) -> Column:
    """Find a value's fold by binary search. Each boundary is a fold's inclusive lower bound."""
    if not boundaries:
        return F.lit(first_fold)
    mid = len(boundaries) // 2
    left = _bisect_fold(value, boundaries[:mid], first_fold)
    right = _bisect_fold(value, boundaries[mid + 1 :], first_fold + mid + 1)
    return F.when(value < boundaries[mid], left).otherwise(right)


@dataclass(frozen=True)
class Holdout:
    """One validation fold of exactly ceil(share * n) rows, determined only by the keys and seed."""

    share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.share < 1:
            raise ValueError(
                f"the held-out share must lie between 0 and 1, not {self.share}"
            )

    @property
    def folds(self) -> list[int]:
        """The single validation fold."""
        return [1]

    def assign(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add the `fold` column, set to 1 for validation rows."""
        # The hash is collision-free for 64-bit keys, so distinct keys never tie at the threshold.
        key_hash = F.xxhash64(F.lit(self.seed), column(key_col))
        fraction = Fraction(str(self.share))
        hash_stats = order_statistics(
            df, {key_col: key_hash}, lambda n: [math.ceil(n * fraction) - 1]
        )[key_col]
        threshold = max(hash_stats.at.values(), default=0)
        return df.withColumn(
            FOLD, F.when(key_hash <= threshold, 1).otherwise(NEVER_HELD_OUT)
        )


@dataclass(frozen=True)
class NoHoldout:
    """One empty validation fold, for training a model on all rows."""

    @property
    def folds(self) -> list[int]:
        """The single, empty validation fold."""
        return [1]

    def assign(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add the `fold` column, assigning every row to the training set."""
        return df.withColumn(FOLD, F.lit(NEVER_HELD_OUT))


Split = KFold | Holdout | NoHoldout


def split_from_name(method: str, n_folds: int = 5, seed: int = 42) -> Split:
    """Build a split by case-insensitive name: `kfold` or `holdout` (alias `train_test_split`)."""
    if method.lower() == "kfold":
        return KFold(n_folds)
    if method.lower() in ("holdout", "train_test_split"):
        return Holdout(seed=seed)
    raise ValueError(f"unknown split method {method!r}; choose kfold or holdout")
