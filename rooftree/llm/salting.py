"""Salted joins that attach group aggregates to rows without sending a hot key to a single task.

Each row is assigned one of 64 salts. During aggregation, each group records its salts in a bitmask,
and its aggregates are then replicated only to those salts. A single-row group is not replicated,
while a skewed group is joined in 64 parts, which adaptive query execution can split further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_SALTS = 64


def add_salt(rows: DataFrame, *hash_cols: str) -> DataFrame:
    """Add a `salt` column by hashing `hash_cols`, which should vary within a group."""
    return rows.withColumn("salt", F.pmod(F.xxhash64(*hash_cols), N_SALTS).cast("int"))


def salt_bitmask() -> Column:
    """Return the `salts` aggregate, a bitmask of the salts present in the group."""
    return F.expr("bit_or(shiftleft(1L, salt)) AS salts")


def replicate_per_salt(groups: DataFrame) -> DataFrame:
    """Replicate each row for every `salt` in its `salts` bitmask, for use in a shuffle join.

    The merge hint prevents a broadcast, which Spark would choose based on the pre-explode size.
    """
    present_salts = F.expr(
        f"filter(sequence(0, {N_SALTS - 1}), bit -> getbit(salts, bit) = 1)"
    )
    single_salt = F.expr("array(bit_count(shiftrightunsigned(salts, 1) - 1) + 1)")
    # Fast path: most groups have a single salt, which can be found without testing every bit.
    salt_values = F.when(
        F.expr("bit_count(salts) = 1 AND salts != 1"), single_salt
    ).otherwise(present_salts)
    return groups.withColumn("salt", F.explode(salt_values)).hint("merge")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Join group aggregates onto salted rows, dropping groups that do not satisfy `having`."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = rows.groupBy(*keys).agg(*agg_exprs, salt_bitmask())
    return rows.join(
        replicate_per_salt(groups if having is None else groups.filter(having)),
        [*keys, "salt"],
    )
