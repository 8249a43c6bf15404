"""Group means with 95% confidence intervals, for bar charts with error bars."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.columns import column
from rooftree.functions.hashing import mix64
from rooftree.operators.levels import aggregate_non_null_levels
from rooftree.operators.relational import drop_null_rows

NORMAL_QUANTILE_95 = 1.96

# Inverse CDF table that maps 16 random bits to a Poisson(1) sample.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(n) for n in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(float)
_ROWS_PER_CHUNK = 256


def compute_mean_intervals(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the mean per group with a confidence interval of +/- 1.96 standard errors."""
    valid_df = drop_null_rows(df, [*group_cols, value_col])
    return valid_df.groupBy(*map(column, group_cols)).agg(
        *_confidence_interval_aggs(value_col)
    )


def compute_mean_intervals_per_column(
    df: DataFrame, columns: Sequence[str], value_col: str
) -> DataFrame:
    """Return `compute_mean_intervals` results grouped by each column separately, in one scan."""
    return aggregate_non_null_levels(
        drop_null_rows(df, [value_col]), columns, *_confidence_interval_aggs(value_col)
    )


def _confidence_interval_aggs(value_col: str) -> list[Column]:
    n_rows = F.count("*")
    mean = F.avg(column(value_col))
    stddev = F.stddev_samp(column(value_col))
    margin = stddev * NORMAL_QUANTILE_95 / F.sqrt(n_rows)
    return [
        n_rows.alias("n_rows"),
        mean.alias(f"mean_{value_col}"),
        stddev.alias(f"sd_{value_col}"),
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high"),
    ]


def compute_bootstrap_intervals(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    key_col: str,
    n_resamples: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Return the mean per group with a percentile bootstrap interval, `ci_low` to `ci_high`.

    Uses a Poisson bootstrap: a row's resample weights depend only on the seed and its `key_col`
    value, which must be unique. Each task computes partial sums for all resamples, so the table is
    read once and no input rows are shuffled. Null is treated as a regular grouping value.
    """
    group_key = F.struct(*map(column, group_cols))
    input_df = drop_null_rows(df, [value_col]).select(
        group_key.alias("group"),
        F.to_json(group_key).alias("name"),
        column(value_col).cast("double").alias("value"),
        F.xxhash64(F.lit(seed), column(key_col)).alias("draw"),
    )
    base_ddl = (
        input_df.select("group", "value")
        .withColumnRenamed("value", "low")
        .schema.toDDL()
    )
    sums_ddl = "sizes array<double>, amounts array<double>"
    partials_df = input_df.sortWithinPartitions("name").mapInArrow(
        partial(_resample, n_resamples), f"{base_ddl}, high double, {sums_ddl}"
    )
    exploded_sums = F.posexplode(F.arrays_zip("sizes", "amounts")).alias(
        "resample", "share"
    )
    range_aggs = F.min("low").alias("low"), F.max("high").alias("high")
    resamples = partials_df.select("group", "low", "high", exploded_sums).groupBy(
        "group", "resample"
    )
    # A resample of a small group can be empty, in which case its mean is null.
    mean = F.try_divide(F.sum("share.amounts"), F.sum("share.sizes"))
    resamples = resamples.agg(
        *range_aggs, F.sum("share.sizes").alias("size"), mean.alias("mean")
    )
    stats_df = resamples.groupBy("group").agg(
        *range_aggs,
        F.expr("bigint(min_by(size, resample)) AS n_rows"),
        F.expr("min_by(mean, resample) AS mean"),
        F.expr("sort_array(collect_list(mean) FILTER (WHERE resample > 0)) AS means"),
    )

    def get_percentile(fraction: float) -> Column:
        estimate = F.get("means", F.round((F.size("means") - 1) * fraction).cast("int"))
        return F.least(F.greatest(estimate, "low"), "high")

    ci_bounds = get_percentile(0.025).alias("ci_low"), get_percentile(0.975).alias(
        "ci_high"
    )
    return stats_df.select(
        "group.*", "n_rows", F.col("mean").alias(f"mean_{value_col}"), *ci_bounds
    )


def _resample(
    n_resamples: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the min, max and per-resample count and sum for each group in each batch.

    Resample 0 is the original, unweighted sample.
    """
    hash_offsets = mix64(np.arange(1, math.ceil(n_resamples / 4) + 1, dtype=np.uint64))
    for batch in batches:
        values = batch["value"].to_numpy()
        hashes = batch["draw"].to_numpy().view(np.uint64)
        group_starts = np.flatnonzero(
            np.diff(batch["name"].dictionary_encode().indices, prepend=-1)
        )
        sums = np.zeros((len(group_starts), 2, n_resamples + 1))
        for group_sums, start, end in zip(
            sums, group_starts, [*group_starts[1:], len(values)]
        ):
            for chunk_start in range(start, end, _ROWS_PER_CHUNK):
                chunk = slice(chunk_start, min(chunk_start + _ROWS_PER_CHUNK, end))
                weights = _POISSON_LOOKUP.take(
                    mix64(hashes[chunk, None] + hash_offsets).view(np.uint16)
                )
                terms = np.stack([np.ones_like(values[chunk]), values[chunk]])
                group_sums[:, 0] += terms.sum(axis=1)
                group_sums[:, 1:] += terms @ weights[:, :n_resamples]
        yield pa.record_batch(
            {
                "group": batch["group"].take(group_starts),
                "low": np.minimum.reduceat(values, group_starts),
                "high": np.maximum.reduceat(values, group_starts),
                "sizes": pa.array(list(sums[:, 0])),
                "amounts": pa.array(list(sums[:, 1])),
            }
        )
