"""Exact order statistics and quantiles, computed without sorting or shuffling the values.

Spark's exact `percentile` collects every distinct value of a group in a single task. Here each
pass only builds a histogram, and the next pass refines the few bins that contain a requested
rank. Each pass narrows the search by up to about 2,000x, and ties add no cost.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.columns import ColumnOrName, column, is_finite
from rooftree.operators.lookup import Lookup
from rooftree.workspace import create_local_df

BINS_PER_PASS = 2048
# The value range is unknown on the first pass, so it uses log-scale bins to cover any magnitude.
BINS_PER_LOG_UNIT = 64

_MAX_SCAN_FILTERS = 32


@dataclass(frozen=True)
class RankedValues:
    """The number of finite values in a series, and the values at the requested 0-based ranks."""

    count: int
    at: dict[int, float]

    def quantile(self, probability: float) -> float | None:
        """Interpolate linearly at position `probability * (count - 1)`; return None if empty."""
        if not self.count:
            return None
        position = probability * (self.count - 1)
        lower = self.at[math.floor(position)]
        upper = self.at[math.ceil(position)]
        return lower + (upper - lower) * (position - math.floor(position))


class _Bin(NamedTuple):
    """A histogram bin of one series, spanning values `low` to `high` and ranks `first` to `last`."""

    series: int
    first: int
    last: int
    low: float
    high: float

    def holds(self, rank: int) -> bool:
        return self.first <= rank <= self.last

    @property
    def part_width(self) -> float | None:
        """The sub-bin width for the next pass, or None to group by exact value."""
        size = self.last - self.first + 1
        width = (float(self.high) - float(self.low)) / min(
            BINS_PER_PASS, math.isqrt(size)
        )
        return width if size > BINS_PER_PASS and width > 0 else None


def exact_quantiles(
    df: DataFrame, series: Mapping[str, ColumnOrName], probabilities: Sequence[float]
) -> dict[str, RankedValues]:
    """Compute the order statistics `RankedValues.quantile` needs for the given probabilities."""

    def get_bounding_ranks(count: int) -> list[int]:
        positions = [probability * (count - 1) for probability in probabilities]
        return [*map(math.floor, positions), *map(math.ceil, positions)]

    double_cols = {name: column(col).cast("double") for name, col in series.items()}
    return order_statistics(df, double_cols, get_bounding_ranks)


def order_statistics(
    df: DataFrame,
    series: Mapping[str, ColumnOrName],
    get_ranks: Callable[[int], Iterable[int]],
) -> dict[str, RankedValues]:
    """Find the values at the requested ranks of several numeric series, using shared scans.

    `get_ranks` takes the number of values in a non-empty series and returns the ranks to find.
    """
    columns = dict(enumerate(map(column, series.values())))
    values_df = _unpivot_series(df, columns).filter(is_finite("value"))
    data_type = values_df.schema["value"].dataType.simpleString()
    log_bin = F.expr(
        f"floor(signum(value) * log1p(abs(double(value))) * {BINS_PER_LOG_UNIT})"
    )
    bins = _count_bins(values_df.withColumn("first", F.lit(0)), log_bin)

    counts = {bin_.series: bin_.last + 1 for bin_ in bins}
    target_ranks = {
        series_id: set(get_ranks(count)) for series_id, count in counts.items()
    }
    resolved: dict[int, dict[int, float]] = defaultdict(dict)
    while bins:
        pending_bins = set()
        for bin_ in bins:
            for rank in filter(bin_.holds, target_ranks[bin_.series]):
                if rank == bin_.last:
                    resolved[bin_.series][rank] = bin_.high
                elif rank == bin_.first or bin_.low == bin_.high:
                    resolved[bin_.series][rank] = bin_.low
                else:
                    pending_bins.add(bin_)
        bins = (
            _subdivide(df, columns, data_type, sorted(pending_bins))
            if pending_bins
            else []
        )
    return {
        name: RankedValues(counts.get(i, 0), resolved[i])
        for i, name in enumerate(series)
    }


def _unpivot_series(df: DataFrame, columns: Mapping[int, Column]) -> DataFrame:
    entries = [
        F.struct(F.lit(i).alias("series"), c.alias("value")) for i, c in columns.items()
    ]
    return df.select(F.inline(F.array(*entries)))


def _subdivide(
    df: DataFrame, columns: Mapping[int, Column], kind: str, bins: Sequence[_Bin]
) -> list[_Bin]:
    """Split each bin into equal-width sub-bins, or into distinct values once it is small enough."""
    if len(bins) <= _MAX_SCAN_FILTERS:
        # Predicate pushdown skips whole row groups; most other rows are dropped right after the scan.
        predicates = [
            columns[bin_.series].between(bin_.low, bin_.high) for bin_ in bins
        ]
        df = df.filter(reduce(operator.or_, predicates))
    values_df = _unpivot_series(
        df, {bin_.series: columns[bin_.series].cast(kind) for bin_ in bins}
    )
    rows = [
        (bin_.series, bin_.first, bin_.low, bin_.high, bin_.part_width) for bin_ in bins
    ]
    schema = f"series int, first bigint, low {kind}, high {kind}, width double"
    bounds = Lookup(
        create_local_df(df.sparkSession, rows, schema),
        ["series"],
        n_bytes=56 * len(rows),
    )
    in_range_df = bounds.attach(values_df, "inner").filter(
        "value >= low AND value <= high"
    )
    sub_bin = F.expr("floor((double(value) - double(low)) / width)")
    return _count_bins(
        in_range_df, sub_bin, F.expr("CASE WHEN width IS NULL THEN value END")
    )


def _count_bins(values_df: DataFrame, *bin_keys: Column) -> list[_Bin]:
    """Count the values per bin and compute each bin's rank range."""
    histogram_df = values_df.groupBy("series", "first", *bin_keys).agg(
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("count(1) AS size"),
    )
    rows = histogram_df.select("series", "first", "low", "high", "size").collect()
    bins, offsets = [], defaultdict(int)
    for series_id, parent_first_rank, low, high, size in sorted(rows):
        first_rank = parent_first_rank + offsets[series_id, parent_first_rank]
        bins.append(_Bin(series_id, first_rank, first_rank + size - 1, low, high))
        offsets[series_id, parent_first_rank] += size
    return bins
