"""Binned counts and density estimates for histograms, scatter plots and violin plots."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.columns import ColumnOrName, column, is_finite
from rooftree.operators.lookup import Lookup
from rooftree.operators.quantiles import RankedValues, exact_quantiles
from rooftree.operators.relational import drop_null_rows

# Values in the same bin share one kernel. The resulting error is under 0.8% of the peak density.
KERNEL_BINS_PER_BANDWIDTH = 32
# The density grid extends this many bandwidths beyond the minimum and maximum values.
GRID_MARGIN = 2


def compute_histograms(df: DataFrame, series: Mapping[str, ColumnOrName]) -> DataFrame:
    """Bin each series between its min and max, and return the row count of each non-empty bin.

    The number of bins is the larger of the Sturges and Freedman-Diaconis estimates. A constant
    series gets one bin of width 1.
    """
    quantiles = exact_quantiles(df, series, (0, 0.25, 0.75, 1))
    ranges = [
        (values.quantile(0) or 0.0, values.quantile(1) or 0.0)
        for values in quantiles.values()
    ]
    bins_per_series = [_automatic_bin_count(values) for values in quantiles.values()]
    bin_indices = [
        F.when(is_finite(value), _bin_index(column(value), low, high, n_bins))
        for value, (low, high), n_bins in zip(series.values(), ranges, bins_per_series)
    ]
    counts_df = (
        df.select(F.posexplode(F.array(*bin_indices)).alias("series_no", "bin_no"))
        .filter("bin_no IS NOT NULL")
        .groupBy("series_no", "bin_no")
        .agg(F.count("*").alias("n_rows"))
    )

    def get_series_value(values: list) -> Column:
        return F.lit(values)[F.col("series_no")]

    start = get_series_value([low if low < high else low - 0.5 for low, high in ranges])
    span = get_series_value([high - low or 1.0 for low, high in ranges])
    n_bins = get_series_value(bins_per_series).cast("bigint")
    return counts_df.select(
        get_series_value(list(series)).alias("series"),
        "bin_no",
        n_bins.alias("n_bins"),
        (start + F.col("bin_no") * span / n_bins).alias("bin_low"),
        (start + (F.col("bin_no") + 1) * span / n_bins).alias("bin_high"),
        "n_rows",
    )


def _automatic_bin_count(values: RankedValues) -> int:
    if values.quantile(0) == values.quantile(1):
        return 1
    span = values.quantile(1) - values.quantile(0)
    iqr = values.quantile(0.75) - values.quantile(0.25)
    sturges_bins = math.ceil(math.log2(values.count) + 1)
    if not iqr:
        return sturges_bins
    return max(sturges_bins, math.ceil(span * values.count ** (1 / 3) / (2 * iqr)))


def _bin_index(value: Column, low: float, high: float, n_bins: int) -> Column:
    """Return the zero-based equal-width bin index. The last bin includes the upper bound."""
    if low == high:
        return F.lit(0).cast("bigint")
    return F.least(F.floor((value - low) / (high - low) * n_bins), F.lit(n_bins - 1))


def compute_histogram_2d(
    df: DataFrame, x: str, y: str, group_cols: Sequence[str] = (), n_bins: int = 50
) -> DataFrame:
    """Count rows per group and non-empty cell, on a shared grid that spans all points."""
    valid_df = drop_null_rows(df, [*group_cols, x, y])
    axes = {"x": column(x).cast("double"), "y": column(y).cast("double")}
    ranges = valid_df.agg(
        *(F.array(F.min(value), F.max(value)) for value in axes.values())
    ).first()
    bin_indices, bin_edges = [], []
    for (axis, value), bounds in zip(axes.items(), ranges):
        low, high = (bound or 0.0 for bound in bounds)
        bin_indices.append(
            _bin_index(value, low, high, n_bins).cast("int").alias(f"{axis}_bin")
        )
        bin_edges.append(
            (F.col(f"{axis}_bin") * (high - low) / n_bins + low).alias(f"{axis}_low")
        )
    counts_df = valid_df.groupBy(*map(column, group_cols), *bin_indices).agg(
        F.count("*").alias("n_rows")
    )
    return counts_df.select(
        *map(column, group_cols), "x_bin", "y_bin", *bin_edges, "n_rows"
    )


def estimate_densities(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n_points: int = 100
) -> DataFrame:
    """Estimate each group's Gaussian kernel density on a grid, using Scott's bandwidth rule.

    Values are pre-aggregated into narrow bins with a count and mean, so kernels are evaluated per
    bin rather than per row. Groups with fewer than two distinct values are omitted.
    """
    keys = list(map(column, group_cols))
    value = column(value_col).cast("double")
    valid_df = drop_null_rows(df, [*group_cols, value_col])
    bandwidth = F.stddev_samp(value) * F.pow(F.count("*"), -1 / 5)
    start = F.min(value) - bandwidth * GRID_MARGIN
    end = F.max(value) + bandwidth * GRID_MARGIN
    grids_df = valid_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.when(F.min(value) < F.max(value), bandwidth).alias("bandwidth"),
        start.alias("_start"),
        ((end - start) / (n_points - 1)).alias("_step"),
    )
    indexed_df = grids_df.filter("bandwidth > 0").withColumn(
        "_group", F.monotonically_increasing_id()
    )
    grid_lookup = Lookup.of(indexed_df, group_cols)

    # From here on, positions are measured in bandwidths from the start of the grid.
    position = (value - F.col("_start")) / F.col("bandwidth")
    kernels_df = (
        grid_lookup.attach(valid_df, "inner")
        .withColumn("_stride", F.col("_step") / F.col("bandwidth"))
        .groupBy("_group", "_stride", F.floor(position * KERNEL_BINS_PER_BANDWIDTH))
        .agg(F.count("*").alias("_mass"), F.avg(position).alias("_centre"))
    )
    distance = F.col("point_no") * F.col("_stride") - F.col("_centre")
    kernel_sums_df = (
        kernels_df.selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS point_no")
        .groupBy("_group", "point_no")
        .agg(F.sum(F.col("_mass") * F.exp(distance * distance / -2)).alias("_height"))
    )
    return (
        Lookup(grid_lookup.table, ["_group"], grid_lookup.n_bytes)
        .attach(kernel_sums_df)
        .select(
            *keys,
            "point_no",
            "n_rows",
            "bandwidth",
            F.expr("_start + point_no * _step").alias(f"grid_{value_col}"),
            F.expr("_height / (n_rows * bandwidth * sqrt(2 * pi())) AS density"),
        )
    )
