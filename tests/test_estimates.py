"""Compare the approximate profiling jobs with exact computations on the same rows."""

import math

import numpy as np
import pytest

from rooftree.plans import encodings, exploration
from rooftree.plans.listings import (
    INPUT_COLS,
    read_labeled_listings,
    read_all_listings,
    with_pair,
)
from rooftree.profiling.distributions import estimate_densities
from rooftree.profiling.means import compute_bootstrap_intervals


@pytest.fixture(params=["medium_dir", "awkward_dir", "constant_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_prices_by_group(spark, data_dir, group_cols):
    listings = read_labeled_listings(spark, data_dir).toPandas()
    return {
        key: group["price"].to_numpy() for key, group in listings.groupby(group_cols)
    }


def exact_density(values, grid, bandwidth):
    distances = (grid[:, None] - values) / bandwidth
    return np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * math.sqrt(2 * math.pi)
    )


def test_grouped_density_matches_exact_kde(spark, data_dir):
    groups = collect_prices_by_group(spark, data_dir, ["title", "bedroom"])
    actual = (
        exploration.grouped_density(spark, data_dir).toPandas().sort_values("point_no")
    )
    curves = dict(iter(actual.groupby(["title", "bedroom"])))
    assert set(curves) == {
        key for key, prices in groups.items() if len(set(prices)) > 1
    }
    for key, curve in curves.items():
        prices = groups[key]
        bandwidth = prices.std(ddof=1) * len(prices) ** -0.2
        grid = np.linspace(
            prices.min() - 2 * bandwidth, prices.max() + 2 * bandwidth, 100
        )
        exact = exact_density(prices, grid, bandwidth)
        assert set(curve["n_rows"]) == {len(prices)}
        assert np.allclose(curve["bandwidth"], bandwidth) and np.allclose(
            curve["grid_price"], grid
        )
        assert np.abs(curve["density"] - exact).max() <= 0.001 * exact.max()


def test_density_is_within_tolerance_when_outlier_coarsens_grid(spark):
    df = spark.range(50_000).selectExpr("1 AS g", "if(id = 0, 2000, randn(5)) AS x")
    curve = estimate_densities(df, ["g"], "x").toPandas()
    values = df.toPandas()["x"].to_numpy()
    exact = exact_density(values, curve["grid_x"].to_numpy(), curve["bandwidth"][0])
    assert np.abs(curve["density"] - exact).max() <= 0.008 * exact.max()


def test_approximate_quartiles(spark, data_dir):
    groups = collect_prices_by_group(spark, data_dir, "loc")
    rows = exploration.price_quartiles_approx(spark, data_dir).collect()
    assert sorted(row.loc for row in rows) == sorted(groups)
    for loc, n_rows, min_price, *quartiles, max_price in rows:
        prices = groups[loc]
        assert (n_rows, min_price, max_price) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (prices < estimate).sum() <= (quantile + 0.001) * n_rows + 1
            assert (prices <= estimate).sum() >= (quantile - 0.001) * n_rows - 1


def test_bootstrap_intervals_match_row_resampling(spark, data_dir):
    groups = collect_prices_by_group(spark, data_dir, "title")
    rows = exploration.mean_bootstrap_interval(spark, data_dir).collect()
    assert sorted(row.title for row in rows) == sorted(groups)
    for title, n_rows, mean, low, high in rows:
        prices = groups[title]
        assert (n_rows, mean) == (len(prices), pytest.approx(prices.mean()))
        assert prices.min() <= low <= high <= prices.max()
        if n_rows >= 50:
            means = np.random.default_rng(0).choice(prices, (2000, n_rows)).mean(axis=1)
            expected = np.percentile(means, [2.5, 97.5])
            assert [low, high] == pytest.approx(expected, abs=0.4 * means.std())


def test_bootstrap_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(100_000).selectExpr("id", "1 AS g", "id * id % 1000 AS x")
    baseline, repartitioned, reseeded = (
        compute_bootstrap_intervals(input_df, ["g"], "x", "id", seed=seed).first()
        for input_df, seed in [(df, 1), (df.repartition(5), 1), (df, 2)]
    )
    assert baseline == repartitioned != reseeded
    std_error = df.toPandas()["x"].std() / math.sqrt(100_000)
    assert baseline.ci_high - baseline.ci_low == pytest.approx(
        2 * 1.96 * std_error, rel=0.1
    )


def test_two_row_interval_spans_both_values_regardless_of_keys(spark):
    df = spark.range(250).selectExpr(
        "id", "id % 125 AS g", "if(id < 125, 1e6, 9e6) AS price"
    )
    for row in compute_bootstrap_intervals(df, ["g"], "price", "id").collect():
        assert row[1:] == pytest.approx((2, 5e6, 1e6, 9e6), rel=1e-12)


def test_bar_chart_intervals_cover_each_room_count_and_loc_title_pair(spark, data_dir):
    groups = {
        (name, level, None, None): prices
        for name in INPUT_COLS[2:]
        for level, prices in collect_prices_by_group(spark, data_dir, name).items()
    }
    pairs = collect_prices_by_group(spark, data_dir, ["loc", "title"])
    groups |= {("loc_title", None, *pair): prices for pair, prices in pairs.items()}
    rows = exploration.bar_chart_intervals(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for *group_key, n_rows, mean, low, high in rows:
        prices = groups[tuple(group_key)]
        assert (n_rows, mean) == (len(prices), pytest.approx(prices.mean()))
        assert prices.min() <= low <= high <= prices.max()
        if n_rows <= 2:
            assert (low, high) == pytest.approx((prices.min(), prices.max()), rel=1e-12)
        if n_rows >= 200:
            std_error = prices.std(ddof=1) / math.sqrt(n_rows)
            assert (mean - low, high - mean) == pytest.approx(
                (1.96 * std_error,) * 2, abs=0.7 * std_error
            )


def test_approximate_distinct_counts(spark, data_dir):
    listings = with_pair(read_all_listings(spark, data_dir)).toPandas()
    rows = encodings.level_counts_approx(spark, data_dir).collect()
    assert [row.subject for row in rows] == [*INPUT_COLS, "pair", "all_five"]
    for subject, n_values, n_levels in rows:
        non_null = listings[
            list(INPUT_COLS) if subject == "all_five" else [subject]
        ].dropna()
        assert n_values == len(non_null)
        assert n_levels == pytest.approx(len(non_null.drop_duplicates()), rel=0.02)


def test_exploration_report_writes_all_sections(spark, awkward_dir, tmp_path):
    exploration.exploration_report(spark, awkward_dir, str(tmp_path))
    counts = {
        path.stem: spark.read.parquet(str(path)).count() for path in tmp_path.iterdir()
    }
    assert (counts["preview"], counts["missing_values"], counts["cohorts"]) == (5, 7, 5)
    assert (
        counts["report"] == 7 + 5 + counts["mean_prices"]
        and counts["price_histograms"] > 0
    )
