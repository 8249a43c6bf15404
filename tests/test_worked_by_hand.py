"""Tests that compare job output with hand-computed results on small synthetic tables."""

import math
from datetime import datetime

import pytest

from rooftree.plans import experiment_logs, exploration, feature_tables
from tests.handmade import write_tables

START = datetime(2025, 1, 1)
TABLES = {
    # Price quartiles are 20, 30 and 40, so the IQR outlier bounds are -10 and 70.
    "housing_train": [
        (1, "A", "Flat", 1.0, 5.0, 2.0, 10.0),
        (2, "A", "Flat", 2.0, 4.0, 2.0, 20.0),
        (3, "B", "Flat", 3.0, 3.0, None, 30.0),
        (4, "B", "Villa", 4.0, 2.0, None, 40.0),
        (5, None, "Villa", 5.0, None, None, 110.0),
    ],
    "model_runs": [
        (1, START, "fast_boost", "baseline", "KFold", 2, 2, "rmse"),
        (2, START, "slow_boost", "baseline", "train_test_split", 1, None, "rmse"),
        (3, START, "forest", "baseline", "KFold", 2, None, None),
    ],
    "past_predictions": [
        (1, 1, 1, "valid", "A", 10.0, 11.0),
        (1, 1, 2, "valid", "A", 10.0, 3.0),
        (1, 1, 2, "valid", "A", 10.0, 3.0),
        (1, 2, 3, "valid", "A", 10.0, 11.0),
        (2, 1, 1, "valid", "A", 10.0, 12.0),
        (3, 1, 1, "valid", "A", 10.0, 10.0),
        (1, 1, 8, "test", "A", None, 4.0),
        (1, 1, 8, "test", "A", None, 4.0),
        (1, 2, 8, "test", "A", None, -1.0),
        (1, 1, 9, "test", "A", None, math.nan),
    ],
    "eval_curves": [
        (run_id, 1, iteration, "rmse", score)
        for run_id in (1, 2, 2)
        for iteration, score in enumerate([5.0, 4.0, 4.0, 4.5, 1.0], start=1)
    ],
    "fold_importances": [
        (1, 1, "a", 6.0),
        (1, 1, "b", 2.0),
        (1, 2, "a", 2.0),
        (2, 1, "a", 0.0),
        (2, 1, "b", 300.0),
    ],
}


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by-hand"), TABLES)

    def run_job(job, condition="true"):
        rows = sorted(job(spark, data_dir).filter(condition).collect())
        return [pytest.approx(tuple(row)) for row in rows]

    return run_job


def test_early_stopping_ignores_improvement_after_stop(rows_of):
    actual = rows_of(experiment_logs.early_stopping)
    assert actual == [(1, 1, 2, 4, 4, True), (2, 1, 5, 1, 5, False)]


def test_leaderboard_averages_folds_and_leaves_incomplete_runs_unranked(rows_of):
    assert rows_of(experiment_logs.run_leaderboard) == [
        (1, "fast_boost", "baseline", 2, 3, math.sqrt(17), True, 2),
        (2, "slow_boost", "baseline", 1, 2, 2, True, 1),
        (3, "forest", "baseline", 1, 0, 0, False, None),
    ]


def test_top_features_treats_missing_fold_importance_as_zero(rows_of):
    assert rows_of(experiment_logs.top_features, "run_id = 1") == [
        (1, "bottom", 1, "b", 1),
        (1, "bottom", 2, "a", 4),
        (1, "top", 1, "a", 4),
        (1, "top", 2, "b", 1),
    ]


def test_weak_features_normalizes_importances_per_run(rows_of):
    assert rows_of(experiment_logs.weak_features) == [
        ("a", 2, 1, 0.4, 0.8),
        ("b", 2, 0, 0.6, 1),
    ]


def test_ensemble_submission_deduplicates_predictions(rows_of):
    assert rows_of(experiment_logs.ensemble_submission) == [
        (1, 8, 2, 1.5),
        (1, 9, 0, None),
    ]


def test_histogram_uses_finer_of_two_binning_rules(rows_of):
    assert rows_of(
        exploration.price_histogram, "cohort IN ('loc_missing', 'title_present')"
    ) == [
        ("loc_missing", 0, 1, 109.5, 110.5, 1),
        ("title_present", 0, 5, 10, 30, 2),
        ("title_present", 1, 5, 30, 50, 2),
        ("title_present", 4, 5, 90, 110, 1),
    ]


def test_box_plot_summary_and_outliers(rows_of):
    assert rows_of(exploration.box_summary, "column_name IN ('bathroom', 'price')") == [
        ("bathroom", 4, 2.75, 3.5, 4.25, 2, 5, 0),
        ("price", 5, 20, 30, 40, 10, 40, 1),
    ]
    assert rows_of(exploration.box_outliers) == [(5, "price", 110, "high", 70)]


def test_scatter_bins_assigns_maximum_to_last_bin(rows_of):
    assert rows_of(exploration.scatter_bins, "title = 'Villa'") == [
        ("Villa", 37, 15, 3.96, 40, 1),
        ("Villa", 49, 49, 4.92, 108, 1),
    ]


def test_correlations_use_pairwise_complete_rows(rows_of):
    assert rows_of(exploration.correlation_matrix, "column_b = 'price'") == [
        ("bathroom", "price", 4, -1),
        ("bedroom", "price", 5, 220 / math.sqrt(10 * 6280)),
        ("parking_space", "price", 2, None),
        ("price", "price", 5, 1),
    ]
    feature_filter = "feature IN ('bathroom', 'bedroom_check')"
    assert rows_of(feature_tables.feature_correlations, feature_filter) == [
        ("bathroom", 4, -1),
        ("bedroom_check", 5, 54 / math.sqrt(1.2 * 6280)),
    ]
