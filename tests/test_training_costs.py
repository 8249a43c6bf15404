"""Tests that training keeps job count, data passes and data volume low as folds and trees grow."""

import os
import socket
import stat

import numpy as np
import pytest

from rooftree.learning import boosting, cells, grid
from rooftree.learning.boosting import BoostedTrees
from rooftree.learning.cells import FoldedRows
from rooftree.learning.features import ColumnFeatures, ScaledFeatures
from rooftree.learning.training import TrainingData
from rooftree.learning.validation import Experiment, cross_validate
from rooftree.operators.lookup import Lookup
from rooftree.operators.splits import Holdout, KFold
from rooftree.plans import submissions
from tests.support import get_query_plan


@pytest.fixture
def rows(spark):
    return spark.range(600).selectExpr(
        "id", "id % 7 AS a", "id % 4 AS b", "a * b + sin(id) AS y"
    )


@pytest.fixture
def grown(monkeypatch):
    """Record each task's cell count per model for every boosting round."""
    rounds = []
    original_grow_trees = boosting.grow_trees

    def spy_grow_trees(examples, grids, depth):
        cell_counts = examples.mapValues(lambda block: len(block[1]))
        rounds.append([dict(partition) for partition in cell_counts.glom().collect()])
        return original_grow_trees(examples, grids, depth)

    monkeypatch.setattr(boosting, "grow_trees", spy_grow_trees)
    return rounds


@pytest.fixture
def searches(monkeypatch):
    """Record max_bins for every split threshold search."""
    recorded_max_bins = []

    def spy_learn_grids(data, excluded_folds, max_bins):
        recorded_max_bins.append(max_bins)
        return grid.learn_grids(data, excluded_folds, max_bins)

    monkeypatch.setattr(boosting, "learn_grids", spy_learn_grids)
    return recorded_max_bins


def test_single_model_tasks_are_balanced(spark, grown, monkeypatch):
    monkeypatch.setattr(cells, "_MAX_VALUES_PER_TASK", 1000)
    monkeypatch.setattr(boosting, "_MAX_SLOTS_PER_TASK", 3000)
    df = spark.range(4000).selectExpr("id", "id AS x", "id % 9 AS y")
    cross_validate(df, "y", "id", BoostedTrees(depth=1, max_trees=1), Holdout())
    cell_counts = [task[0] for task in grown[0]]
    assert sum(cell_counts) == 3200 and max(cell_counts) < 1.3 * min(cell_counts)


def test_feature_importances_require_no_extra_data_pass(spark):
    df = spark.range(400).selectExpr(
        "id", "id % 2 AS a", "id div 2 % 2 AS b", "3 * a + b AS y"
    )
    result = cross_validate(df, "y", "id", BoostedTrees(depth=2, max_trees=3), KFold(2))
    (member,) = result.ensemble.members
    assert member.models.importances(data=None) == [pytest.approx({0: 0.9, 1: 0.1})] * 2


def test_held_out_prediction_lookup_has_one_row_per_cell(rows, monkeypatch):
    model = BoostedTrees(depth=2, max_trees=2, watch=["mape"])
    result = cross_validate(rows, "y", "id", model, KFold(5))
    expected = (
        result.fold_predictions()
        .filter("is_validation")
        .drop("is_validation")
        .collect()
    )
    lookup_sizes, original_attach = [], Lookup.attach

    def spy_attach(lookup, *args):
        lookup_sizes.append(lookup.table.count())
        return original_attach(lookup, *args)

    monkeypatch.setattr(Lookup, "attach", spy_attach)
    assert sorted(result.held_out_predictions().collect()) == sorted(expected)
    assert lookup_sizes == [7 * 4]


def test_small_one_hot_group_shares_grid_axis():
    one_hot = np.arange(3), np.arange(9), np.eye(3, 9)
    assert list(
        grid.SplitGrid(dict.fromkeys(range(3), np.array([0.5])), [one_hot]).starts
    ) == [0, 9]


def test_folds_with_separate_scalers_share_boosting_rounds(rows, grown):
    cross_validate(
        rows, "y", "id", BoostedTrees(depth=2, max_trees=3), KFold(3), "minmax"
    )
    assert len(grown) == 3
    assert {model_id for task in grown[0] for model_id in task} == {0, 1, 2}
    assert max(cell_count for task in grown[0] for cell_count in task.values()) < 7 * 4


def test_joint_nested_training_with_per_fold_features_matches_separate_training(
    rows, grown
):
    def fit_features(train_df, weight_col):
        return ScaledFeatures.learn(
            ColumnFeatures(["a", "b"]), "standard", train_df, weight_col
        )

    folded = FoldedRows.of(rows, ["a", "b"], "y", "id", KFold(3))
    model = BoostedTrees(depth=2, max_trees=2, nested=True)
    result = Experiment(folded, fit_features).run(model)
    assert len(grown) == 2 + 2
    for (fold, totals), member in zip(
        result.totals.items(), result.ensemble.members, strict=True
    ):
        (expected,) = model.fit_folds(
            TrainingData(folded, member.features, {fold: totals})
        ).boosters
        for field in ("feature", "threshold", "value"):
            assert member.models.boosters[0].trees[field] == pytest.approx(
                expected.trees[field]
            )


def test_scaled_submission_scans_test_listings_once(
    spark, awkward_dir, brief_boosting, tmp_path
):
    brief_boosting.max_trees = 1
    submission_df = submissions.scaled_submission(
        spark, awkward_dir, str(tmp_path), ["minmax"]
    )
    assert get_query_plan(submission_df).count("FileScan") == 1


def test_models_with_same_max_bins_share_threshold_search(rows, searches):
    folded = FoldedRows.of(rows, ["a", "b"], "y", "id", KFold(2))
    models = {
        f"depth {depth}": BoostedTrees(depth=depth, max_trees=1) for depth in (1, 2)
    }
    coarse_model = BoostedTrees(depth=1, max_trees=1, max_bins=2)
    Experiment(folded, ColumnFeatures(["a", "b"])).run_all(
        {**models, "coarse": coarse_model}
    )
    assert sorted(searches) == [2, 256]


def test_nested_folds_share_tasks_and_search_thresholds_once_per_fold(
    rows, grown, searches
):
    model = BoostedTrees(depth=1, max_trees=1, nested=True)
    cross_validate(rows, "y", "id", model, KFold(3), "minmax")
    assert len(searches) == 3
    assert [list(map(set, tasks)) for tasks in grown] == [[{0, 1, 2}] * 2] * 2
