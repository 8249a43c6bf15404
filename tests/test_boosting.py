"""Test gradient boosting against a row-level reference that uses exhaustive split search."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rooftree.learning.boosting import BoostedTrees
from rooftree.learning.cells import FoldedRows
from rooftree.learning.curves import find_early_stop
from rooftree.learning.features import ColumnFeatures
from rooftree.learning.validation import Experiment, cross_validate
from rooftree.operators.lookup import Lookup
from rooftree.operators.splits import Holdout, KFold, NoHoldout

FEATURES = ["a", "b", "c", "a_again", "a_is_two"]
SETTINGS = BoostedTrees(depth=3, learning_rate=0.5, max_trees=30, patience=3)


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({name: rng.integers(0, 7, 600).astype(float) for name in "abc"})
    pdf.loc[::3, ["a", "b", "c"]] = [2.0, 1.0, 5.0]
    pdf.loc[::11, "b"] = np.nan
    pdf["a_again"], pdf["a_is_two"] = pdf["a"] * 5 % 7, (pdf["a"] == 2) * 1.0
    signal = pdf["a_again"] * pdf["b"].fillna(9) + 3 * pdf["c"]
    return pdf.assign(id=range(600), y=signal + rng.normal(0, 6, 600))


def fit_reference_tree(x, residuals, is_train, depth):
    """Fit a tree by exhaustive split search on the training rows and return every row's leaf value."""

    def score(mask):
        return residuals[mask].sum() ** 2 / mask.sum()

    best_score, best_split = score(is_train), None
    for values in x.T if depth else []:
        for threshold in np.unique(values[is_train]):
            is_left = values <= threshold
            child_masks = [is_train & is_left, is_train & ~is_left]
            if all(map(np.any, child_masks)):
                if (split_score := sum(map(score, child_masks))) > best_score * (
                    1 + 1e-11
                ):
                    best_score, best_split = split_score, is_left
    leaf_values = np.full(len(x), residuals[is_train].sum() / is_train.sum())
    for mask in [] if best_split is None else [best_split, ~best_split]:
        leaf_values[mask] = fit_reference_tree(
            x[mask], residuals[mask], is_train[mask], depth - 1
        )
    return leaf_values


def root_mean_square(errors, actual):
    return np.sqrt(np.mean(errors**2))


def mean_share(errors, actual):
    return np.abs(errors / actual).mean()


def fit_reference_booster(pdf, is_train, settings, metric=root_mean_square):
    """Return the predictions at the best iteration and the validation error per iteration."""
    x = pdf[FEATURES].fillna(-np.inf).to_numpy()
    y = pdf["y"].to_numpy()
    staged_predictions = [np.full(len(y), y[is_train].mean())]
    curve = []
    while len(curve) < settings.max_trees:
        leaf_values = fit_reference_tree(
            x, y - staged_predictions[-1], is_train, settings.depth
        )
        staged_predictions.append(
            staged_predictions[-1] + settings.learning_rate * leaf_values
        )
        curve.append(metric((y - staged_predictions[-1])[~is_train], y[~is_train]))
        if len(curve) - 1 - np.argmin(curve) >= settings.patience:
            break
    return staged_predictions[np.argmin(curve) + 1], curve


def test_cell_level_boosting_matches_row_level_reference(spark, configure, table):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 70})
    cv_result = cross_validate(
        spark.createDataFrame(table), "y", "id", SETTINGS, KFold(3)
    )
    predictions = cv_result.fold_predictions().toPandas().sort_values("id")
    curves = cv_result.curves().toPandas().sort_values("iteration")
    errors = {row.fold: row for row in cv_result.fold_errors().collect()}

    for fold in (1, 2, 3):
        is_train = (table["id"] // 200 + 1 != fold).to_numpy()
        expected, curve = fit_reference_booster(table, is_train, SETTINGS)
        assert 2 * SETTINGS.patience < len(curve) < SETTINGS.max_trees
        fold_predictions = predictions[predictions["fold"] == fold]
        fold_curve = curves[curves["fold"] == fold]
        assert fold_predictions["prediction"].to_numpy() == pytest.approx(expected)
        assert list(fold_predictions["is_validation"]) == list(~is_train)
        assert list(fold_curve["rmse"]) == pytest.approx(curve)
        assert list(fold_curve["is_best"]) == [value == min(curve) for value in curve]

        y_valid = table["y"][~is_train]
        naive_rmse = np.sqrt(np.mean((y_valid - table["y"][is_train].mean()) ** 2))
        mae = np.abs(y_valid - expected[~is_train]).mean()
        assert errors[fold][1:5] == pytest.approx((200, min(curve), mae, naive_rmse))

    score = cv_result.score()
    assert score.cv_rmse == pytest.approx(errors[1].cv_rmse)
    assert score.cv_rmse == pytest.approx(
        np.mean([row.rmse for row in errors.values()])
    )
    assert score.naive_rmse == pytest.approx(
        np.mean([row.naive_rmse for row in errors.values()])
    )


def test_early_stopping_on_mape(spark, table):
    settings = replace(SETTINGS, watch=["mape"], track=["huber_09"])
    cv_result = cross_validate(
        spark.createDataFrame(table), "y", "id", settings, KFold(2)
    )
    predictions = cv_result.fold_predictions().toPandas().sort_values("id")
    best_metrics = {
        row.fold: row for row in cv_result.curves().where("is_best").collect()
    }
    for fold, fold_predictions in predictions.groupby("fold"):
        is_train = (table["id"] // 300 + 1 != fold).to_numpy()
        expected, curve = fit_reference_booster(table, is_train, SETTINGS, mean_share)
        assert fold_predictions["prediction"].to_numpy() == pytest.approx(expected)
        abs_errors = np.abs(expected - table["y"])[~is_train]
        huber = np.where(
            abs_errors <= 0.9, abs_errors**2 / 2, 0.9 * (abs_errors - 0.45)
        ).mean()
        assert (best_metrics[fold].mape, best_metrics[fold].huber_09) == pytest.approx(
            (min(curve), huber)
        )


def test_row_level_metrics_do_not_broadcast_predictions(spark, table, monkeypatch):
    lookup_sizes, original_attach = [], Lookup.attach

    def spy_attach(lookup, *args):
        lookup_sizes.append(lookup.n_bytes)
        return original_attach(lookup, *args)

    folded_rows = FoldedRows.of(
        spark.createDataFrame(table), FEATURES, "y", "id", KFold(2)
    )
    monkeypatch.setattr(Lookup, "attach", spy_attach)
    settings = replace(SETTINGS, max_trees=2, watch=["mape"])
    cv_result = Experiment(folded_rows, ColumnFeatures(FEATURES)).run(settings)
    assert sum(lookup_sizes) == 0
    assert cv_result.curves().where("mape > 0").count() == 4


@pytest.mark.parametrize(
    ("curves", "expected"),
    [
        ([[5, 4, 4, 4.5]], (2, 4)),
        ([[5, 4, 4, 3, 3]], (4, None)),
        ([[5, 4, 6, 6, 1]], (2, 4)),
        ([[5, 4, 3, 2], [1, 2, 3, 0]], (1, 3)),
        ([[np.nan] * 3], (1, 3)),
    ],
)
def test_early_stopping_patience_on_known_curves(curves, expected):
    assert find_early_stop(np.array(curves).T, patience=2) == expected


def test_arrow_batch_size_does_not_change_score(spark, configure):
    df = spark.range(0, 9000, 1, 4).selectExpr(
        "id", "randn(1) AS u", "randn(2) AS v", "1 AS flat"
    )
    df = df.withColumn("y", F.expr("if(u > 0.3, 10, 0) + v + randn(3) / 10"))
    settings = BoostedTrees(depth=3, learning_rate=0.6, max_trees=4)
    score = cross_validate(df, "y", "id", settings, Holdout()).score()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 500})
    small_batch_result = cross_validate(df, "y", "id", settings, Holdout())

    assert small_batch_result.score().cv_rmse == pytest.approx(score.cv_rmse, rel=1e-9)
    assert score.cv_rmse < 0.15 * score.naive_rmse
    importances = small_batch_result.importances().collect()
    assert [(row.feature, row.rank_no) for row in importances] == [
        ("u", 1),
        ("v", 2),
        ("flat", 3),
    ]
    assert importances[2].importance == 0 and sum(
        row.importance for row in importances
    ) == pytest.approx(1)
    assert importances[0].importance == pytest.approx(23.6 / 24.6, abs=0.01)


def test_nested_early_stopping_selects_tree_count_on_previous_fold(spark, table):
    df = spark.createDataFrame(table)
    stumps = BoostedTrees(
        depth=1, learning_rate=1.9, max_trees=7, patience=1, nested=True
    )
    with pytest.raises(ValueError, match="at least three folds"):
        cross_validate(df, "y", "id", stumps, KFold(2))
    (member,) = cross_validate(df, "y", "id", stumps, KFold(4)).ensemble.members
    for fold, booster in enumerate(member.models.boosters):
        outer_train = table[table["id"] // 150 != fold]
        is_train = (outer_train["id"] // 150 != (fold - 1) % 4).to_numpy()
        assert (
            len(booster.trees)
            == np.argmin(fit_reference_booster(outer_train, is_train, stumps)[1]) + 1
        )


def test_keeps_all_trees_without_holdout(spark, table):
    settings = replace(SETTINGS, depth=8, learning_rate=1.0, max_trees=25)
    cv_result = cross_validate(
        spark.createDataFrame(table), "y", "id", settings, NoHoldout()
    )
    assert cv_result.ensemble.members[0].models.boosters[0].best_iteration == 25
    predictions = (
        cv_result.fold_predictions().toPandas().sort_values("id")["prediction"]
    )
    cell_means = table.groupby(FEATURES, dropna=False)["y"].transform("mean")
    assert predictions.to_numpy() == pytest.approx(cell_means.to_numpy(), abs=0.01)


def test_folds_share_spark_jobs_for_each_tree(spark, table):
    def count_jobs(n_trees):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"{n_trees} trees")
        try:
            cross_validate(
                df, "y", "id", BoostedTrees(depth=3, max_trees=n_trees), KFold(5)
            )
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"{n_trees} trees")
        )

    df = spark.createDataFrame(table)
    assert 0 < count_jobs(7) - count_jobs(1) < 2 * 6 * 3


@pytest.mark.parametrize(
    "wrong",
    [
        {"depth": 0},
        {"depth": 9},
        {"learning_rate": 0},
        {"patience": 0},
        {"watch": ["r2"]},
    ],
)
def test_rejects_invalid_hyperparameters(wrong):
    with pytest.raises(ValueError):
        BoostedTrees(**wrong)
