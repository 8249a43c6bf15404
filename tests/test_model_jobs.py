"""Test the model jobs' accuracy on held-out listings and the metrics and artifacts they produce."""

import math

import numpy as np
import pandas as pd
import pytest

from rooftree.plans import feature_tables, models, submissions
from rooftree.plans.listings import INPUT_COLS, read_labeled_listings, read_test
from rooftree.sources.tables import read_table
from rooftree.stages import Fitted
from tests.handmade import write_tables
from tests.support import assert_same_rows, assert_plausible_prices, read_export

pytestmark = pytest.mark.usefixtures("brief_boosting")


@pytest.fixture(scope="module")
def priced(spark, small_dir):
    return (
        read_labeled_listings(spark, small_dir)
        .toPandas()
        .sort_values("id", ignore_index=True)
    )


@pytest.fixture(scope="module")
def unpriced(spark, small_dir):
    return read_test(spark, small_dir).toPandas()


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def naive_rmse_per_fold(labeled, n_folds):
    prices = labeled["price"].to_numpy()
    folds = np.array_split(range(len(prices)), n_folds)
    return [rmse(prices[fold] - np.delete(prices, fold).mean()) for fold in folds]


@pytest.mark.parametrize(
    "job", [models.cv_score, models.leak_free_cv_score, models.mape_stopped_cv_score]
)
def test_fold_scores(spark, small_dir, priced, job):
    folds = job(spark, small_dir).toPandas()
    assert list(folds["fold"]) == [1, 2, 3, 4, 5] and folds["n_rows"].sum() == len(
        priced
    )
    assert list(folds["naive_rmse"]) == pytest.approx(naive_rmse_per_fold(priced, 5))
    assert (folds["rmse"] / folds["naive_rmse"]).between(0.2, 0.5).all()
    assert (folds["mae"] < folds["rmse"]).all()
    assert np.allclose(folds["cv_rmse"], folds["rmse"].mean())


@pytest.mark.parametrize("choice", ["model", "scaler", "split_method"])
def test_cv_score_rejects_invalid_options_before_reading(spark, choice):
    with pytest.raises(ValueError, match="unknown"):
        models.cv_score(spark, "no-such-folder", **{choice: "magic"})


def test_tree_scores_are_invariant_to_feature_scaling(spark, small_dir):
    scores = models.scaled_cv_score(spark, small_dir).toPandas()
    assert list(scores["scaler"]) == ["none", "standard", "minmax"]
    assert np.allclose(scores["cv_rmse"], scores["cv_rmse"][0])
    assert (scores["cv_rmse"] < 0.55 * scores["naive_rmse"]).all()


def assert_ranked(comparison_df, labeled, n_folds):
    scores = comparison_df.toPandas().sort_values("cv_rmse")
    assert sorted(scores["model_kind"]) == ["fast_boost", "leaf_boost", "slow_boost"]
    assert list(scores["rank_no"]) == [1, 2, 3] and set(scores["n_rows"]) == {
        len(labeled)
    }
    assert np.allclose(
        scores["naive_rmse"], np.mean(naive_rmse_per_fold(labeled, n_folds))
    )
    assert (scores["cv_rmse"] / scores["naive_rmse"]).between(0.2, 0.5).all()


def test_comparison_on_baseline_features(spark, small_dir, priced):
    assert_ranked(models.model_comparison_baseline(spark, small_dir), priced, 20)


def test_comparison_on_engineered_features(spark, small_dir, priced, tmp_path):
    assert_ranked(
        models.model_comparison_engineered(spark, small_dir, str(tmp_path)), priced, 5
    )
    least_important = read_table(spark, str(tmp_path), "weakest_features").toPandas()
    assert least_important["model_kind"].value_counts().to_dict() == models.N_WEAKEST
    assert least_important["importance"].max() < 0.001


def test_feature_importance(spark, small_dir):
    ranked = models.feature_importance(spark, small_dir).toPandas()
    n_selected = (
        feature_tables.engineered_columns(spark, small_dir).where("kept").count()
    )
    assert list(ranked["rank_no"]) == list(range(1, 19 + n_selected + 1))
    assert (
        ranked["importance"].is_monotonic_decreasing and ranked["importance"].min() == 0
    )
    assert ranked["importance"].sum() == pytest.approx(1)
    assert {"loc_target", "title_target"} <= set(ranked["feature"][:3])


def assert_holdout_fit(predictions_df, labeled, max_rmse_ratio):
    rows = predictions_df.toPandas()
    holdout = rows[rows["is_holdout"]]
    train = rows[~rows["is_holdout"]]
    assert (len(rows), len(holdout)) == (len(labeled), math.ceil(len(labeled) / 5))
    holdout_rmse = rmse(holdout["prediction"] - holdout["price"])
    assert holdout_rmse < max_rmse_ratio * rmse(
        holdout["price"] - train["price"].mean()
    )
    return holdout_rmse


def test_gbt_model_is_saved_with_encoders(spark, small_dir, priced, tmp_path):
    predictions_df = models.gbt_regression(spark, small_dir, str(tmp_path))
    assert_holdout_fit(predictions_df, priced, 0.5)
    rescored_df = Fitted.load(f"{tmp_path}/model").transform(
        read_labeled_listings(spark, small_dir)
    )
    assert_same_rows(
        *(
            df.select("id", "prediction").collect()
            for df in (rescored_df, predictions_df)
        )
    )


def test_forest_reports_errors_and_importances(spark, small_dir, priced, tmp_path):
    predictions_df = models.forest_regression(spark, small_dir, str(tmp_path))
    holdout_rmse = assert_holdout_fit(predictions_df, priced, 0.7)
    assert read_table(
        spark, str(tmp_path), "holdout_errors"
    ).first().rmse == pytest.approx(holdout_rmse)
    importances = read_table(spark, str(tmp_path), "importances").toPandas()
    assert set(importances["feature"]) == set(INPUT_COLS)
    assert importances["importance"].sum() == pytest.approx(1)
    expected_split = models.holdout_split(spark, small_dir).collect()
    assert_same_rows(
        predictions_df.select("id", "is_holdout").collect(), expected_split
    )


def test_holdout_score(spark, small_dir, priced, tmp_path):
    (score,) = models.holdout_score(spark, small_dir, str(tmp_path)).collect()
    n_holdout = math.ceil(len(priced) / 5)
    assert (score.n_fit, score.n_holdout) == (len(priced) - n_holdout, n_holdout)
    assert score.sd_price == pytest.approx(priced["price"].std(ddof=0))
    assert score.mae < score.rmse < 0.55 * score.sd_price
    reported = read_table(spark, str(tmp_path), "best_scores").collect()
    best = {row.metric: row.best_score for row in reported}
    assert best["rmse"] == score.rmse and best["mae"] <= score.mae and best["mape"] > 0


def test_full_boosting_curve_respects_early_stopping(
    spark, small_dir, priced, tmp_path, monkeypatch
):
    monkeypatch.undo()
    curve = sorted(models.boosting_curve(spark, small_dir, str(tmp_path)).collect())
    (best,) = [point for point in curve if point.is_best]
    assert best.rmse == min(point.rmse for point in curve) < curve[0].rmse
    assert [point.iteration for point in curve] == list(
        range(1, min(best.iteration + 20, 100) + 1)
    )
    rescored = (
        Fitted.load(f"{tmp_path}/model")
        .transform(read_labeled_listings(spark, small_dir))
        .toPandas()
    )
    first_fold = rescored.sort_values("id")[: math.ceil(len(priced) / 5)]
    assert rmse(first_fold["prediction"] - first_fold["price"]) == pytest.approx(
        best.rmse
    )


def test_each_fold_model_scores_every_labeled_listing(spark, small_dir, priced):
    rows = models.fold_predictions(spark, small_dir).toPandas()
    assert len(rows.drop_duplicates(["id", "fold"])) == len(rows) == 5 * len(priced)
    validation = rows[rows["is_validation"]].sort_values("id")
    assert (
        list(validation["id"]) == list(priced["id"])
        and validation["fold"].is_monotonic_increasing
    )
    errors = [
        rmse(subset["prediction"] - subset["price"]) for subset in (rows, validation)
    ]
    assert errors[0] < errors[1] < 0.5 * priced["price"].std()


def test_kfold_predictions_differ_across_folds(spark, small_dir, priced, unpriced):
    rows = (
        models.kfold_predict(spark, small_dir)
        .toPandas()
        .rename(columns={"prediction": "price"})
    )
    assert rows.groupby("fold")["price"].sum().nunique() == 5
    for _, prices in rows.groupby("fold"):
        assert_plausible_prices(prices, priced, unpriced, 0.85)


def test_holdout_predict(spark, small_dir, priced, unpriced):
    prices = models.holdout_predict(spark, small_dir).toDF("id", "price").toPandas()
    assert_plausible_prices(prices, priced, unpriced, 0.8)


@pytest.mark.parametrize(
    ("job", "n_trees"),
    [
        (submissions.baseline_submission, 20),
        (submissions.unpruned_submission, 8),
        (submissions.holdout_submission, 8),
    ],
)
def test_submissions(
    spark, small_dir, priced, unpriced, tmp_path, brief_boosting, job, n_trees
):
    brief_boosting.max_trees = n_trees
    prices = (
        job(spark, small_dir, str(tmp_path))
        .toPandas()
        .sort_values("id", ignore_index=True)
    )
    assert_plausible_prices(prices, priced, unpriced, 0.85)
    exported = read_export(tmp_path / "predictions.csv").sort_values(
        "ID", ignore_index=True
    )
    pd.testing.assert_frame_equal(exported, prices.rename(columns={"id": "ID"}))


def test_forest_cv_submission_scores_train_and_test(
    spark, small_dir, priced, unpriced, tmp_path
):
    rows = submissions.forest_cv_submission(spark, small_dir, str(tmp_path)).toPandas()
    assert list(rows.columns) == ["dataset", "id", "fold", "price", "prediction"]
    train, test = (
        rows[rows["dataset"] == dataset].sort_values("id")
        for dataset in ("Train", "Test")
    )
    assert list(train["id"]) == list(priced["id"]) and test[
        ["fold", "price"]
    ].isna().all(axis=None)
    errors = [
        rmse(fold["prediction"] - fold["price"]) for _, fold in train.groupby("fold")
    ]
    assert all(
        0.2 < ratio < 0.7 for ratio in np.divide(errors, naive_rmse_per_fold(priced, 5))
    )
    (run_dir,) = tmp_path.glob("run-*")
    reported = sorted(read_table(spark, str(run_dir), "fold_errors").collect())
    assert [fold.rmse for fold in reported] == pytest.approx(errors)
    exported = read_export(tmp_path / "predictions.csv").sort_values("ID")
    assert list(exported["price"]) == list(test["prediction"])
    assert_plausible_prices(
        exported.rename(columns={"ID": "id"}), priced, unpriced, 0.6
    )


def test_per_fold_scalers_are_applied_to_test_set(
    spark, small_dir, priced, unpriced, tmp_path
):
    with pytest.raises(ValueError, match="unknown scaler"):
        submissions.scaled_submission(spark, "no-such-folder", scalers=["robust"])
    rows = submissions.scaled_submission(spark, small_dir, str(tmp_path)).toPandas()
    x_train = priced["bedroom"].fillna(0)
    x_test = unpriced.sort_values("id")["bedroom"].fillna(0)
    for (scaler, fold), group in rows.sort_values("id").groupby(["scaler", "fold"]):
        x_fit = np.delete(x_train, np.array_split(range(len(x_train)), 5)[fold - 1])
        scaler_params = {
            "standard": (x_fit.mean(), x_fit.std()),
            "minmax": (min(x_fit), np.ptp(x_fit)),
        }
        shift, scale = scaler_params[scaler]
        assert list(group["bedroom_scaled"]) == pytest.approx(
            list((x_test - shift) / scale)
        )
    assert len(rows) == 10 * len(unpriced)
    means = rows.groupby(["scaler", "id"])["prediction"].transform("mean")
    assert np.allclose(rows["price"], means)
    exported = read_export(tmp_path / "minmax" / "predictions.csv").rename(
        columns={"ID": "id"}
    )
    assert_plausible_prices(exported, priced, unpriced, 0.75)


def test_feed_is_scored_with_saved_pipeline(spark, small_dir, priced, tmp_path):
    rows = submissions.saved_recipe_pricing(spark, small_dir, str(tmp_path)).toPandas()
    feed_df = read_table(spark, small_dir, "listing_feed")
    events = feed_df.toPandas().drop_duplicates("event_id")
    assert sorted(rows["id"]) == sorted(events["id"].dropna().unique())
    labeled = rows.merge(events[np.isfinite(events["price"])], on="event_id")
    naive_rmse = rmse(labeled["price"] - priced["price"].mean())
    assert rmse(labeled["prediction"] - labeled["price"]) < 0.6 * naive_rmse
    n_selected = (
        feature_tables.engineered_columns(spark, small_dir).where("kept").count()
    )
    assert set(rows["feature_values"].map(len)) == {19 + n_selected}

    (model_path,) = tmp_path.glob("run-*/model")
    single_listing_df = feed_df.where(f"id = {rows['id'][0]}").withColumn(
        "price", feed_df["price"] * 0
    )
    rescored = submissions.price_feed(
        str(model_path), single_listing_df, str(tmp_path)
    ).first()
    assert rescored.prediction == rows["prediction"][0]
    assert len(read_export(tmp_path / "predictions.csv")) == 1


def test_pruning_drops_the_least_important_features(spark, small_dir, priced, tmp_path):
    ranked = (
        models.importance_pruning(spark, small_dir, str(tmp_path))
        .orderBy("rank_no")
        .toPandas()
    )
    assert (
        len(ranked) == 27 + feature_tables.engineered_columns(spark, small_dir).count()
    )
    assert ranked["feature"].is_unique and ranked["importance"].sum() == pytest.approx(
        1
    )
    assert list(ranked["kept"]) == [True] * (len(ranked) - 50) + [False] * 50
    dropped = read_table(spark, str(tmp_path), "pruning_list").toPandas()
    assert sorted(dropped["feature"]) == sorted(ranked["feature"][-50:])
    rmse_before, rmse_after, naive_rmse = ranked.iloc[0, -3:]
    assert (
        naive_rmse == pytest.approx(np.mean(naive_rmse_per_fold(priced, 5)))
        and rmse_before < 0.5 * naive_rmse
    )
    assert rmse_after == pytest.approx(rmse_before, rel=0.02)


def test_each_booster_reports_its_own_metrics(spark, small_dir, priced, tmp_path):
    scores = models.tracked_metrics_cv(spark, small_dir, str(tmp_path)).toPandas()
    keys = ["model_kind", "fold", "metric"]
    scores = scores.set_index(keys).sort_index()
    curves = (
        read_table(spark, str(tmp_path), "curves").toPandas().groupby(keys)["score"]
    )
    assert len(scores) == 45 and list(scores["best_score"]) == list(curves.min())
    assert list(scores["n_rounds"]) == list(curves.size())
    naive_rmse = naive_rmse_per_fold(priced, 5)
    assert list(scores.loc["slow_boost", :, "rmse"]["naive_score"]) == pytest.approx(
        naive_rmse
    )
    assert list(scores.loc["leaf_boost", :, "mse"]["naive_score"]) == pytest.approx(
        np.square(naive_rmse)
    )
    ratios = (scores["best_score"] / scores["naive_score"]).drop("mape", level="metric")
    assert ratios.between(0.04, 0.5).all()


def test_engineered_features_beat_the_baseline(spark, small_dir, priced, tmp_path):
    scores_df = submissions.end_to_end_scores(spark, small_dir, str(tmp_path))
    baseline, engineered = sorted(scores_df.collect())
    assert baseline[:3] == ("baseline", len(priced), 5) and engineered.n_features > 19
    assert engineered.cv_rmse < baseline.cv_rmse < 0.5 * baseline.naive_rmse
    assert engineered.naive_rmse == pytest.approx(
        np.mean(naive_rmse_per_fold(priced, 5))
    )
    assert read_table(spark, str(tmp_path), "fold_errors").count() == 10


@pytest.mark.parametrize(
    "counts",
    [
        lambda a, b: (a, b, None),
        lambda a, b: (a, 0.1, b),
        lambda a, b: (a, a, b),
        lambda a, b: (a, b, 0.3 * a + 0.7 * b + 1),
    ],
    ids=["one_missing", "one_constant", "two_equal", "collinear"],
)
def test_least_squares_handles_rank_deficient_design(spark, tmp_path, counts):
    rng = np.random.default_rng(5)
    a, b = rng.integers(1, 9, (2, 500)).astype(float)
    prices = 4e5 * a + 1e5 * b + rng.normal(5e5, 3e5, 500)
    rows = [(i, None, None, *counts(a[i], b[i]), prices[i]) for i in range(500)]
    fits = models.linear_cv_score(
        spark, write_tables(tmp_path, {"housing_train": rows})
    ).collect()
    design = np.array([[1, *(count or 0 for count in row[3:6])] for row in rows])
    for fit in fits:
        is_train = np.arange(500) // 100 + 1 != fit.fold
        expected = (
            design @ np.linalg.lstsq(design[is_train], prices[is_train], rcond=1e-10)[0]
        )
        assert design @ fit[2:6] == pytest.approx(expected, rel=1e-7)
        assert fit.rmse == pytest.approx(rmse((expected - prices)[~is_train]), rel=1e-7)


@pytest.mark.parametrize("tables", ["awkward_dir", "constant_dir"])
@pytest.mark.parametrize(
    "job",
    [submissions.unpruned_submission, models.forest_regression, models.linear_cv_score],
)
def test_edge_case_tables_yield_finite_results(spark, request, tables, job):
    rows = job(spark, request.getfixturevalue(tables)).collect()
    assert rows and all(math.isfinite(value) for row in rows for value in row)
