from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression
from pyspark.sql import functions as F

from rooftree.learning.boosting import BoostedTrees
from rooftree.learning.cells import FoldedRows
from rooftree.learning.ensemble import FoldEnsemble
from rooftree.learning.features import ColumnFeatures, FeatureSet, PrunedFeatures
from rooftree.learning.presets import BOOSTERS
from rooftree.learning.validation import Experiment, cross_validate
from rooftree.operators.splits import Holdout, KFold
from rooftree.plans.listings import INPUT_COLS, read_train_test, union_listings
from rooftree.plans.recipes import learn_features
from rooftree.workspace import create_local_df
from tests.support import assert_same_rows


@pytest.fixture
def line(spark):
    return spark.range(90).selectExpr(
        "id", "double(id) AS `the.x`", "3D * id + id * id % 7 AS y"
    )


def test_invalid_arguments_raise_before_any_spark_job(spark, line):
    failing_df = line.where("raise_error('a job has started') IS NULL")
    with pytest.raises(ValueError, match="unknown model"):
        cross_validate(failing_df, "y", "id", "magic")
    with pytest.raises(TypeError, match="not a regression model"):
        cross_validate(failing_df, "y", "id", KMeans())
    with pytest.raises(ValueError, match="unknown scaler"):
        cross_validate(failing_df, "y", "id", "linear", scaler="robust")
    with pytest.raises(TypeError, match="Spark DataFrame"):
        cross_validate(line.toPandas(), "y", "id", "linear")


def test_empty_training_split_raises(line):
    with pytest.raises(ValueError, match="no labelled row"):
        cross_validate(line.where("id = 0"), "y", "id", "linear", Holdout())


@pytest.mark.parametrize("scaler", [None, "standard", "minmax"])
def test_mllib_regressor_with_per_fold_scaler_matches_numpy(spark, line, scaler):
    result = cross_validate(line, "y", "id", LinearRegression(), KFold(3), scaler)
    _, x, y = line.toPandas().to_numpy().T
    test_df = create_local_df(spark, [(1000.0, "extra")], "`the.x` double, note string")
    preds = {
        row.fold: row.prediction
        for row in result.ensemble.predict_each(test_df).collect()
    }
    models = [
        model for member in result.ensemble.members for model in member.models.models
    ]
    for fold, model in enumerate(models, start=1):
        is_train = x // 30 + 1 != fold
        slope, intercept = np.polyfit(x[is_train], y[is_train], 1)
        scale = {None: 1, "standard": x[is_train].std(), "minmax": np.ptp(x[is_train])}[
            scaler
        ]
        assert model.coefficients[0] == pytest.approx(slope * scale)
        assert preds[fold] == pytest.approx(intercept + 1000 * slope)
    expected_mean = pytest.approx(np.mean(list(preds.values())))
    assert result.ensemble.transform(test_df).collect() == [
        (1000.0, "extra", expected_mean)
    ]


@pytest.mark.parametrize("kind", [DecisionTreeRegressor, GBTRegressor])
def test_mllib_trees_split_on_missing_values_and_support_save_load(
    spark, tmp_path, kind
):
    df = spark.range(200).selectExpr(
        "id", "nullif(id % 4, 3) AS x", "if(id % 4 = 3, 50D, 1D) AS y"
    )
    result = cross_validate(df, "y", "id", kind(maxDepth=1), Holdout())
    assert result.score().cv_rmse == pytest.approx(0, abs=1e-9)
    assert result.importances().collect() == [("x", 1.0, 1)]
    result.ensemble.save(str(tmp_path / "model"))
    scored_df = FoldEnsemble.load(str(tmp_path / "model")).transform(df)
    assert scored_df.where("abs(prediction - y) < 1e-9").count() == 200
    with pytest.raises(ValueError, match="lacks these columns: x"):
        result.ensemble.transform(df.drop("x"))


@pytest.mark.usefixtures("brief_boosting")
def test_leak_free_predictions_ignore_validation_fold_prices(spark, small_dir):
    train_df, test_df = read_train_test(spark, small_dir)
    train_df = KFold(3).assign(train_df.where("price IS NOT NULL"), "id")
    perturbed_df = train_df.withColumn(
        "price", F.expr("if(fold = 1, id % 97 * 1e5, price)")
    )

    def predict_first_fold(df, leak_free):
        folded = replace(
            FoldedRows.of(df, INPUT_COLS, "price", "id", KFold(3)), held_out=[1]
        )
        features = learn_features(union_listings(df, test_df), "fixed")
        experiment = Experiment(
            folded, features.with_targets_from if leak_free else features
        )
        result = experiment.run(replace(BOOSTERS["fast_boost"], nested=leak_free))
        return result.held_out_predictions().select("id", "prediction").collect()

    assert_same_rows(
        predict_first_fold(train_df, True), predict_first_fold(perturbed_df, True)
    )
    with pytest.raises(AssertionError):
        assert_same_rows(
            predict_first_fold(train_df, False),
            predict_first_fold(perturbed_df, False),
            tolerance=0.01,
        )


def test_forest_row_resampling_preserves_every_group(spark):
    df = spark.range(3000).selectExpr("id", "id % 3 AS x", "1e6 + id % 3 * 4e6 AS y")
    scored_df = cross_validate(df, "y", "id", "forest", Holdout()).ensemble.transform(
        df
    )
    assert scored_df.where("abs(prediction / y - 1) < 0.01").count() == 3000


def test_high_cardinality_features_build_and_fit_without_collecting_names(
    spark, monkeypatch
):
    monkeypatch.delattr(FeatureSet, "names")
    exprs = [f"double(id % 5) AS {name}" for name in INPUT_COLS[2:]]
    listings = spark.range(25_000).selectExpr(
        "id", "string(id) AS loc", "'Flat' AS title", *exprs
    )
    train_df = listings.where("id < 300").withColumn(
        "price", F.expr("1e6 * (1 + bedroom)")
    )
    features = learn_features(union_listings(train_df, listings), "pruned")
    assert features.layout(spark).count() == features.width > 25_000
    assert (
        features.sparse(listings).where("size(features.indices) < 60").count() == 25_000
    )
    model = BoostedTrees(depth=3, learning_rate=1, max_trees=1)
    score = cross_validate(
        train_df, "price", "id", model, Holdout(), features=features
    ).score()
    assert score.cv_rmse < 0.01 * score.naive_rmse


def test_pruned_feature_is_excluded_from_training(spark):
    df = spark.range(200).selectExpr(
        "id", "id % 8 AS fine", "fine div 4 AS coarse", "fine AS y"
    )
    features = PrunedFeatures(ColumnFeatures(["fine", "coarse"]), [0])
    model = BoostedTrees(max_trees=2)
    result = cross_validate(df, "y", "id", model, Holdout(), features=features)
    assert result.importances().collect() == [("coarse", 1, 1), ("fine", 0, 2)]
