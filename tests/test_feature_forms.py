"""Check that the sparse and tabular feature representations are consistent with the dense one."""

from itertools import groupby

import pyarrow.parquet as pq
import pytest

from rooftree.learning.features import FEATURES, PrunedFeatures
from rooftree.plans.feature_tables import engineered_matrix
from rooftree.plans.listings import read_all_listings
from rooftree.plans.recipes import learn_features
from tests.support import get_query_plan


@pytest.fixture(scope="module")
def listings(spark, awkward_dir):
    return read_all_listings(spark, awkward_dir)


@pytest.fixture(scope="module")
def features(listings):
    return learn_features(listings, "pruned")


@pytest.fixture(scope="module")
def dense(listings, features):
    return {row[:2]: row[FEATURES] for row in features.transform(listings).collect()}


@pytest.mark.parametrize("step", [1, 3])
def test_pruning_drops_features_without_per_row_filtering(
    listings, features, dense, step
):
    dropped = range(0, features.width, step)
    pruned_df = PrunedFeatures(
        PrunedFeatures(features, dropped[::2]), dropped[1::2]
    ).sparse(listings)
    assert "arrays_zip" not in get_query_plan(
        pruned_df
    ) and "filter(" not in get_query_plan(pruned_df)
    actual = {}
    for row in pruned_df.collect():
        entries = dict(zip(*row[FEATURES], strict=True))
        assert entries.keys().isdisjoint(dropped)
        actual[row[:2]] = [entries.get(i, 0) for i in range(features.width)]
    assert actual == {
        key: [0 if i in dropped else value for i, value in enumerate(values)]
        for key, values in dense.items()
    }


def test_rows_with_identical_features_are_written_contiguously(spark, tmp_path):
    count_exprs = (
        f"double(id % 2) AS {name}" for name in ("bedroom", "bathroom", "parking_space")
    )
    df = spark.range(600).selectExpr(
        "id", "string(id % 3) AS loc", "'Flat' AS title", *count_exprs
    )
    df.write.parquet(f"{tmp_path}/housing_test.parquet")
    df.selectExpr("*", "id + 1D AS price").write.parquet(
        f"{tmp_path}/housing_train.parquet"
    )
    assert engineered_matrix(spark, str(tmp_path), f"{tmp_path}/out").count() == 1200
    files = list(tmp_path.glob("out/*_features.parquet/part-*"))
    assert len(files) >= 2
    for file in files:
        feature_rows = [
            tuple(row.values())[1:-1] for row in pq.read_table(file).to_pylist()
        ]
        assert len(list(groupby(feature_rows))) == len(set(feature_rows))
