import numpy as np

from rooftree.learning.features import FEATURES, SPARSE_SCHEMA
from rooftree.learning.ties import break_split_ties
from rooftree.learning.trees import _NODE


def create_features_df(spark, rows):
    vectors = [(([0, 1], [float(x0), float(x1)]),) for x0, x1 in rows]
    return spark.createDataFrame(vectors, f"{FEATURES} {SPARSE_SCHEMA}")


def make_decision_stump(feature, threshold, left, right):
    return np.array(
        [[(feature, threshold, 0), (0, np.inf, left), (0, np.inf, right)]], _NODE
    )


def test_tied_split_uses_lowest_feature_index(spark):
    stump = make_decision_stump(1, 0.5, left=-1, right=1)
    aligned = [(3, 0), (4, 0), (8, 1)]
    inverted = [(7, 0), (8, 0), (2, 1)]
    for rows, expected in [
        (aligned, make_decision_stump(0, 4, -1, 1)),
        (inverted, make_decision_stump(0, 2, 1, -1)),
    ]:
        assert (
            break_split_ties(stump, create_features_df(spark, rows)).tolist()
            == expected.tolist()
        )


def test_split_without_tie_is_unchanged(spark):
    stump = make_decision_stump(1, 0.5, left=-1, right=1)
    rows = [(3, 0), (9, 0), (8, 1)]
    assert (
        break_split_ties(stump, create_features_df(spark, rows)).tolist()
        == stump.tolist()
    )
