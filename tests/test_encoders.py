import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from rooftree.operators.encoders import (
    OneHotEncoder,
    OrdinalEncoder,
    OutOfFoldTargetEncoder,
    RankEncoder,
    TargetEncoder,
)
from rooftree.operators.group_features import GroupLevelCounts, GroupMeans
from rooftree.operators.lookup import BROADCAST_CONF_KEY
from rooftree.operators.scalers import MinMaxScaler, StandardScaler
from rooftree.workspace import create_local_df
from tests.support import assert_same_rows

SCHEMA = "id int, `the.town` string, rooms double, y double"
TOWN_COL = "the.town"


@pytest.fixture
def fitted_on(spark):
    rows = [
        (1, "b", 10.0, 4.0),
        (2, "B", 2.0, 0.0),
        (3, None, 2.0, 8.0),
        (4, "b", None, 12.0),
    ]
    return create_local_df(spark, rows, SCHEMA)


@pytest.fixture
def unseen(spark):
    return create_local_df(spark, [(5, "c", 7.0, None)], SCHEMA)


def test_dense_indicators_are_named_after_their_levels(fitted_on, unseen):
    model = OneHotEncoder([TOWN_COL, "rooms"]).fit(fitted_on)
    dense_df = model.indicators(fitted_on.union(unseen))
    assert dense_df.columns[4:] == [
        *("the.town_B", "the.town_b__2", "the.town_nan"),
        *("rooms_2.0", "rooms_10.0", "rooms_nan"),
    ]
    assert [row[4:] for row in sorted(dense_df.collect())] == [
        (0, 1, 0, 0, 1, 0),
        (1, 0, 0, 1, 0, 0),
        (0, 0, 1, 1, 0, 0),
        (0, 1, 0, 0, 0, 1),
        (0, 0, 0, 0, 0, 0),
    ]


def test_null_level_indicator_is_not_weighted(fitted_on):
    dense_df = (
        OneHotEncoder([TOWN_COL]).fit(fitted_on).indicators(fitted_on, {TOWN_COL: "id"})
    )
    expected = [(0, 1, 0), (2, 0, 0), (0, 0, 1), (0, 4, 0)]
    assert [row[4:] for row in sorted(dense_df.collect())] == expected


def test_group_level_counts_handle_high_cardinality(spark):
    df = spark.range(25_000).selectExpr("id % 2 AS town", "id AS kind")
    counts_df = (
        GroupLevelCounts("town", ["kind"]).fit(df).transform(df.filter("kind < 2"))
    )
    even, odd = (row.kind_by_town for row in sorted(counts_df.collect()))
    assert (even, odd) == ([1, 0] * 12_500, [0, 1] * 12_500)


def test_input_columns_do_not_collide_with_vocabulary_columns(spark):
    df = spark.range(3).selectExpr("-id AS position", "id AS n_rows", "7 AS column_no")
    encoded_df = OrdinalEncoder(df.columns).fit(df).transform(df).drop(*df.columns)
    assert sorted(encoded_df.collect()) == [(0, 2, 0), (1, 1, 0), (2, 0, 0)]


def test_ordinal_and_rank_encoders_handle_high_cardinality(spark, configure):
    configure(
        {
            BROADCAST_CONF_KEY: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    df = spark.range(30_000).selectExpr(
        "id", "lpad(id, 5, '0') AS key", "id % 2 AS odd"
    )
    model = Pipeline(
        stages=[OrdinalEncoder(["key"]), RankEncoder("key", ["id", "odd"])]
    ).fit(df)
    correct_df = model.transform(df).filter("key_code = id AND map_key_id = 29999 - id")
    assert (
        correct_df.filter("map_key_odd = id div 2 + 15000 * (1 - odd)").count()
        == 30_000
    )


def test_out_of_fold_encoding_has_no_leakage_from_own_fold(spark):
    df = spark.range(60).selectExpr(
        "id", "id % 4 AS key", "int(id % 3) AS fold", "id / 7 AS y"
    )
    perturbed_df = df.withColumn("y", F.expr("if(fold = 0, y * 1e15, y)"))
    encoder = OutOfFoldTargetEncoder(["key"], "y")
    before, after = (
        dict(
            encoder.fit(input_df)
            .transform(input_df)
            .select("id", "key_target")
            .collect()
        )
        for input_df in (df.coalesce(1), perturbed_df.coalesce(1))
    )
    assert all((before[key] == after[key]) == (key % 3 == 0) for key in range(60))


@pytest.mark.parametrize("scaler", [StandardScaler, MinMaxScaler])
def test_weighted_scaling_matches_repeated_rows(spark, scaler):
    rows = [(1e9 + 1, 0.1, None, 3), (1e9 + 5, 0.1, None, 1), (None, 0.1, None, 3)]
    weighted_df = create_local_df(
        spark, rows, "x double, same double, nothing double, w int"
    )
    repeated_df = weighted_df.selectExpr("*", "explode(sequence(1, w))")
    cols = ["x", "same", "nothing"]
    scaled = scaler(cols, "w").fit(weighted_df).transform(weighted_df).collect()
    assert_same_rows(
        scaled, scaler(cols).fit(repeated_df).transform(weighted_df).collect(), 1e-6
    )
    assert {(row.same_scaled, row.nothing_scaled) for row in scaled} == {(0.0, None)}


def test_encoder_pipeline_save_load_round_trip(fitted_on, unseen, tmp_path):
    stages = [
        OrdinalEncoder([TOWN_COL]),
        TargetEncoder([TOWN_COL], "y"),
        RankEncoder(TOWN_COL, ["rooms"]),
        GroupMeans(TOWN_COL, ["rooms"]),
        GroupLevelCounts(TOWN_COL, ["rooms"]),
        OneHotEncoder(["rooms"]),
        MinMaxScaler(["rooms"]),
    ]
    Pipeline(stages=stages).fit(fitted_on).save(str(tmp_path / "model"))
    encoded_df = PipelineModel.load(str(tmp_path / "model")).transform(
        fitted_on.union(unseen)
    )
    assert_same_rows(
        [(row.id, *row[4:]) for row in encoded_df.collect()],
        [
            (1, 1, math.log(8), 0, 10.0, [0, 1, 1], 3, [1], 1.0),
            (2, 0, None, 1, 2.0, [1, 0, 0], 3, [0], 0.0),
            (3, None, None, None, None, None, 3, [0], 0.0),
            (4, 1, math.log(8), 0, 10.0, [0, 1, 1], 3, [2], None),
            (5, None, None, None, None, None, 3, [], 0.625),
        ],
    )
