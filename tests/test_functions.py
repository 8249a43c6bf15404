import math
from math import inf, nan

import pytest

from rooftree.functions import aggregates, rowwise
from rooftree.functions.columns import (
    deduplicate_names,
    nullify_non_finite,
    format_number_for_name,
    portable_name,
)
from rooftree.workspace import create_local_df


def values(df, expression):
    return [row[0] for row in df.select(expression).collect()]


def test_nullify_non_finite_only_affects_floating_point_columns(spark):
    rows = [(nan, "NaN", 1), (inf, "", 2), (-inf, None, 3), (1.5, "x", 4)]
    df = nullify_non_finite(
        create_local_df(spark, rows, "`a.b` double, text string, n int")
    )
    assert df.collect() == [
        (None, "NaN", 1),
        (None, "", 2),
        (None, None, 3),
        (1.5, "x", 4),
    ]


def test_number_formatting_matches_python_repr(spark):
    numbers = [3.0, 2.5, -1.0, 0.0, 100.0, 1e7, 123456789.125, 0.0005, 0.1 + 0.2, 1e15]
    df = create_local_df(spark, [(number,) for number in numbers], "x double")
    assert values(df, format_number_for_name("x")) == list(map(repr, numbers))


def test_deduplicate_names_is_case_insensitive():
    names = ["loc_A", "loc_a", "loc_a__2", "ID"]
    assert deduplicate_names(names, taken=["id"]) == [
        "loc_A",
        "loc_a__2",
        "loc_a__2__2",
        "ID__2",
    ]


def test_portable_names():
    assert portable_name("bedroom_-1.0") == "bedroom_minus_1_0"
    assert portable_name("title_Pied-à-terre") == "title_pied_a_terre"
    long_name = portable_name("title_" + "very " * 500 + "long_loc_sum")
    assert len(long_name) == 64 and long_name.endswith("long_loc_sum")


def test_rowwise_functions_and_null_handling(spark):
    rows = [(2.0, 3.0, 4.0), (3.0, None, 1.0), (None, None, None), (-1.0, 1.0, 1.0)]
    df = create_local_df(spark, rows, "a double, b double, c double")
    cols = ["a", "b", "c"]
    assert values(df, rowwise.threshold_flag("a", 3)) == [1, 2, 2, 1]
    assert values(df, rowwise.row_sum(cols)) == [9, 4, 0, 1]
    assert values(df, rowwise.row_mean(cols)) == [3, 2, None, 1 / 3]
    assert values(df, rowwise.row_product(cols)) == [24, None, None, -1]
    assert values(df, rowwise.log1p_product(cols)) == [
        pytest.approx(math.log(25)),
        None,
        None,
        None,
    ]
    assert values(df, rowwise.natural_log("a"))[2:] == [None, None]


def test_products_of_large_integers_do_not_overflow(spark):
    df = create_local_df(spark, [(2**40, 2**40)], "a bigint, b bigint")
    assert values(df, rowwise.row_product(["a", "b"])) == [2.0**80]


def test_floor_interaction_evaluates_left_to_right(spark):
    rows = [(a, b, 2.0) for a in (-7, 0, 6, 11) for b in (-1, 2, 10)]
    df = create_local_df(spark, rows, "a bigint, b bigint, c double")
    expected = [a // 3 * b // 3 * c for a, b, c in rows]
    assert values(df, rowwise.floor_interaction("a", "b", ["c"])) == expected


def test_cross_categories_propagates_nulls(spark):
    df = create_local_df(
        spark, [("a", "b"), ("a", None), ("", "")], "x string, y string"
    )
    assert values(df, rowwise.cross_categories("x", "y")) == ["a_b", None, "_"]


def test_error_metrics(spark):
    df = create_local_df(
        spark, [(10.0, 13.0), (0.0, 0.5), (-4.0, -5.0)], "y double, p double"
    )
    metrics = [
        aggregates.mse,
        aggregates.rmse,
        aggregates.mae,
        aggregates.bias,
        aggregates.mape,
    ]
    actual = df.agg(
        *(metric("y", "p") for metric in metrics), aggregates.huber_loss("y", "p", 1)
    ).first()
    expected = [
        10.25 / 3,
        math.sqrt(10.25 / 3),
        1.5,
        2.5 / 3,
        0.275,
        (2.5 + 0.125 + 0.5) / 3,
    ]
    assert list(actual) == pytest.approx(expected)


def test_weighted_aggregates_use_frequency_weights(spark):
    df = create_local_df(spark, [(1.0, 3), (5.0, 1), (None, 7)], "x double, w bigint")
    agg_exprs = [
        aggregates.weighted_count("w"),
        aggregates.weighted_sum("x", "w"),
        aggregates.weighted_mean("x", "w"),
    ]
    assert df.agg(*agg_exprs).first() == (11, 8.0, 2.0)
