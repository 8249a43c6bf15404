import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rooftree.operators import quantiles
from rooftree.operators.ordering import (
    head_rows,
    number_rows,
    number_rows_per_group,
    sort_order,
)
from rooftree.operators.splits import Holdout, KFold, split_from_name
from rooftree.workspace import create_local_df
from tests.support import get_query_plan


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture
def skewed(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN 7D WHEN id % 50 <> 1 THEN double(id * 7919 % 1009) END"
    return spark.range(0, 6000, 1, 5).withColumn("value", F.expr(value_expr))


def test_number_rows_spreads_hot_key_across_partitions(skewed, many_partitions):
    numbered_df = number_rows(
        skewed, sort_order("value", ascending=False, ties=["id"]), "n"
    ).frame
    rows = numbered_df.withColumn("part", F.spark_partition_id()).collect()
    rows.sort(key=lambda row: (row.value is None, -(row.value or 0), row.id))
    assert [row.n for row in rows] == list(range(1, 6001))
    assert len({row.part for row in rows if row.value == 7}) > 1


def test_number_rows_per_group_treats_null_as_a_group(skewed, many_partitions):
    group_counts = Counter()
    for row in sorted(number_rows_per_group(skewed, ["value"], ["id"], "n").collect()):
        group_counts[row.value] += 1
        assert row.n == group_counts[row.value]
    assert group_counts.total() == 6000 and group_counts[None]


def test_head_rows(skewed):
    head_df = head_rows(skewed.where("id > 5996").select("id"), ["id"], n=5)
    assert head_df.collect() == [(1, 5997), (2, 5998), (3, 5999)]


def test_quantiles_are_exact_with_heavy_tails_and_ties(spark):
    df = spark.range(200_000).selectExpr(
        "exp(randn(1) * 9) * signum(randn(2)) AS wild",
        "1e9 + rand(3) AS narrow",
        "id % 3 AS tied",
    )
    pdf = df.toPandas()
    probabilities = [0, 0.001, 0.25, 0.5, 2 / 3, 1]
    stats = quantiles.exact_quantiles(
        df, {name: name for name in df.columns}, probabilities
    )
    for name in df.columns:
        actual = [stats[name].quantile(probability) for probability in probabilities]
        assert actual == pytest.approx(np.quantile(pdf[name], probabilities), rel=1e-14)


@pytest.mark.parametrize(
    ("kind", "numbers"),
    [
        ("double", st.floats() | st.floats(1, 1.0001) | st.none()),
        (
            "bigint",
            st.integers(-(2**63), 2**63 - 1) | st.integers(2**63 - 50, 2**63 - 1),
        ),
    ],
)
def test_order_statistics_match_sorted_values(spark, monkeypatch, kind, numbers):
    monkeypatch.setattr(quantiles, "BINS_PER_PASS", 4)

    @settings(max_examples=12, deadline=None, derandomize=True, database=None)
    @given(st.lists(numbers, min_size=30, max_size=60))
    def check_order_statistics(values):
        expected = sorted(x for x in values if x is not None and math.isfinite(x))
        df = create_local_df(spark, [(x,) for x in values], f"x {kind}")
        stats = quantiles.order_statistics(df, {"x": "x"}, lambda n: range(0, n, 3))[
            "x"
        ]
        assert stats.count == len(expected)
        assert stats.at == {rank: expected[rank] for rank in range(0, len(expected), 3)}

    check_order_statistics()


@pytest.mark.parametrize(("n_rows", "n_folds"), [(5, 5), (23, 5), (6007, 20)])
def test_folds_are_contiguous_and_balanced(spark, many_partitions, n_rows, n_folds):
    df = spark.range(n_rows).selectExpr("id * id - 40 AS id").repartition(3)
    fold_indices = np.array_split(range(n_rows), n_folds)
    expected = [
        fold for fold, indices in enumerate(fold_indices, start=1) for _ in indices
    ]
    for folds_df in (KFold(n_folds).assign(df, "id"), KFold(n_folds).number(df, "id")):
        assert [row.fold for row in sorted(folds_df.collect())] == expected


def test_fold_assignment_does_not_shuffle(spark):
    for split in (KFold(3), Holdout()):
        assert "Exchange" not in get_query_plan(split.assign(spark.range(50), "id"))


def test_split_arguments_are_validated(spark):
    with pytest.raises(ValueError, match="at least two"):
        KFold(1)
    with pytest.raises(ValueError, match="between 0 and 1"):
        Holdout(share=1)
    with pytest.raises(ValueError, match="unknown split"):
        split_from_name("shuffle")
    for assign_folds in (KFold(5).assign, KFold(5).number):
        with pytest.raises(ValueError, match="4 rows into 5 folds"):
            assign_folds(spark.range(4), "id")
    assert split_from_name("KFold", 7) == KFold(7)
    assert split_from_name("Train_Test_Split", seed=3) == Holdout(seed=3)


def held_out(df, split):
    return {row.id for row in split.assign(df, "id").where("fold = 1").collect()}


@pytest.mark.parametrize(
    ("n_rows", "size"), [(0, 0), (1, 1), (15, 3), (16, 4), (50_001, 10_001)]
)
def test_holdout_size_is_exact(spark, n_rows, size):
    assert len(held_out(spark.range(n_rows), Holdout())) == size


def test_holdout_is_uniform_and_depends_only_on_keys_and_seed(spark):
    df = spark.range(20_000)
    holdout_ids = held_out(df, Holdout(seed=42))
    assert holdout_ids == held_out(df.repartition(7), Holdout(seed=42))
    assert 600 < len(holdout_ids & held_out(df, Holdout(seed=43))) < 1000
    for bucket_size in Counter(key // 2000 for key in holdout_ids).values():
        assert abs(bucket_size - 400) <= 2 * math.sqrt(2000)
