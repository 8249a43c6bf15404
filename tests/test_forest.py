import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rooftree.learning import cells, forest
from rooftree.learning.presets import random_forest
from rooftree.learning.validation import cross_validate
from rooftree.operators.splits import Holdout
from tests.support import get_query_plan


def test_each_tree_bootstraps_rows_and_trains_on_aggregated_cells(spark, monkeypatch):
    captured, grow_trees = [], forest.grow_trees

    def spy_grow_trees(examples, grids, depth):
        captured.extend(examples.collect())
        return grow_trees(examples, grids, depth)

    monkeypatch.setattr(forest, "grow_trees", spy_grow_trees)
    df = Holdout().assign(spark.range(5000), "id")
    df = df.selectExpr("id", "id % 4 - 2 AS x", "if(fold = 1, 1e9, x * 10D) AS y")
    cv_result = cross_validate(df, "y", "id", random_forest(n_trees=50), Holdout())

    assert sum(len(weights) for _, (_, weights, _) in captured) == 50 * 4
    sample_counts = np.zeros((50, 4))
    for tree, (bin_indices, weights, _) in captured:
        sample_counts[tree, bin_indices[0]] += weights
    assert set(sample_counts.sum(axis=1)) == {4000}
    assert sample_counts.std(axis=0).mean() == pytest.approx(
        np.sqrt(4000 * 3 / 16), rel=0.25
    )
    assert (
        cv_result.ensemble.transform(df)
        .where("abs(prediction - x * 10) < 1e-9")
        .count()
        == 5000
    )
    assert cv_result.importances().collect() == [("x", 1, 1)]


def test_skewed_cell_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(cells, "_LABELS_PER_TASK", 100_000)
    df = spark.range(600_000).selectExpr("id", "if(id < 10, id, NULL) AS x", "1D AS y")
    chunks_df = cells.FoldedRows.of(df, ["x"], "y", "id", Holdout()).cells_with_labels(
        1
    )
    sizes_df = chunks_df.select(
        F.spark_partition_id().alias("task"), F.size(cells.PARTS).alias("n")
    )
    sizes = sizes_df.toPandas()
    assert sizes["n"].sum() == 600_000 and sizes["n"].max() < 11_000
    assert sizes.groupby("task")["n"].sum().max() < 200_000


def test_labels_are_shuffled_once_into_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(cells, "_LABELS_PER_TASK", 100)
    df = spark.range(2300).selectExpr("id", "double(id % 50) AS x", "1D AS y")
    chunks_df = cells.FoldedRows.of(df, ["x"], "y", "id", Holdout()).cells_with_labels(
        1
    )
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_query_plan(chunks_df)
    ) == ["23"]


def test_partition_size_stays_bounded_with_many_trees(spark, monkeypatch):
    partition_sizes = []
    grow_trees = forest.grow_trees

    def spy_grow_trees(examples, grids, depth):
        partition_sizes.extend(
            examples.map(lambda block: len(block[1][1])).glom().map(sum).collect()
        )
        return grow_trees(examples, grids, depth)

    monkeypatch.setattr(forest, "grow_trees", spy_grow_trees)
    monkeypatch.setattr(forest, "_MAX_DRAWN_CELLS_PER_TASK", 2000)
    df = spark.range(1000).selectExpr("id", "id AS x", "id % 7 AS y")
    cross_validate(df, "y", "id", random_forest(n_trees=12, depth=1), Holdout())
    assert 0 < max(partition_sizes) <= 2000
