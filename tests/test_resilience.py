"""Tests for correctness under task retries and for query plans that scale to large tables."""

import re

import pytest
from pyspark import TaskContext

from rooftree.learning.boosting import BoostedTrees
from rooftree.learning.validation import cross_validate
from rooftree.operators.lookup import BROADCAST_CONF_KEY, Lookup
from rooftree.operators.ordering import number_rows
from rooftree.operators.splits import Holdout
from rooftree.plans import (
    encodings,
    experiment_logs,
    exploration,
    feature_tables,
    reshaping,
)
from rooftree.sources.tables import stream_table
from rooftree.streaming.ingest import transform_events
from rooftree.workspace import materialize
from tests.support import get_query_plan


def inject_first_attempt_failure(df):
    """Fail the first attempt of every task after it has emitted two Arrow batches."""

    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")
            yield batch

    return df.mapInArrow(fail_on_first_attempt, df.schema)


@pytest.fixture
def rows(spark, configure):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    return spark.range(0, 2000, 1, 2).selectExpr(
        "id", "id * 7 % 13 AS x", "id % 13 + id % 2 AS y"
    )


def test_task_retries_do_not_affect_row_counts_or_numbering(rows):
    assert materialize(inject_first_attempt_failure(rows)).n_rows == 2000
    numbered_df = number_rows(
        inject_first_attempt_failure(rows), ["id"], "n", start=0
    ).frame
    assert numbered_df.filter("n = id").count() == numbered_df.count() == 2000


def test_task_retries_produce_same_model(rows):
    baseline_errors, retried_errors = (
        cross_validate(df, "y", "id", BoostedTrees(max_trees=5), Holdout())
        .fold_errors()
        .first()
        for df in (rows, inject_first_attempt_failure(rows))
    )
    assert tuple(retried_errors) == pytest.approx(tuple(baseline_errors))


@pytest.mark.parametrize(
    "job",
    [
        encodings.one_hot_encode,
        encodings.rank_encode,
        encodings.group_level_counts,
        encodings.target_encode_out_of_fold,
        feature_tables.engineered_features,
    ],
)
def test_encoding_plans_have_no_shuffle_window_or_python_udf(spark, small_dir, job):
    plan = get_query_plan(job(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"\bExchange|Window|Python|Cartesian|NestedLoop", plan)


def test_filters_and_projections_are_pushed_down(spark, small_dir):
    plan = get_query_plan(
        exploration.price_quartiles_approx(spark, small_dir), "formatted"
    )
    assert "ReadSchema: struct<loc:string,price:double>" in plan
    assert "IsNotNull(loc)" in plan and "LessThan(price,Infinity)" in plan
    assert "housing_train" not in get_query_plan(
        reshaping.split_by_tag(spark, small_dir), "formatted"
    )


def test_top_features_applies_group_limit_before_shuffle(spark, small_dir):
    plan = get_query_plan(experiment_logs.top_features(spark, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_large_lookup_does_not_prevent_broadcasting_small_lookups(
    spark, small_dir, configure
):
    configure({BROADCAST_CONF_KEY: 30_000})
    plan = get_query_plan(encodings.ordinal_encode(spark, small_dir))
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (2, 1)


def test_stream_join_with_large_lookup_spreads_hot_key_across_tasks(
    spark, configure, tmp_path
):
    configure({BROADCAST_CONF_KEY: 0})
    events_df = spark.range(300).selectExpr("id", "if(id < 200, 'hot', NULL) AS loc")
    events_df.coalesce(1).write.parquet(f"{tmp_path}/events.parquet")
    lookup = Lookup.of(spark.range(1).selectExpr("'hot' AS loc", "7 AS code"), ["loc"])

    def encode(df):
        return lookup.attach(df).selectExpr("*", "spark_partition_id() AS task")

    stream_df = stream_table(spark, str(tmp_path), "events")
    output_df = transform_events(
        stream_df, "id", encode, f"{tmp_path}/output"
    ).catch_up()
    assert output_df.columns == ["id", "loc", "code", "task"]
    assert dict(output_df.groupBy("code").count().collect()) == {7: 200, None: 100}
    assert output_df.groupBy("loc", "task").count().filter("count > 70").isEmpty()


def test_early_stopping_scans_and_shuffles_eval_curves_once(spark, small_dir):
    plan = get_query_plan(experiment_logs.early_stopping(spark, small_dir))
    assert (len(re.findall(r"\bExchange", plan)), plan.count("FileScan")) == (1, 1)
