from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rooftree.plans import deliveries, encodings, streams
from rooftree.workspace import (
    OUTPUT_DIR_KEY,
    run_concurrently,
    get_job_dir,
    new_unique_dir,
    materialize,
    get_shared_dir,
    create_local_df,
)


def mock_session_without_checkpoint_dir(master, configured_dir=None):
    """Return a mock SparkSession whose SparkContext has no checkpoint directory set."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf=SimpleNamespace(get=lambda *_: configured_dir)
    )


def test_work_dirs_are_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)
    assert new_unique_dir(spark, "job").startswith(get_shared_dir(spark))
    assert new_unique_dir(spark, "job") != new_unique_dir(spark, "job")
    assert (
        get_shared_dir(mock_session_without_checkpoint_dir("yarn", "hdfs:///work"))
        == "hdfs:///work"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session_without_checkpoint_dir(master))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_dir(mock_session_without_checkpoint_dir("local[2]")).startswith(
        str(tmp_path)
    )


def test_two_default_runs_write_one_export_one_stream_commit_and_two_reports(
    spark, configure, constant_dir, tmp_path
):
    assert not get_job_dir(spark, "job", "tables").startswith(get_shared_dir(spark))
    assert get_job_dir(spark, "job", "tables/") == get_job_dir(spark, "job", "tables")
    assert get_job_dir(spark, "job", "others") != get_job_dir(spark, "job", "tables")
    configure({OUTPUT_DIR_KEY: str(tmp_path)})
    jobs = (
        deliveries.csv_sink_roundtrip,
        streams.stream_target_means,
        encodings.one_hot_encode,
    )
    assert [job(spark, constant_dir).count() for job in jobs * 2] == [11, 2, 12] * 2
    output_patterns = ["listings.csv", "progress/commits/[0-9]", "run-*"]
    assert [
        len(list(tmp_path.glob(f"*/*/{pattern}"))) for pattern in output_patterns
    ] == [1, 1, 2]


def test_materialize_returns_stable_rows_and_collects_metrics(spark):
    result = materialize(
        spark.range(100).withColumn("token", F.expr("uuid()")), top=F.max("id")
    )
    assert (result.n_rows, result.figures) == (100, {"top": 99})
    assert sorted(result.frame.collect()) == sorted(
        result.frame.repartition(3).collect()
    )


@pytest.mark.parametrize(
    "value",
    [
        "repeat('é', 4000)",
        "array_repeat(1D, 1000)",
        "array(repeat('x', 8000), NULL)",
        "array(struct(1 AS a, array(repeat('x', 8000)) AS b))",
        "map('key', repeat('x', 8000))",
    ],
)
def test_measured_size_includes_nested_values(spark, value):
    result = materialize(
        spark.range(11).selectExpr(f"if(id > 0, {value}, NULL) AS `odd.name`")
    )
    assert 80_000 <= result.n_bytes <= 82_000


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_create_local_df_preserves_rows_and_schema(spark):
    rows = [(1, None), (2**63 - 1, "x")]
    assert create_local_df(spark, rows, "a bigint, b string").collect() == rows
    assert create_local_df(spark, [], "a bigint").dtypes == [("a", "bigint")]
