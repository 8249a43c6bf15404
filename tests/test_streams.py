"""Tests for streaming jobs with out-of-order input and micro-batch replay after a restart."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from rooftree.plans import streams, streams_sql
from rooftree.plans.deliveries import LAYOUTS
from rooftree.sources.keyed_table import KeyedTable
from rooftree.sources.tables import read_table
from rooftree.stages import Fitted
from rooftree.streaming.ingest import ingest_csv
from rooftree.streaming.sinks import STATE_STORE_SETTINGS
from tests.handmade import EDGE_CASE_TABLES
from tests.support import assert_matches_sql, assert_same_rows


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_in_micro_batches(spark, job, source_dir, table, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    (data_dir / f"{table}.parquet").mkdir(parents=True)
    if table != "housing_train":
        shutil.copyfile(
            Path(source_dir, "housing_train.parquet"),
            data_dir / "housing_train.parquet",
        )
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    first_idx, second_idx = np.array_split(
        np.random.default_rng(1).permutation(len(rows)), 2
    )
    pq.write_table(
        rows.take(first_idx), data_dir / f"{table}.parquet" / "first.parquet"
    )
    job(spark, str(data_dir), str(output_dir))
    delete_last_commit(output_dir)
    pq.write_table(
        rows.take(second_idx), data_dir / f"{table}.parquet" / "second.parquet"
    )
    return job(spark, str(data_dir), str(output_dir))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_target_means, "housing_train"),
        (streams.stream_daily_missing, "listing_feed"),
        (streams.stream_encode_listings, "listing_feed"),
        (streams.stream_validation_error, "past_predictions"),
    ],
)
def test_stream_output_matches_sql_after_restart(
    spark, small_dir, tmp_path, job, table
):
    output_df = run_in_micro_batches(spark, job, small_dir, table, tmp_path)
    assert_matches_sql(output_df, getattr(streams_sql, job.__name__.upper()), small_dir)
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


def test_batch_replay_is_idempotent_after_compaction(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("rooftree.sources.keyed_table.CHANGES_PER_COMPACTION", 1)
    job = streams.stream_validation_error
    output_df = run_in_micro_batches(
        spark, job, awkward_dir, "past_predictions", tmp_path
    )
    assert_matches_sql(output_df, streams_sql.STREAM_VALIDATION_ERROR, awkward_dir)
    assert all(
        list((tmp_path / "output" / name).glob("snapshot-*"))
        for name in ("folds", "table")
    )


def test_compaction_limits_directories_scanned_on_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rooftree.sources.keyed_table.CHANGES_PER_COMPACTION", 3)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for batch in range(1, 9):
        table.upsert(
            spark.range(batch, batch + 2, 1, 1).selectExpr("id", f"{batch} AS batch")
        )
    assert dict(table.read().collect()) == {key: min(key, 8) for key in range(1, 10)}
    assert len({Path(file_path).parent for file_path in table.read().inputFiles()}) == 3


def test_latest_listings_resumes_and_quarantines_invalid_events(
    spark, awkward_dir, tmp_path
):
    job = streams.stream_latest_listings
    output_df = run_in_micro_batches(spark, job, awkward_dir, "listing_feed", tmp_path)
    assert_matches_sql(output_df, streams_sql.STREAM_LATEST_LISTINGS, awkward_dir)
    quarantine_df = KeyedTable(
        spark, f"{tmp_path}/output/set_aside", ["event_id"]
    ).read()
    assert sorted(row.event_id for row in quarantine_df.collect()) == [7, 8]


@pytest.mark.usefixtures("brief_boosting")
def test_stream_scoring_matches_batch_scoring_with_saved_model(
    spark, small_dir, tmp_path
):
    job = streams.stream_score_listings
    output_df = run_in_micro_batches(spark, job, small_dir, "listing_feed", tmp_path)
    (model_dir,) = (tmp_path / "output").glob("model-*")
    events = read_table(spark, small_dir, "listing_feed").dropDuplicates(["event_id"])
    scored_df = Fitted.load(str(model_dir)).transform(
        events.withColumnRenamed("price", "asked")
    )
    assert_same_rows(output_df.collect(), scored_df.select(output_df.columns).collect())
    assert scored_df.toPandas()[["prediction", "asked"]].corr().iloc[0, 1] > 0.75


def test_csv_files_are_ingested_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path
):
    files = {"Train": "train.csv", "Test": "test.csv"}
    sources = {tag: (str(tmp_path / tag), LAYOUTS[name]) for tag, name in files.items()}
    for batch in range(3):
        for tag, name in files.items():
            lines = [
                text
                for _, file_name, text in EDGE_CASE_TABLES["csv_lines"]
                if file_name == name
            ]
            (tmp_path / tag).mkdir(exist_ok=True)
            (tmp_path / tag / f"{batch}.csv").write_text(
                "\n".join(lines[batch::3]), "utf-8"
            )
        output_df = ingest_csv(
            spark, sources, "dataset", str(tmp_path / "output")
        ).catch_up()
        if batch == 1:
            delete_last_commit(tmp_path / "output")
    assert_matches_sql(output_df, streams_sql.STREAM_CSV_INGEST, awkward_dir)
    assert (
        spark.read.parquet(f"{tmp_path}/output/table")
        .where("status = 'rejected'")
        .count()
        == 19
    )
