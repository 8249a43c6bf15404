"""Tests for header-based CSV loading. All lines, including the malformed ones, are synthetic."""

import csv

import pytest

from rooftree.plans import deliveries, streams
from rooftree.sources.csv_by_header import load_by_header
from rooftree.sources.csv_input import select_file_lines
from rooftree.sources.tables import read_table
from tests.handmade import write_tables

BOM = "\ufeff"


def load(spark, tmp_path, *lines, required=()):
    (tmp_path / "file.csv").write_text("\n".join(lines), "utf-8")
    return load_by_header(spark, str(tmp_path / "file.csv"), required)


def test_reordered_and_extra_columns_load_by_name(spark, tmp_path):
    header = 'bathroom,"a ""note""",bedroom,ID,id'
    body = ["1, x ,3,7,", "", header, '2.5,"NA",4,8,', "1,2", "3,12,5,?,"]
    loaded = load(
        spark, tmp_path, BOM, '"open', header, *body, required=["bedroom", "bathroom"]
    )
    assert loaded.header == ["bathroom", 'a "note"', "bedroom", "ID", "id"]
    assert loaded.rows.columns == [
        "row_no",
        "bathroom",
        'a "note"',
        "bedroom",
        "ID",
        "id__2",
    ]
    dtypes = [dtype for _, dtype in loaded.rows.dtypes[1:]]
    assert dtypes == ["double", "string", "bigint", "string", "double"]
    assert sorted(loaded.rows.collect()) == [
        (1, 1.0, " x ", 3, "7", None),
        (2, 2.5, None, 4, "8", None),
        (3, 3.0, "12", 5, "?", None),
    ]
    assert sorted(row.line_text for row in loaded.rejected.collect()) == [
        '"open',
        "1,2",
    ]


def test_missing_required_column_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks these columns: price"):
        load(spark, tmp_path, "ID,Price", "1,2", required=["ID", "price"])


def test_job_returns_all_values_in_file_order(spark, configure, small_dir, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    values_df = deliveries.csv_load_by_header(spark, small_dir, str(tmp_path))
    lines = sorted(
        select_file_lines(
            read_table(spark, small_dir, "csv_lines"), "train.csv"
        ).collect()
    )
    rejected = read_table(spark, f"{tmp_path}/train_csv", "rejected").collect()
    skipped_lines = {"", lines[0].line_text, *(row.line_text for row in rejected)}
    ids = [
        next(csv.reader([text]))[0] for *_, text in lines if text not in skipped_lines
    ]
    actual = sorted(
        values_df.filter("file_name = 'train.csv' AND column_no = 1").collect()
    )
    assert [row.row_no for row in actual] == list(range(1, len(ids) + 1)) and rejected
    assert all(row.text_value in (text, None) for row, text in zip(actual, ids))
    assert values_df.select("file_name", "column_name").distinct().count() == 7 + 6 + 2


def test_headerless_and_header_only_files_yield_no_values(spark, tmp_path, empty_dir):
    lines = [(1, "_a/b", '"'), (2, "header only", "x,y")]
    lines += [(3, "one.csv", f"{BOM}x"), (4, "one.csv", "5")]
    values_df = deliveries.csv_load_by_header(
        spark, write_tables(tmp_path, {"csv_lines": lines})
    )
    assert values_df.collect() == [("one.csv", 1, 1, "x", "bigint", 5, None, None)]
    assert deliveries.csv_load_by_header(spark, empty_dir).dtypes == values_df.dtypes


def test_data_line_with_bom_is_quarantined_regardless_of_position(spark, tmp_path):
    lines = [
        (n, "test.csv", f"{prefix}{n},a,b,1,1,1")
        for n, prefix in enumerate([BOM, "", BOM])
    ]
    data_dir = write_tables(tmp_path, {"csv_lines": lines})
    assert [row.id for row in deliveries.csv_scan(spark, data_dir).collect()] == [1]
    assert [row.id for row in streams.stream_csv_ingest(spark, data_dir).collect()] == [
        1
    ]
    assert sorted(
        row.line_id for row in deliveries.csv_quarantine(spark, data_dir).collect()
    ) == [0, 2]
