"""Tests for CSV I/O and keyed tables. All data, including malformed records, is synthetic."""

import csv
import io
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftree.plans import deliveries, feed
from rooftree.plans.listings import read_train
from rooftree.sources.csv_input import NULL_MARKERS, CsvSchema, parse_files, parse_lines
from rooftree.sources.csv_output import read_csv, write_csv
from rooftree.sources.folders import write_once
from rooftree.sources.keyed_table import KeyedTable
from rooftree.sources.tables import read_table
from rooftree.workspace import create_local_df
from tests.support import assert_same_rows, get_query_plan

LAYOUT = CsvSchema({"id": "bigint", "a": "string", "b": "string"}, header_prefix="ID,")


def generate_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def test_quote_parsing_matches_strict_stdlib_reader_on_short_lines(spark):
    lines = [(f"1,{suffix}",) for suffix in generate_strings('",x \\', 6)]
    parsed_rows = parse_lines(
        create_local_df(spark, lines, "line_text string"), LAYOUT
    ).collect()
    assert len(parsed_rows) == len(lines)
    for row in parsed_rows:
        try:
            fields = next(csv.reader([row.line_text], strict=True))
        except csv.Error:
            fields = []
        if len(fields) == 3:
            assert (row.status, row.a, row.b) == (
                "accepted",
                fields[1] or None,
                fields[2] or None,
            )
        else:
            assert (row.status, row.reason) == ("rejected", "shape")


def test_well_formed_csv_text_round_trips(spark):
    text = st.text(st.characters(codec="utf-8", exclude_characters="\r\n"))

    @settings(max_examples=5, deadline=None, derandomize=True, database=None)
    @given(st.lists(st.tuples(text, text | st.sampled_from(NULL_MARKERS)), min_size=50))
    def check_round_trip(pairs):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows((1, *pair) for pair in pairs)
        lines = [(line,) for line in buffer.getvalue().split("\n")[:-1]]
        parsed_df = parse_lines(
            create_local_df(spark, lines, "line_text string"), LAYOUT
        )
        expected = [
            tuple(None if v in NULL_MARKERS else v for v in pair) for pair in pairs
        ]
        assert parsed_df.select("a", "b").collect() == expected

    check_round_trip()


def test_parse_files_handles_bom_and_crlf_and_splits_each_line_once(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(
        b"\xef\xbb\xbfID,a,b\r\n1,x,y\r\n\r\n2,z\r\n3,,w"
    )
    valid_df = parse_files(spark, str(tmp_path), {"one.csv": LAYOUT}).filter(
        "status = 'accepted'"
    )
    assert get_query_plan(valid_df).count("regexp_extract_all") == 1
    assert valid_df.select("id", "a", "b").collect() == [(1, "x", "y"), (3, None, "w")]


def test_every_line_is_accepted_rejected_or_skipped(spark, awkward_dir, tmp_path):
    valid_df = deliveries.csv_scan(spark, awkward_dir, str(tmp_path))
    quarantine_df = deliveries.csv_quarantine(spark, awkward_dir, str(tmp_path))
    counts = read_table(spark, str(tmp_path), "line_counts").collect()
    expected = [
        ("train.csv", 11, 18, 2),
        ("test.csv", 2, 1, 1),
        ("sample.csv", 0, 1, 1),
    ]
    assert_same_rows(counts, expected)
    assert (valid_df.count(), quarantine_df.count()) == (13, 20)
    rejected_df = read_table(spark, str(tmp_path), "delivery").filter(
        "status = 'rejected'"
    )
    columns = ["file_name", "line_text", "reason"]
    assert_same_rows(
        rejected_df.select(columns).collect(), quarantine_df.select(columns).collect()
    )


def test_write_csv_is_lossless_and_overwrites_previous_export(spark, tmp_path):
    texts = [*generate_strings('",\\ \r\n#\0x', 3)[1:], "NA", "﻿🏠 ", "long " * 100_000]
    numbers = itertools.cycle([0.1 + 0.2, 5e-324, -1.7976931348623157e308, 1e7, None])
    rows = [(text, number, text) for text, number in zip(texts, numbers)]
    df = create_local_df(
        spark, [*rows, (None, None, None)], "first string, x double, last string"
    )
    write_csv(df.repartition(5), str(tmp_path), "export")
    path = write_csv(df.repartition(2), str(tmp_path), "export")
    assert_same_rows(
        read_csv(spark, path, df.schema).collect(), df.collect(), tolerance=0
    )


def test_write_csv_writes_missing_values_as_empty_fields(spark, tmp_path):
    df = create_local_df(
        spark, [(1, "", float("nan"))], "ID int, a string, price double"
    ).coalesce(1)
    write_csv(df, str(tmp_path), "export")
    (part_file,) = (tmp_path / "export.csv").glob("part-*")
    assert part_file.read_text() == "ID,a,price\n1,,\n"


@pytest.mark.parametrize("foreign", ["export.csv", "export.csv/notes.txt"])
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, foreign):
    (tmp_path / foreign).parent.mkdir(exist_ok=True)
    (tmp_path / foreign).write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path), "export")
    assert (tmp_path / foreign).read_text() == "keep me"


def test_keyed_table_reads_only_committed_writes(spark, tmp_path):
    def create_df(*pairs):
        return create_local_df(spark, pairs, "key string, value int")

    table = KeyedTable(spark, str(tmp_path / "my table"), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(create_df(("a", 0), ("b", 0), (None, 0)))
    table.create(create_df(("ignored", 0)))
    table.upsert(create_df(("a", 1), ("c", 1)), 1)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(1).selectExpr("'b' key", "int(raise_error('stopped')) value"), 2
        )
    assert table.latest_version() == 1
    for _ in range(2):
        table.upsert(create_df(("c", 2), (None, 2)), 2)
    expected = [("a", 1), ("b", 0), ("c", 2), (None, 2)]
    assert_same_rows(table.read().collect(), expected)

    table.compact()
    assert "Join" not in get_query_plan(table.read())
    table.upsert(create_df(("d", 3)), 3)
    assert_same_rows(table.read().collect(), [*expected, ("d", 3)])


def test_write_once_is_idempotent_after_failed_attempt(spark, tmp_path):
    def write_then_fail(path):
        spark.range(1).write.parquet(f"{path}/part")
        raise InterruptedError

    prefix = str(tmp_path / "model")
    with pytest.raises(InterruptedError):
        write_once(spark, prefix, write_then_fail)
    model_dir = write_once(
        spark, prefix, lambda path: spark.range(2).write.parquet(f"{path}/part")
    )
    assert write_once(spark, prefix, write_then_fail) == model_dir
    assert spark.read.parquet(f"{model_dir}/part").count() == 2


def test_merge_feed_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    expected = feed.listing_upsert(spark, awkward_dir).collect()
    train = read_train(spark, awkward_dir)
    events = read_table(spark, awkward_dir, "listing_feed")
    for batch_filter in ("event_id IN (1, 4, 6)", "event_id NOT IN (1, 4, 6)"):
        merged_df = feed.merge_feed(train, events.filter(batch_filter), str(tmp_path))
    assert_same_rows(merged_df.collect(), expected)
    assert_same_rows(feed.merge_feed(train, events, str(tmp_path)).collect(), expected)
    quarantine_df = KeyedTable(spark, f"{tmp_path}/set_aside", ["event_id"]).read()
    assert sorted(row.event_id for row in quarantine_df.collect()) == [7, 8]
