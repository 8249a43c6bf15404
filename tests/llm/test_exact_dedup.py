from collections import Counter

from pyspark.sql import functions as F

from rooftree.llm import queries
from rooftree.llm.exact_dedup import ExactDeduplicator
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    read_document_rows,
    write_documents,
)

COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def collect_multiset(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def test_query_matches_brute_force_on_single_file(spark, small_dir):
    result = queries.exact_duplicates(spark, small_dir)
    assert result.columns == [*COLUMNS, "text_sha256"]
    assert collect_multiset(result, "*") == Counter(
        brute_force.exact_duplicates(read_document_rows(small_dir))
    )


def test_handles_edge_cases_and_column_name_collisions(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        (20, "a b"),
        (21, "a\n\n b"),
        (22, " a b"),
        (23, "a b"),
        (24, "a\tb"),
    ]
    df = documents(spark, rows).withColumn("_metadata", F.lit(1))
    df.write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.exact_duplicates(spark, str(tmp_path))
    assert collect_multiset(result, "*") == Counter(brute_force.exact_duplicates(rows))


def test_empty_input_returns_no_rows(spark, tmp_path):
    result = queries.exact_duplicates(spark, write_documents(tmp_path, []))
    assert result.columns == [*COLUMNS, "text_sha256"] and result.isEmpty()


def test_state_persists_across_restarts_and_digest_collisions_are_resolved(
    spark, tmp_path
):
    def run_stream():
        source_path = f"{tmp_path}/documents.parquet"
        state_dir = f"{tmp_path}/state"
        return ExactDeduplicator(
            spark, source_path, state_dir, digest=F.length
        ).catch_up()

    first_batch = [(5, "same"), (6, "else"), (7, "same")]
    second_batch = [(1, "same"), (2, "else"), (3, "word")]
    write_documents(tmp_path, first_batch, "early")
    assert run_stream().count() == 3
    write_documents(tmp_path, second_batch, "late")
    expected = Counter(
        row[:4] for row in brute_force.exact_duplicates(first_batch + second_batch)
    )
    assert collect_multiset(run_stream(), *COLUMNS) == expected
    assert collect_multiset(run_stream(), "first_seen_id") == {(5,): 6}

    state_df = spark.read.format("statestore").load(f"{tmp_path}/state/state/progress")
    ((entry, _),) = state_df.filter("key.digest = '4'").select("value.*").collect()
    assert (entry.id, entry.file.rpartition("/")[2], entry.row) == (
        5,
        "early.parquet",
        0,
    )
    assert "RocksDB" in (tmp_path / "state/state/progress/offsets/0").read_text()
