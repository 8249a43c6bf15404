import random

import numpy as np
import pytest

from rooftree.llm import fingerprints, queries
from rooftree.llm.fingerprints import Fingerprints, RollingHash, count_fingerprints
from rooftree.llm.substring_dedup import remove_repeated_windows
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    collect_in_order,
    make_edge_case_rows,
    read_document_rows,
)


def assert_matches_brute_force(spark, rows, window_size):
    result = collect_in_order(
        remove_repeated_windows(documents(spark, rows), window_size), len(rows)
    )
    for row, (words, removed_mask) in zip(
        result, brute_force.repeated_windows(rows, window_size)
    ):
        assert list(map(tuple, row.removed_spans)) == brute_force.flags_to_spans(
            removed_mask
        )
        assert (row.n_words, row.n_removed) == (len(words), sum(removed_mask))
        assert brute_force.words(row.text) == [
            w for w, is_removed in zip(words, removed_mask) if not is_removed
        ]


def test_query_matches_brute_force(spark, small_dir):
    expected = [
        (
            len(words),
            sum(removed_mask),
            brute_force.sha256(" ".join(np.array(words)[~np.array(removed_mask)])),
        )
        for words, removed_mask in brute_force.repeated_windows(
            read_document_rows(small_dir), 35
        )
    ]
    result = queries.repeated_windows(spark, small_dir)
    assert collect_by_id(result, "n_words", "n_removed", "kept_sha256") == expected


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert_matches_brute_force(spark, rows, 35)


def test_overlapping_duplicates_across_many_runs_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RUN_ENTRIES", 200)
    monkeypatch.setattr(fingerprints, "BUCKET_ENTRIES", 40)
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 60)))) for n in range(120)]
    assert_matches_brute_force(spark, rows, 9)


def test_preserves_whitespace_around_remaining_words(spark):
    rows = [(1, "Title\n\nx y z\nend  of one"), (2, "two: x y z")]
    result = collect_in_order(remove_repeated_windows(documents(spark, rows), 3), 2)
    assert [row.text for row in result] == ["Title\n\nend  of one", "two: "]


def test_rolling_hash_matches_polynomial_hash_of_each_window():
    values = np.random.default_rng(0).integers(0, 2**64, 50, np.uint64)
    base = 1_000_003
    expected = [
        sum(value * base**power for power, value in enumerate(window)) % 2**64
        for window in brute_force.windows(values.tolist(), 7)
    ]
    assert RollingHash(base).windows(values, 7).tolist() == expected


def test_check_values_resolve_hash_collisions(spark):
    texts_df = spark.createDataFrame(
        [(b"1", b"abab"), (b"2", b"cba")], "key binary, data binary"
    )
    counts_df = count_fingerprints(
        texts_df,
        lambda data: Fingerprints(
            np.zeros(len(data), np.uint64), np.frombuffer(data, np.uint8)
        ),
        lambda counts, _: (counts.tolist(),),
        "counts array<int>",
        per_byte=1,
    )
    assert dict(counts_df.collect()) == {b"1": [3, 3, 3, 3], b"2": [1, 3, 3]}
