import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftree.llm import queries
from rooftree.llm.suffix_dedup import remove_repeated_bytes
from rooftree.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    collect_in_order,
    make_edge_case_rows,
    make_random_text,
    read_document_rows,
)


def assert_matches_brute_force(spark, rows, length=100, **options):
    result = collect_in_order(
        remove_repeated_bytes(documents(spark, rows), length, **options), len(rows)
    )
    for row, (spans, expected_bytes) in zip(
        result, brute_force.repeated_bytes(rows, length)
    ):
        assert list(map(tuple, row.removed_spans)) == spans
        assert row.kept_bytes == expected_bytes and row.n_bytes - row.n_removed == len(
            expected_bytes
        )
    return result


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\x00", b"\xff", b"ab" * 70, b"\x00" * 90]), min_size=1)
)
def test_buckets_form_suffix_array_with_long_common_prefixes(parts):
    text = b"".join(parts)
    buckets = SuffixSorter(text, bucket_suffixes=16).buckets(np.arange(len(text)))
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert np.concatenate(list(buckets)).tolist() == expected


def test_query_matches_brute_force(spark, small_dir):
    expected = [
        (len(kept_bytes), len(spans), brute_force.sha256(kept_bytes))
        for spans, kept_bytes in brute_force.repeated_bytes(
            read_document_rows(small_dir), 100
        )
    ]
    result = queries.deduplicate_bytes(spark, small_dir)
    assert (
        collect_by_id(
            result, result.n_bytes - result.n_removed, "n_spans", "kept_sha256"
        )
        == expected
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize("max_anchor_count", [3, 4096])
def test_high_frequency_anchors_do_not_change_results(spark, max_anchor_count):
    rng = random.Random(2)
    phrases = [make_random_text(seed, rng.randint(1, 9)) for seed in range(12)]
    rows = [(n, "".join(rng.choices(phrases, k=rng.randint(1, 14)))) for n in range(80)]
    assert_matches_brute_force(spark, rows, 60, max_anchor_count=max_anchor_count)


def test_match_boundary_conditions(spark):
    text = make_random_text("edges", 80)
    rows = [
        (1, text),
        (2, f"<{text[:99]}>"),
        (3, f"[{text[:100]}]"),
        (4, text[100:160]),
        (5, text[160:220]),
        (6, "x" * 101),
        (7, "é" * 50 + "à"),
        (8, "-" + "é" * 50 + "ü!"),
    ]
    result = assert_matches_brute_force(spark, rows)
    assert [row.n_removed for row in result] == [0, 0, 100, 0, 0, 100, 0, 101]
    assert (result[-1].kept_bytes, result[-1].text) == (b"-\xbc!", "-!")
