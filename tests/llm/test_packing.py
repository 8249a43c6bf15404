import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftree.llm import queries
from rooftree.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from rooftree.llm.packing import assemble_sequences, pack_documents, place_items
from tests.llm.support import documents, make_edge_case_rows, read_document_rows

SIZES_STRATEGY = st.lists(st.integers(1, 20), min_size=1, max_size=9)


def expected_chunks(rows, tokenize, capacity=2048):
    for doc_id, text, *_ in rows:
        token_ids, chunks = [*tokenize(text), 0], []
        while token_ids:
            token_ids, chunks = token_ids[:-capacity], [
                (len(token_ids[:-capacity]), token_ids[-capacity:]),
                *chunks,
            ]
        for chunk_index, (start, chunk) in enumerate(chunks):
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(
                np.array(chunk, "<u4")
            )


def validate_sequence_lengths(chunks, capacity=2048):
    """Assert that sequences have no gaps, overlaps or overflow, and return their lengths by ID."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert all(length <= capacity for length in lengths.values())
    return lengths


def optimal_bin_count(sizes, loads=()):
    if not sizes:
        return len(loads)
    feasible_bins = [i for i, load in enumerate(loads) if load + sizes[0] <= 20]
    candidates = [
        (*loads[:i], loads[i] + sizes[0], *loads[i + 1 :]) for i in feasible_bins
    ]
    return min(
        optimal_bin_count(sizes[1:], candidate)
        for candidate in {*candidates, (*loads, sizes[0])}
    )


def test_query_matches_reference_tokenizer_and_packs_efficiently(
    spark, medium_dir, library_ids
):
    chunks = queries.packed_pieces(spark, medium_dir).collect()
    expected = expected_chunks(read_document_rows(medium_dir), library_ids)
    assert Counter(chunk[:5] for chunk in chunks) == Counter(expected)
    lengths = validate_sequence_lengths(chunks).values()
    assert len(lengths) <= 1.005 * sum(lengths) / 2048 + 1


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, codec, library_ids, rows):
    rows = rows and [*rows, *((size, " a" * size) for size in (2046, 2047, 2048, 4095))]
    packed_df = pack_documents(documents(spark, rows), codec, partition_pieces=60)
    chunks = packed_df.collect()
    assert Counter(chunk[:5] for chunk in chunks) == Counter(
        expected_chunks(rows, library_ids)
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "token_ids").collect()
    )
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == validate_sequence_lengths(chunks)
    for chunk in chunks:
        assert sequences[chunk.sequence_id][4 * chunk.offset :].startswith(
            chunk.token_ids
        )


def test_exchanges_between_suboptimal_partitions_reduce_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(20, 50, 640).tolist()
    items_df = spark.createDataFrame(enumerate(lengths), "key bigint, length bigint")
    sequence_counts = []
    for max_exchanges in (0, 3):
        placements = (
            place_items(items_df, 100, 80, max_exchanges)
            .join(items_df, "key")
            .collect()
        )
        assert sorted(row.key for row in placements) == list(range(640))
        sequence_counts.append(len(validate_sequence_lengths(placements, 100)))
        for partition in range(8):
            partition_rows = [row for row in placements if row.partition == partition]
            bound = bin_count_lower_bound(
                np.array([row.length for row in partition_rows]), 100
            )
            assert {row.gap for row in partition_rows} == {
                len(validate_sequence_lengths(partition_rows, 100)) - bound
            }
    assert sequence_counts[1] < sequence_counts[0]


@settings(deadline=None)
@given(SIZES_STRATEGY)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(sizes):
    n_bins = best_fit_decreasing(np.array(sizes), 20).max() + 1
    assert (
        -(-sum(sizes) // 20)
        <= bin_count_lower_bound(np.array(sizes), 20)
        <= optimal_bin_count(sizes)
        <= n_bins
    )


@given(SIZES_STRATEGY)
def test_best_fit_assigns_each_item_to_fullest_feasible_bin(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(sizes), 20), sizes)
    ) == sorted(loads)


@pytest.mark.parametrize(
    ("sizes", "bound"), [([34] * 9, 5), ([51] * 4, 4), ([80] * 3 + [21] * 5, 5)]
)
def test_dual_feasible_bound_is_tighter_than_total_size_bound(sizes, bound):
    assert bin_count_lower_bound(np.array(sizes), 100) == bound > -(-sum(sizes) // 100)
