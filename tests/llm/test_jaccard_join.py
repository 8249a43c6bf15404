import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftree.llm import jaccard_join, queries
from rooftree.llm.components import connected_components
from rooftree.llm.jaccard_join import cluster_near_duplicates
from rooftree.llm.parity_sketch import Sketcher
from rooftree.llm.staging import scratch_space
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    collect_in_order,
    make_edge_case_rows,
    make_random_text,
    read_document_rows,
)


def assert_matches_brute_force(spark, rows, threshold="0.8", shingle_size=5):
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), float(threshold), shingle_size
    )
    actual = [
        (row.n_shingles, row.component_id)
        for row in collect_in_order(clusters_df, len(rows))
    ]
    assert actual == brute_force.near_duplicates(rows, threshold, shingle_size)
    return [component for _, component in actual]


def replace_random_words(text, n_changes, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def test_query_matches_brute_force(spark, small_dir):
    result = collect_by_id(
        queries.near_duplicates(spark, small_dir), "n_shingles", "component_id"
    )
    assert result == brute_force.near_duplicates(read_document_rows(small_dir))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_pairs_at_and_just_below_threshold_in_every_size_band(spark):
    rows = []
    for size in range(5, 200, 5):
        for i, n_shared in enumerate([size * 4 // 5, size * 4 // 5 - 1]):
            words = make_random_text(size + i, size + 4).split()
            first_id = len(rows)
            rows += [
                (first_id, " ".join(words)),
                (first_id + 1, " ".join(words[: n_shared + 4])),
            ]
    components = assert_matches_brute_force(spark, rows)
    assert components[:4] == [0, 0, 2, 3] and len(set(components)) == 3 * len(rows) // 4


def test_no_false_negatives_for_small_sets_with_small_vocabulary(spark):
    rng = random.Random(3)
    vocabulary = "abcdefghijklmnopqrst"
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(1, 12)))) for n in range(150)
    ]
    assert 20 < len(set(assert_matches_brute_force(spark, rows, "0.6", 1))) < 140


def test_skewed_group_with_non_matches_is_tiled_and_emits_few_edges(spark, monkeypatch):
    edge_counts = []

    def spy_connected_components(edges_df, staging):
        edge_counts.append(edges_df.count())
        return connected_components(edges_df, staging)

    monkeypatch.setattr(jaccard_join, "connected_components", spy_connected_components)
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 40 * 256)
    rng = random.Random(4)
    text = make_random_text("hot", 150)
    rows = [(n, replace_random_words(text, 1 + n % 5, rng)) for n in range(300)]
    rows += [(n, make_random_text(n, 60)) for n in range(300, 450)]
    assert 120 < assert_matches_brute_force(spark, rows).count(0) < 240
    assert max(edge_counts) < 5 * 300


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 80), min_size=40, max_size=64),
    st.sets(st.integers(0, 80), max_size=7),
)
def test_hamming_distance_is_bounded_by_symmetric_difference(base_set, symmetric_diff):
    sketcher = Sketcher(1, Fraction(4, 5))
    bitmaps = []
    for members in (base_set, base_set ^ symmetric_diff):
        data = " ".join(map(str, members)).encode()
        counts = np.ones(len(sketcher.block_keys(data).hashes), "<u4").tobytes()
        bitmaps += [
            sketch[-1]
            for sketch in sketcher.sketches(data, counts, 1)
            if sketch[0] == 6
        ]
    assert np.unpackbits((bitmaps[0] ^ bitmaps[1]).view(np.uint8)).sum() <= len(
        symmetric_diff
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 200) for leaf in range(100, 150)),
        (300, 300),
    ]
    edges_df = spark.createDataFrame(edges, "a int, b int")
    with scratch_space(spark) as staging:
        roots = connected_components(edges_df, staging).collect()
    expected = [
        *((n, 0) for n in range(1, 40)),
        *((n, 100) for n in [*range(101, 150), 200]),
    ]
    assert sorted(map(tuple, roots)) == expected
