import random

import pytest

from rooftree.llm import queries
from rooftree.llm.line_dedup import remove_repeated_lines
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    collect_in_order,
    make_edge_case_rows,
    make_random_text,
    read_document_rows,
)


def assert_matches_brute_force(spark, rows, **options):
    result = collect_in_order(
        remove_repeated_lines(documents(spark, rows), **options), len(rows)
    )
    for row, (_, text), removed in zip(
        result, rows, brute_force.find_duplicate_lines(rows, **options)
    ):
        assert (
            row.removed_lines == removed and row.n_lines == (text or "").count("\n") + 1
        )
        assert row.text == brute_force.remove_lines(text, removed)
    return [row.removed_lines for row in result]


def test_query_matches_brute_force(spark, small_dir):
    rows = read_document_rows(small_dir)
    expected = [
        (len(removed), brute_force.remove_lines(row[1], removed))
        for row, removed in zip(rows, brute_force.find_duplicate_lines(rows))
    ]
    assert (
        collect_by_id(
            queries.deduplicate_document_lines(spark, small_dir), "n_removed", "text"
        )
        == expected
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_matches_edit_distance_one_but_not_two_at_every_position(spark):
    originals, single_edits, double_edits = [], [], []
    for length in (21, 22, 51):
        for pos in range(length + 1):
            for inserted, n_deleted in [("é", 0), ("🙂", 1), ("", 1)]:
                line = make_random_text(len(originals), 30).replace(" ", "_")[:length]
                originals.append(line)
                single_edits.append(line[:pos] + inserted + line[pos + n_deleted :])
                double_edits.append(line[:pos] + "##" + line[pos + n_deleted :])
    rows = [
        (doc_id, "\n".join(lines))
        for doc_id, lines in enumerate([originals, single_edits, double_edits])
    ]
    assert assert_matches_brute_force(spark, rows) == [
        [],
        list(range(len(single_edits))),
        [],
    ]


@pytest.mark.parametrize(
    "options", [{"min_near_length": 1}, {"min_near_length": 7}, {"max_edits": 0}]
)
def test_handles_many_near_duplicate_lines(spark, options):
    rng = random.Random(6)
    lines = ["".join(rng.choices("abc ", k=rng.randint(0, 10))) for _ in range(1500)]
    rows = [
        (-start, "\n".join(lines[start : start + 15])) for start in range(0, 1500, 15)
    ]
    assert_matches_brute_force(spark, rows, **options)


def test_rejects_max_edits_above_one(spark):
    with pytest.raises(ValueError, match="0 or 1"):
        remove_repeated_lines(documents(spark, []), max_edits=2)
