import pytest

from rooftree.llm import queries
from rooftree.llm.quality import STATISTICS, QualityRules, apply_quality_rules
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    collect_in_order,
    make_edge_case_rows,
    make_random_text,
    read_document_rows,
)


def expected_statistics(text):
    n_words, *_, n_repeat_words = stats = brute_force.text_statistics(text)
    return (*stats, n_words < 50 or 100 * n_repeat_words > 50 * n_words)


def test_query_matches_brute_force(spark, small_dir):
    result = queries.quality_verdicts(spark, small_dir)
    expected = [
        expected_statistics(text) for _, text, _ in read_document_rows(small_dir)
    ]
    assert collect_by_id(result, *STATISTICS, "base_failed") == expected


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    result = collect_in_order(apply_quality_rules(documents(spark, rows)), len(rows))
    for row, (_, text) in zip(result, rows):
        assert (
            *(row[name] for name in STATISTICS),
            row.base_failed,
        ) == expected_statistics(text)
        assert row.text == (text or "") and row.kept == (not row.base_failed)


def test_statistics_match_hand_computed_values(spark):
    texts = [
        "a b c x a b c",
        "é🙂 <b>\n \né🙂 <b>\n \n#",
        "z z z z",
        make_random_text(1, 49),
        make_random_text(1, 50),
    ]
    result = collect_in_order(
        apply_quality_rules(documents(spark, list(enumerate(texts)))), 5
    )
    assert [tuple(row[name] for name in STATISTICS) for row in result[:3]] == [
        (7, 7, 0, 0, 6),
        (5, 11, 5, 1, 0),
        (4, 4, 0, 0, 4),
    ]
    assert [row.kept for row in result] == [False, False, False, False, True]


def test_boilerplate_detection_counts_distinct_documents_per_host(spark):
    footer = make_random_text("legal", 60)
    shop_rows = [
        (n, f"Page {n} of  OUR shop\n{make_random_text(n, 60)}\n\n{footer}", "shop")
        for n in range(6)
    ]
    mostly_boilerplate_rows = [
        (6, f"page 77 of our shop \n{make_random_text(6, 10)}\n{footer}", "shop")
    ]
    at_threshold_rows = [
        (n, f"{make_random_text(n, 60)}\n{footer}", "blog") for n in range(10, 15)
    ]
    duplicate_rows = [(n, make_random_text("copy", 60), "shop") for n in range(20, 30)]
    repeated_line_rows = [(30, make_random_text(30, 60) + "\nagain" * 10, "shop")]
    null_host_rows = [
        (n, f"Menu\n{make_random_text(n, 60)}", None) for n in range(40, 46)
    ]
    unchanged_rows = at_threshold_rows + duplicate_rows + repeated_line_rows
    rows = shop_rows + mostly_boilerplate_rows + null_host_rows + unchanged_rows

    result = collect_in_order(apply_quality_rules(documents(spark, rows)), len(rows))
    actual = [
        (row.text, row.n_boilerplate_lines, row.n_boilerplate_words) for row in result
    ]
    assert actual[:6] == [(f"{make_random_text(n, 60)}\n", 2, 65) for n in range(6)]
    assert actual[7:13] == [(make_random_text(n, 60), 1, 1) for n in range(40, 46)]
    assert actual[13:] == [(text, 0, 0) for _, text, _ in unchanged_rows]
    assert [(row.doc_id, row.depleted) for row in result if not row.kept] == [(6, True)]


def test_boilerplate_must_also_exceed_max_line_percent_per_host(spark):
    rows = [
        (n, make_random_text(n, 60) + "\nrare" * (n < 10) + "\ncommon" * (n < 11))
        for n in range(40)
    ]
    result = apply_quality_rules(
        documents(spark, rows), QualityRules(max_line_percent=25)
    )
    assert collect_in_order(result, 40)[0].text == make_random_text(0, 60) + "\nrare"
