"""Tests for license detection. The copyright holders and the custom license are fictional."""

import textwrap

import pytest

from rooftree.llm import queries
from rooftree.llm.license_scan import scan_licenses
from rooftree.llm.license_texts import (
    APACHE_HEADER,
    MIT,
    LICENSE_TEXTS,
    THREE_CLAUSE_BSD,
)
from rooftree.operators.lookup import BROADCAST_CONF_KEY
from tests.llm.support import (
    collect_by_id,
    documents,
    collect_in_order,
    make_edge_case_rows,
    make_random_text,
    read_document_rows,
)

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}


def detect_text_licenses(spark, texts, catalog_df=None):
    result = scan_licenses(documents(spark, list(enumerate(texts))), catalog_df)
    return [
        (row.licenses, row.is_license_text)
        for row in collect_in_order(result, len(texts))
    ]


def test_query_detects_notices_in_sample_documents(spark, small_dir):
    def normalize(line):
        return "".join(filter(str.isalnum, line.lower()))

    expected = []
    for _, text, _ in read_document_rows(small_dir):
        lines = set(map(normalize, text.split("\n")))
        expected.append(
            (
                ",".join(
                    license_id
                    for notice, license_id in NOTICES.items()
                    if normalize(notice) in lines
                ),
            )
        )
    assert (
        collect_by_id(queries.document_licenses(spark, small_dir), "licenses")
        == expected
    )
    assert len(set(expected)) > 2


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    rows = rows and [*rows, (None, MIT), (5, MIT), (5, MIT)]
    result = collect_in_order(scan_licenses(documents(spark, rows)), len(rows))
    assert [row.licenses for row in result] == [
        ["MIT"] * (text == MIT) for _, text in rows
    ]


def test_matches_formatting_variants_but_not_modified_terms(spark):
    variants = {
        f"MIT License\n\nCopyright (c) 2031 Pat Example\n{MIT}": "MIT",
        f"© Example Ltd\r\n{textwrap.fill(MIT.upper(), 31)}".replace(
            "\n", "\r\n"
        ): "MIT",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "): "MIT",
        textwrap.indent(f"Copyright 2030 Example{APACHE_HEADER}", " * "): "Apache-2.0",
        APACHE_HEADER.replace("http:", "https:"): "Apache-2.0",
        f"Copyright <year>\nAll rights reserved.\n{THREE_CLAUSE_BSD}": "BSD-3-Clause",
        THREE_CLAUSE_BSD.replace("HOLDER", "OWNER").replace("1.", "*"): "BSD-3-Clause",
        **{text: license_id for license_id, text in LICENSE_TEXTS.items()},
    }
    modified_texts = [
        MIT.replace("free of charge", "for a fee"),
        MIT[:-40],
        "Not licensed under MIT",
    ]
    expected = [([license_id], True) for license_id in variants.values()] + [
        ([], False)
    ] * 3
    assert detect_text_licenses(spark, [*variants, *modified_texts]) == expected


def test_detects_notices_in_lines_and_paragraphs(spark):
    text = f"// SPDX-License-Identifier: ISC\n{make_random_text(1, 40, 8)}\n \nReleased under\nthe MIT licence"
    assert detect_text_licenses(spark, [text]) == [(["ISC", "MIT"], False)]


def test_custom_catalog_above_broadcast_threshold(spark, configure):
    configure({BROADCAST_CONF_KEY: "0"})
    entries = [
        ("House-1", "Use it kindly."),
        ("House-2", "use it, kindly"),
        ("None", None),
    ]
    catalog_df = spark.createDataFrame(entries, "license_id string, text string")
    actual = detect_text_licenses(spark, ["USE IT KINDLY", "", MIT], catalog_df)
    assert actual == [(["House-1", "House-2"], True), ([], False), ([], False)]
