"""License detection by looking up digests of normalized document text."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.llm.corpus import (
    Corpus,
    with_columns_evaluated_once,
    join_results,
    split_lines,
)
from rooftree.llm.license_texts import known_licenses
from rooftree.llm.staging import store
from rooftree.operators.lookup import Lookup

# Maps spelling variants to a canonical form. Applied after spaces and punctuation are removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}

# Text at the start of a line, after any comment markers, that does not affect the license: a full
# copyright statement, or a numbered or lettered list marker.
_COPYRIGHT = (
    r"(?:copyright:?[ \t]*+(?:\(c\)|©|[0-9<\[{])|©|\(c\)[ \t]*+[0-9]{4})[^\n]*+"
)
_RIGHTS = r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved)?"
_LIST_MARK = r"(?:[0-9]{1,2}[.)]|\(?[0-9a-z]\))[ \t]"
_IGNORABLE_PATTERN = rf"\n[^\p{{L}}\p{{N}}\n(©]*+(?:{_COPYRIGHT}{_RIGHTS}|{_LIST_MARK})"


def built_in_catalog(spark: SparkSession) -> DataFrame:
    """Return common licenses as (`license_id`, `text`), with one row per text variant."""
    entries = F.from_json(
        F.lit(json.dumps(list(known_licenses()))), "array<array<string>>"
    )
    catalog = spark.range(1, numPartitions=1).select(F.explode(entries).alias("entry"))
    return catalog.selectExpr("entry[0] AS license_id", "entry[1] AS text")


def scan_licenses(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect documents that match a known license or contain a known license notice.

    The full text, each paragraph and each line are normalized, hashed with SHA-256 and joined to
    `catalog` (default: `built_in_catalog`) on the digest. Normalization lowercases the text, keeps
    only letters and digits, strips copyright lines and list markers, and standardizes equivalent
    spellings. Any other difference in wording prevents a match.

    Adds `licenses`, the sorted ids of the matched licenses, and `is_license_text`, which is true
    if the full text matched. If several catalog entries share a digest, all of them are listed.

    Null and empty texts never match, whether in `docs` or `catalog`. Rows are scanned
    independently, so null ids and duplicate rows do not affect results. Long texts, empty tables
    and extra columns follow package conventions.
    """
    corpus = Corpus.of(docs, id_col, text_col)
    catalog = built_in_catalog(docs.sparkSession) if catalog is None else catalog
    entries = with_columns_evaluated_once(
        catalog, passage=_remove_newlines(_normalize_text(F.col("text")))
    ).filter("passage != ''")
    license_ids = F.collect_set("license_id").alias("ids")
    license_lookup = Lookup.of(
        entries.groupBy(_digest(F.col("passage"))).agg(license_ids), ["digest"]
    )

    matches = license_lookup.attach(_passage_digests(corpus.rows), "inner")
    doc_licenses = matches.select(
        "doc", "is_whole", F.explode("ids").alias("id")
    ).groupBy("doc")
    doc_licenses = doc_licenses.agg(
        F.collect_set("id").alias("ids"), F.bool_or("is_whole").alias("is_whole")
    )
    return corpus.restore(
        join_results(corpus.rows, store(doc_licenses), how="left"),
        {
            "licenses": F.coalesce(
                F.sort_array("ids"), F.array().cast("array<string>")
            ),
            "is_license_text": F.coalesce("is_whole", F.lit(False)),
        },
    )


def _passage_digests(rows: DataFrame) -> DataFrame:
    normalized = F.col("plain")
    paragraphs = F.transform(
        F.concat(F.array(normalized), F.split(normalized, "\n\n")), _remove_newlines
    )
    # The full text comes first, so it stays at index 0 even if a paragraph or line duplicates it.
    passages = F.array_distinct(F.concat(paragraphs, split_lines(normalized)))
    rows = with_columns_evaluated_once(
        rows, plain=_normalize_text(F.col("text"))
    ).withColumn("passages", passages)
    rows = rows.select("doc", F.posexplode_outer("passages").alias("number", "passage"))
    return rows.select(
        "doc", F.expr("number = 0 AS is_whole"), _digest(F.col("passage"))
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase, strip ignorable text, and keep only letters, digits, ampersands and newlines."""
    stripped = F.regexp_replace(
        F.concat(F.lit("\n"), F.lower(text)), _IGNORABLE_PATTERN, "\n"
    )
    return F.regexp_replace(F.replace(stripped, F.lit(" ")), r"[^\p{L}\p{N}\n&]", "")


def _remove_newlines(plain: Column) -> Column:
    return F.replace(plain, F.lit("\n"))


def _digest(passage: Column) -> Column:
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        passage = F.replace(passage, F.lit(variant), F.lit(canonical))
    # Make the digest non-nullable so Spark does not recompute it for a null check before the join.
    return F.coalesce(F.sha2(passage, 256), F.lit("")).alias("digest")
