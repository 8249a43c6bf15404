"""Jobs that run each operator with its production settings on a folder's `documents` table.

Jobs for operators that rewrite text report counts and digests so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.llm.byte_bpe import BytePairCodec, encode_texts
from rooftree.llm.corpus import collapse_white_space
from rooftree.llm.exact_dedup import ExactDeduplicator
from rooftree.llm.jaccard_join import cluster_near_duplicates
from rooftree.llm.license_scan import scan_licenses
from rooftree.llm.line_dedup import remove_repeated_lines
from rooftree.llm.packing import pack_documents
from rooftree.llm.quality import STATISTICS, apply_quality_rules
from rooftree.llm.substring_dedup import remove_repeated_windows
from rooftree.llm.suffix_dedup import remove_repeated_bytes
from rooftree.sources.tables import read_table
from rooftree.workspace import new_unique_dir

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def exact_duplicates(
    spark: SparkSession, folder: str, state_dir: str | None = None
) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates.

    Pass the `state_dir` of a previous run to process only the files added since then.
    """
    state_dir = state_dir or new_unique_dir(spark, "exact_duplicates")
    groups = ExactDeduplicator(
        spark, f"{folder}/documents.parquet", state_dir
    ).catch_up()
    return groups.withColumnRenamed("digest", "text_sha256").drop("first_seen_id")


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    codec = BytePairCodec.from_tokenizer_file(
        spark, vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return pack_documents(_read_documents(spark, folder), codec).drop("token_ids")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates using five-word shingles and a Jaccard threshold of 0.8."""
    clusters = cluster_near_duplicates(_read_documents(spark, folder))
    return clusters.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, boilerplate counts and quality flags."""
    detail_cols = "n_boilerplate_lines", "n_boilerplate_words", "depleted"
    flagged = apply_quality_rules(_read_documents(spark, folder))
    return flagged.select("doc_id", *STATISTICS, "base_failed", "kept", *detail_cols)


def deduplicate_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that occurred earlier."""
    return remove_repeated_bytes(_read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def deduplicate_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without lines within edit distance 1 of an earlier line."""
    n_removed = F.size("removed_lines").cast("bigint").alias("n_removed")
    cleaned = remove_repeated_lines(_read_documents(spark, folder))
    return cleaned.select("doc_id", "n_lines", n_removed, "text")


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 35-word windows that occur more than once."""
    kept_sha256 = F.sha2(F.trim(collapse_white_space(F.col("text"))), 256).alias(
        "kept_sha256"
    )
    cleaned = remove_repeated_windows(_read_documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", kept_sha256)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses, comma-separated, and whether it is a license text."""
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        F.size("licenses").cast("bigint").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "is_license_text",
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token IDs and decoded bytes."""
    codec = BytePairCodec.from_rank_file(
        spark, vocabulary_path(RANK_FILE, tokenizer_dir)
    )
    serialized_ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encode_texts(_read_documents(spark, folder), codec, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")
