"""Substring deduplication using Rabin-Karp hashes of fixed-length word windows."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.corpus import (
    WHITE_SPACE,
    Corpus,
    with_columns_evaluated_once,
    join_results,
)
from rooftree.llm.fingerprints import (
    Fingerprints,
    RollingHash,
    count_fingerprints,
    word_hashes,
)
from rooftree.llm.staging import store
from rooftree.llm.tasks import SPANS_SCHEMA, covered_spans, outside_spans, apply_per_row

_CHECK_BASE = 0xD1342543DE82EF95
_CHECK_BITS = 24
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once.

    All occurrences are removed, including the first and those within a single document. The text
    column is replaced with the cleaned text, and `n_words`, `n_removed` and `removed_spans` are
    added. Spans are maximal half-open intervals of zero-based word indices. Each word is removed
    with its trailing whitespace; all other whitespace is preserved.

    Windows are compared using two rolling hashes with 88 bits in total, which gives about one
    collision among the windows of 150 TB of text.

    Nothing is removed from null or empty texts, or those shorter than a window. IDs do not affect
    the result and may be null or duplicated. Duplicate rows count as repeats, so all their windows
    are removed. Long texts, empty tables and extra columns follow the package conventions.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus.of(docs, id_col, text_col)
    duplicate_spans = count_fingerprints(
        corpus.as_bytes(),
        partial(_hash_windows, RollingHash(), RollingHash(_CHECK_BASE), window),
        partial(_merge_repeats, window),
        f"spans {SPANS_SCHEMA}",
        per_byte=1 / 5,
    )
    df = join_results(corpus.rows, store(duplicate_spans.distinct()), how="left")
    spans = F.coalesce("spans", F.array().cast(SPANS_SCHEMA))
    cleaned = apply_per_row(
        _remove_word_spans,
        "data binary, n_words bigint",
        F.col("text").cast("binary"),
        spans,
    )
    return corpus.restore(
        with_columns_evaluated_once(df, cut=cleaned),
        {
            text_col: F.col("cut.data").cast("string"),
            "n_words": F.col("cut.n_words"),
            "n_removed": F.aggregate(
                spans, F.expr("0L"), lambda acc, span: acc + span["end"] - span["start"]
            ),
            "removed_spans": spans,
        },
    )


def _hash_windows(
    main: RollingHash, check: RollingHash, window: int, data: bytes
) -> Fingerprints:
    hashed_words = word_hashes(data)
    check_hashes = check.windows(hashed_words, window) >> (64 - _CHECK_BITS)
    return Fingerprints(
        main.windows(hashed_words, window), check_hashes.astype(np.uint32)
    )


def _merge_repeats(window: int, counts: np.ndarray, _note: None) -> tuple | None:
    spans = covered_spans(np.flatnonzero(counts > 1), window)
    return (spans,) if spans else None


def _remove_word_spans(data: bytes, spans: list[dict]) -> tuple[bytes, int]:
    is_space = _IS_SPACE[np.frombuffer(b" " + data, np.uint8)]
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(data))
    byte_spans = [
        (word_offsets[span["start"]], word_offsets[span["end"]]) for span in spans
    ]
    return b"".join(outside_spans(data, byte_spans)), len(word_offsets) - 1
