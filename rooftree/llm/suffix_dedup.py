"""Exact byte-level substring deduplication using suffix arrays.

A window is the first `min_bytes` bytes of a suffix, and its anchor (minimizer) is its substring
with the lowest hash. Equal windows have equal anchors, so Spark can partition suffixes by anchor:

1. Count anchors across the corpus. A window whose anchor occurs only once cannot be a duplicate.
2. Shard the remaining windows by anchor. Adjacent windows with the same anchor are shuffled as one
   chunk of text, and identical chunks are deduplicated, keeping the earliest.
3. Sort each shard's suffixes blockwise and emit the first occurrence in each run of equal windows.
4. Remove the bytes of every window from step 2 that was not emitted, since it also occurs earlier.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.hashing import mix64
from rooftree.llm.corpus import Corpus, with_columns_evaluated_once, join_results
from rooftree.llm.fingerprints import Fingerprints, RollingHash, count_fingerprints
from rooftree.llm.staging import StagingArea, scratch_space, shuffle_partitions, store
from rooftree.llm.suffix_sort import SuffixSorter, substrings
from rooftree.llm.tasks import (
    SPANS_SCHEMA,
    arrow_schema,
    to_record_batch,
    changes,
    covered_spans,
    outside_spans,
    apply_per_row,
    iter_row_slices,
)

ANCHOR_BYTES = 32
SHARD_SUFFIXES = 1 << 19

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_PIECE_SCHEMA = "anchor bigint, data binary, doc binary, start int"
_UNIQUE, _SHARED, _CROWDED = range(3)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    max_anchor_count: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document, then by offset. Matches may overlap but never cross
    document boundaries, and are compared by bytes rather than hashes. Adds `n_bytes`, `n_removed`,
    `removed_spans` (maximal half-open byte ranges) and `kept_bytes`. The text column is replaced
    with the remaining text, dropping any character split by a span boundary.

    Windows whose anchor occurs more than `max_anchor_count` times are partitioned by their full
    content instead. This bounds the shard size without changing the result.

    Nothing is removed from null, empty or short texts. Null IDs sort last. Rows with the same ID
    and text do not count as earlier occurrences of each other and get the same result. Other ties,
    long texts, empty tables and extra columns follow the package conventions.
    """
    if min_bytes < 2 or max_anchor_count < 1:
        raise ValueError(
            "min_bytes must be at least 2, and max_anchor_count at least 1"
        )
    corpus = Corpus.of(docs, id_col, text_col)
    short = _AnchorSelector(min_bytes, min(ANCHOR_BYTES, min_bytes), max_anchor_count)
    whole = _AnchorSelector(min_bytes, min_bytes, max_count=1)
    with scratch_space(docs.sparkSession) as scratch:
        shared_passages = _find_shared_passages(
            corpus.as_bytes().withColumn("start", F.lit(0)), short, scratch
        )
        skewed_passages = _find_shared_passages(
            shared_passages.filter("crowded"), whole, scratch
        )
        candidates = shared_passages.filter("NOT crowded").unionByName(skewed_passages)
        end = F.col("start") + F.octet_length("data") - (min_bytes - 1)
        candidate_ranges = candidates.select(
            "doc", "start", end.alias("end"), F.lit(False).alias("is_first")
        )
        first_occurrences = _find_first_occurrences(
            candidates, short, whole, scratch
        ).withColumn("is_first", F.lit(True))
        ranges_agg = F.collect_set(F.struct("is_first", "start", "end")).alias("marks")
        ranges_by_doc = (
            candidate_ranges.unionByName(first_occurrences)
            .groupBy("doc")
            .agg(ranges_agg)
        )
        spans = apply_per_row(
            partial(_repeated_spans, min_bytes), SPANS_SCHEMA, F.sort_array("marks")
        )
        duplicate_spans = store(ranges_by_doc.select("doc", spans.alias("spans")))

    spans = F.coalesce("spans", F.array().cast(SPANS_SCHEMA))
    data = F.col("text").cast("binary")
    cleaned = apply_per_row(
        _remove_byte_spans,
        "data binary, text string",
        F.when(F.size(spans) > 0, data),
        spans,
    )
    kept_bytes = F.coalesce("cut.data", data)
    return corpus.restore(
        with_columns_evaluated_once(
            join_results(corpus.rows, duplicate_spans, how="left"), cut=cleaned
        ),
        {
            text_col: F.coalesce("cut.text", "text"),
            "n_bytes": F.octet_length(data).cast("bigint"),
            "n_removed": (F.octet_length(data) - F.octet_length(kept_bytes)).cast(
                "bigint"
            ),
            "removed_spans": spans,
            "kept_bytes": kept_bytes,
        },
    )


@dataclass(frozen=True)
class _AnchorSelector:
    """Selects a `gram`-byte anchor for each `length`-byte window, based only on its content."""

    length: int
    gram: int
    max_count: int
    rolling: RollingHash = field(default_factory=RollingHash)

    @property
    def choices(self) -> int:
        return self.length - self.gram + 1

    def of(self, data: bytes) -> Fingerprints:
        """Return anchor hashes in text order, with each anchor's window count in `note`."""
        if len(data) < self.length:
            return Fingerprints(np.zeros(0, np.uint64))
        gram_hashes = self.rolling.windows(
            _BYTE_HASHES.take(np.frombuffer(data, np.uint8)), self.gram
        )
        # Pack the position into the low 32 bits so that ties resolve to the leftmost n-gram.
        minima = (gram_hashes >> 32 << 32) | np.arange(
            len(gram_hashes), dtype=np.uint64
        )
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts = np.flatnonzero(changes(minima))
        window_counts = np.diff(run_starts, append=len(minima)).astype(
            np.min_scalar_type(self.choices)
        )
        return Fingerprints(
            mix64(gram_hashes[minima[run_starts].astype(np.uint32)]), note=window_counts
        )

    def shared_stretches(
        self, anchor_counts: np.ndarray, window_counts: np.ndarray
    ) -> tuple | None:
        """Merge adjacent windows with non-unique anchors into ranges, keeping hot ones separate."""
        categories = (anchor_counts > 1).astype(int) + (anchor_counts > self.max_count)
        if not categories.any():
            return None
        run_starts = np.flatnonzero(changes(categories))
        boundaries = [
            0,
            *np.add.reduceat(window_counts, run_starts, dtype=int).cumsum().tolist(),
        ]
        runs = zip(boundaries, boundaries[1:], categories[run_starts].tolist())
        return (
            [
                (start, end, category == _CROWDED)
                for start, end, category in runs
                if category != _UNIQUE
            ],
        )


def _find_shared_passages(
    passages: DataFrame, selector: _AnchorSelector, scratch: StagingArea
) -> DataFrame:
    """Extract the parts of passages (`doc`, `start`, `data`) whose anchors occur more than once."""
    keyed = passages.withColumn("key", F.concat("doc", F.expr("binary(string(start))")))
    shared_ranges = count_fingerprints(
        keyed.select("key", "data"),
        selector.of,
        selector.shared_stretches,
        "stretches array<struct<start: int, end: int, crowded: boolean>>",
        per_byte=2 / (selector.choices + 1),
    )
    subpassages = F.transform(
        "stretches",
        lambda span: F.struct(
            (F.col("start") + span["start"]).alias("start"),
            F.substring(
                "data",
                span["start"] + 1,
                span["end"] - span["start"] + selector.length - 1,
            ).alias("data"),
            span["crowded"].alias("crowded"),
        ),
    )
    joined = join_results(keyed, scratch.store(shared_ranges.distinct()), "key")
    return scratch.store(joined.select("doc", F.inline(subpassages)))


def _find_first_occurrences(
    candidates: DataFrame,
    short: _AnchorSelector,
    whole: _AnchorSelector,
    scratch: StagingArea,
) -> DataFrame:
    """Return the ranges (`doc`, `start`, `end`) of candidate windows with no earlier occurrence."""
    passages = scratch.store(_keep_earliest(candidates, "data", "crowded"))
    n_windows = (
        passages.agg(F.sum(F.octet_length("data") - (short.length - 1))).first()[0] or 0
    )
    n_partitions = shuffle_partitions(scratch.spark)
    n_shards = max(math.ceil(n_windows / SHARD_SUFFIXES), 2 * n_partitions)
    chunks = passages.mapInArrow(
        partial(_split_by_anchor, short, whole, arrow_schema(_PIECE_SCHEMA)),
        _PIECE_SCHEMA,
    )
    shards = _keep_earliest(chunks, "anchor", "data").withColumn(
        "shard", F.pmod("anchor", n_shards)
    )
    return shards.groupBy("shard").applyInArrow(
        lambda shard: _sort_shard(shard, short.length), "doc binary, start int, end int"
    )


def _keep_earliest(passages: DataFrame, *key_cols: str) -> DataFrame:
    earliest = passages.groupBy(*key_cols).agg(
        F.min(F.struct("doc", "start")).alias("first")
    )
    return earliest.select(*key_cols, "first.*")


def _split_by_anchor(
    short: _AnchorSelector,
    whole: _AnchorSelector,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split passages into one chunk per anchor, containing the windows that share that anchor."""
    for batch in batches:
        for passages in iter_row_slices(batch.columns, 1 << 17):
            chunks = {}
            for data, is_skewed, doc, start in sorted(
                passages, key=lambda row: row[2:]
            ):
                fingerprints = (whole if is_skewed else short).of(data)
                offset = 0
                for anchor, n_windows in zip(
                    fingerprints.hashes.view(int).tolist(), fingerprints.note.tolist()
                ):
                    chunk = data[offset : offset + n_windows + short.length - 1]
                    chunks.setdefault(
                        (anchor, chunk), (anchor, chunk, doc, start + offset)
                    )
                    offset += n_windows
            yield to_record_batch(list(chunks.values()), schema)


def _sort_shard(chunks: pa.Table, length: int) -> pa.Table:
    # Sort chunks in document order so that each window's first occurrence has the lowest position.
    chunks = chunks.sort_by([("doc", "ascending"), ("start", "ascending")])
    text = b"".join(chunks["data"].to_pylist())
    sizes = pc.binary_length(chunks["data"]).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    chunk_indices = np.repeat(np.arange(len(sizes)), sizes - (length - 1))
    window_starts = np.arange(len(chunk_indices)) + chunk_indices * (length - 1)

    windows = substrings(text, length)
    is_first = np.zeros(len(text), bool)
    for suffixes in SuffixSorter(text).buckets(window_starts):
        run_starts = np.flatnonzero(changes(windows[suffixes]))
        is_first[np.minimum.reduceat(suffixes, run_starts)] = True

    starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    chunk_indices = np.searchsorted(offsets, starts, side="right") - 1
    shifts = chunks["start"].to_numpy()[chunk_indices] - offsets[chunk_indices]
    starts, ends = (
        (positions + shifts).astype(np.int32) for positions in (starts, ends)
    )
    return pa.table(
        {"doc": chunks["doc"].take(chunk_indices), "start": starts, "end": ends}
    )


def _repeated_spans(length: int, marks: list[dict]) -> list[tuple[int, int]]:
    """Return the spans of duplicate windows. First occurrences must come last in `marks`."""
    is_duplicate = np.zeros(max(mark["end"] for mark in marks), bool)
    for mark in marks:
        is_duplicate[mark["start"] : mark["end"]] = not mark["is_first"]
    return covered_spans(np.flatnonzero(is_duplicate), length)


def _remove_byte_spans(
    data: bytes | None, spans: list[dict]
) -> tuple[bytes, str] | None:
    if data is None:
        return None
    segments = outside_spans(data, [(span["start"], span["end"]) for span in spans])
    return b"".join(segments), "".join(
        segment.decode(errors="ignore") for segment in segments
    )
