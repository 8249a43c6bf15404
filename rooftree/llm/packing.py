"""Sequence packing for tokenized training documents, with a reported optimality gap.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit
decreasing. A partition whose sequence count meets its lower bound is provably optimal. The other
partitions are paired, and the pieces in their underfilled sequences are repacked together. Packing
uses only lengths: the tokens are materialized once and joined to their placements at the end.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from rooftree.llm.byte_bpe import BytePairCodec
from rooftree.llm.corpus import Corpus, join_results
from rooftree.llm.staging import scratch_space, store
from rooftree.llm.tasks import arrow_schema, to_record_batch, changes, iter_row_slices

_PIECE_SCHEMA = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, token_ids binary"
_PLACEMENT_SCHEMA = (
    "key bigint, length bigint, partition bigint, bin bigint, offset bigint, gap bigint"
)
# Bytes of text per encoding batch. Larger batches have more repeated words but use more memory.
_ENCODED_BYTES = 12 << 20


def pack_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    capacity: int = 2048,
    end_id: int = 0,
    partition_pieces: int = 50_000,
    max_exchanges: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents, each followed by `end_id`, into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split, and only their first piece may be shorter than
    `capacity`. Returns one row per piece with the id, `piece` (zero-based), `start` (token offset
    in the document), `length`, `token_ids` (little-endian uint32), their checksum `ids_crc32`, and
    the columns added by `place_items`.

    A null or empty text encodes to the single token `end_id`. Every row is packed, including rows
    with null or duplicate ids. Pieces of equal length are placed in read order. Empty input
    returns no rows, and extra columns are dropped.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    corpus = Corpus.of(docs, id_col, text_col)
    texts = corpus.rows.select(
        corpus.input(id_col).cast("bigint"),
        F.make_valid_utf8("text").cast("binary").alias("data"),
    )
    split_batches = partial(
        _split_into_pieces, codec, capacity, end_id, arrow_schema(_PIECE_SCHEMA)
    )
    # Materialize the keys with the pieces so that a task retry cannot assign different keys.
    key = F.monotonically_increasing_id()
    pieces = store(
        texts.mapInArrow(split_batches, _PIECE_SCHEMA).withColumn("key", key)
    )
    placements = place_items(
        pieces.select("key", "length"), capacity, partition_pieces, max_exchanges
    )
    return (
        join_results(pieces, placements, "key")
        .drop("key")
        .withColumnRenamed("id", id_col)
    )


def place_items(
    items: DataFrame,
    capacity: int,
    partition_items: int = 50_000,
    max_exchanges: int = 4,
) -> DataFrame:
    """Assign items, each with a unique `key` and a `length` from 1 to `capacity`, to sequences.

    Returns each key with its `sequence_id`, `offset` in the sequence, `partition` and `gap`, the
    partition's sequence count minus its lower bound. A gap of 0 proves the partition is packed
    optimally. Exchange round n repacks pairs of partitions that have nonzero gaps and whose ids
    differ only in bit n.
    """
    n_partitions = max(1, math.ceil(items.count() / partition_items))
    partitioned = items.withColumn("partition", F.pmod(F.xxhash64("key"), n_partitions))
    with scratch_space(items.sparkSession) as staging:
        packed = partitioned.groupBy("partition").applyInArrow(
            lambda t: _pack_partition(t, capacity), _PLACEMENT_SCHEMA
        )
        placements = staging.store(packed)
        for bit in range(min(max_exchanges, (n_partitions - 1).bit_length())):
            repack_candidates = placements.filter("gap > 0")
            if repack_candidates.isEmpty():
                break
            pairs = repack_candidates.withColumn(
                "pair", F.col("partition").bitwiseOR(1 << bit)
            )
            repacked = pairs.groupBy("pair").applyInArrow(
                lambda t: _repack_partition_pair(t, capacity), _PLACEMENT_SCHEMA
            )
            placements = staging.store(placements.filter("gap = 0").union(repacked))
        sequence_id = (F.shiftleft("partition", 32) + F.col("bin")).alias("sequence_id")
        return store(
            placements.select("key", sequence_id, "offset", "partition", "gap")
        )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `token_ids` and piece `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _split_into_pieces(
    codec: BytePairCodec,
    capacity: int,
    end_id: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_pieces(rows: list[tuple]) -> Iterator[tuple]:
        doc_ids, texts = zip(*rows)
        for doc_id, token_ids in zip(doc_ids, codec.encode_many(texts)):
            token_ids = np.append(token_ids, end_id).astype("<u4")
            ends = range(
                (len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity
            )
            for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
                token_bytes = token_ids[start:end].tobytes()
                yield doc_id, piece_index, start, end - start, zlib.crc32(
                    token_bytes
                ), token_bytes

    for batch in batches:
        for rows in iter_row_slices(batch.columns, _ENCODED_BYTES):
            for pieces in batched(iter_pieces(rows), 512):
                yield to_record_batch(pieces, schema)


def _pack_partition(items: pa.Table, capacity: int) -> pa.Table:
    items = items.sort_by("key")
    bins = best_fit_decreasing(items["length"].to_numpy(), capacity)
    return _build_placements(items, bins, items["partition"][0].as_py(), capacity)


def _repack_partition_pair(placements: pa.Table, capacity: int) -> pa.Table:
    """Repack two partitions' underfilled bins together, if doing so reduces the bin count."""
    placements = placements.sort_by("key")
    lengths = placements["length"].to_numpy()
    partitions = placements["partition"].to_numpy()
    _, bins = np.unique(
        (partitions << 32) + placements["bin"].to_numpy(), return_inverse=True
    )
    n_bins_before = bins.max() + 1
    is_underfilled = np.bincount(bins, lengths)[bins] < capacity
    bins[is_underfilled] = n_bins_before + best_fit_decreasing(
        lengths[is_underfilled], capacity
    )
    used_bins, bins = np.unique(bins, return_inverse=True)
    if len(used_bins) >= n_bins_before:
        return placements.drop_columns("pair")

    # Redistribute the bins round-robin to keep the two partitions balanced.
    partition_ids = np.unique(partitions).tolist()
    bins, partition_indices = np.divmod(bins, len(partition_ids))
    return pa.concat_tables(
        _build_placements(
            placements.filter(partition_indices == i),
            bins[partition_indices == i],
            partition_id,
            capacity,
        )
        for i, partition_id in enumerate(partition_ids[: len(used_bins)])
    )


def _build_placements(
    items: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    """Compute each item's offset in its bin and the gap between the bin count and lower bound."""
    order = np.argsort(bins, kind="stable")
    bins = bins[order]
    lengths = items["length"].to_numpy()[order].astype(np.int64)
    prefix_sums = np.cumsum(lengths) - lengths
    gap = bins[-1] + 1 - bin_count_lower_bound(lengths, capacity)
    return pa.table(
        {
            "key": items["key"].take(order).cast(pa.int64()),
            "length": lengths,
            "partition": np.full(len(bins), partition),
            "bin": bins,
            "offset": prefix_sums - prefix_sums[changes(bins)][bins],
            "gap": np.full(len(bins), gap),
        }
    )
