"""Word and sliding-window hashes, and a Spark job that counts them across a corpus.

A corpus has about as many fingerprints as words, which is too many to shuffle as one row each.
They are instead batched into messages (`parcels`), each one row with a binary payload (`load`):

1. A task buffers the fingerprints of consecutive texts into a run, pre-aggregates duplicates, and
   range-partitions the hashes into buckets. A hot fingerprint thus costs one entry per run.
2. Each bucket sums its entries and responds to the runs with the counts that are greater than 1.
3. Each run maps the responses back to its texts by slot (a fingerprint's index within the run).

Runs and buckets both grow in number with the corpus. If every run wrote to every bucket, messages
would shrink to single entries, and a hot fingerprint's bucket would receive one from every run. So
a run writes to at most `MAX_FAN_OUT` destinations. With more buckets than that, the destinations
are relays: intermediate aggregators that each cover a subset of runs and a range of buckets. A
relay treats its messages as the texts of a new run, and later propagates the responses back. One
layer of relays is enough for 300 TB of text.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.staging import shuffle_partitions
from rooftree.llm.tasks import arrow_schema, to_record_batch, changes, rows_of

# Number of entries a task holds at once. These limits bound memory and do not affect the counts.
RUN_ENTRIES = 1 << 20
BUCKET_ENTRIES = 1 << 20
MAX_FAN_OUT = 1 << 13

_ENTRY = np.dtype(
    [("hash", "<u8"), ("check", "<u4"), ("slot", "<u4"), ("count", "<u4")]
)
_ANSWER = np.dtype([("slot", "<u4"), ("count", "<u4")])
_MAX_COUNT = np.iinfo(np.uint32).max
_PARCEL_DDL = "bucket bigint, run bigint, load binary"
_PARCEL = pa.schema({"bucket": pa.int64(), "run": pa.int64(), "load": pa.binary()})
# Overhead of a text's key and metadata, in entries, so that a run of tiny texts is also bounded.
_TEXT_WEIGHT = 8
# Bit offset of the layer within a run id. The layer is 0 for texts, and 1 or more for relays.
_LAYER_BIT = 58


def word_hashes(data: bytes) -> np.ndarray:
    """Split on ASCII whitespace and hash each word."""
    words = data.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class RollingHash:
    """Rabin-Karp rolling hash modulo 2**64, with an odd base. Each window takes O(1) time."""

    def __init__(self, base: int = 0x9E3779B97F4A7C15):
        self.base = base
        self._powers = self._inverses = np.zeros(0, np.uint64)

    def windows(self, values: np.ndarray, width: int) -> np.ndarray:
        """Hash each sliding window of `width` values. Shorter inputs return an empty array."""
        size = len(values)
        if size < width:
            return values[:0]
        if size > len(self._powers):
            self._powers, self._inverses = (
                np.full(size, pow(self.base, exponent, 1 << 64), np.uint64).cumprod()
                for exponent in (1, -1)
            )
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values * self._powers[:size], out=prefix_sums[1:])
        return (prefix_sums[width:] - prefix_sums[:-width]) * self._inverses[
            : size - width + 1
        ]


class Fingerprints(NamedTuple):
    """The fingerprints of one text: 64-bit `hashes`, which `checks` may extend by up to 32 bits.

    `note` is caller metadata that is returned with the counts.
    """

    hashes: np.ndarray
    checks: np.ndarray | int = 0
    note: Any = None


class _ShuffleTopology(NamedTuple):
    """Routing from runs to `n_buckets` buckets in `n_hops` hops of `fan_out` destinations each."""

    n_buckets: int
    n_hops: int
    fan_out: int

    @classmethod
    def to(cls, n_buckets: int, max_fan_out: int) -> _ShuffleTopology:
        n_hops = next(n for n in count(1) if max_fan_out**n >= n_buckets)
        return cls(
            n_buckets, n_hops, min(max_fan_out, math.ceil(n_buckets ** (1 / n_hops)))
        )

    def next_stops(self, hashes: np.ndarray, layer: int, here: int) -> np.ndarray:
        """Return each hash's next hop: one more leading bucket digit, with the rest from `here`."""
        stride = self.fan_out ** (self.n_hops - 1 - layer)
        buckets = ((hashes >> 32) * self.n_buckets) >> 32
        return buckets // stride * stride + here % stride


def count_fingerprints(
    texts: DataFrame,
    fingerprint: Callable[[bytes], Fingerprints],
    summarise: Callable[[np.ndarray, Any], tuple | None],
    summary_ddl: str,
    per_byte: float,
) -> DataFrame:
    """Count the corpus-wide occurrences of each text's fingerprints.

    `texts` has two binary columns, a key and `data`. `summarise` takes a text's counts and `note`,
    and returns the columns declared in `summary_ddl`, or None to omit the row. The result has the
    key and these columns. `per_byte`, the expected fingerprints per byte, sizes the buckets.
    """
    key_col = texts.columns[0]
    n_bytes = texts.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    n_tasks = shuffle_partitions(texts.sparkSession)
    buckets_per_task = max(2, math.ceil(n_bytes * per_byte / BUCKET_ENTRIES / n_tasks))
    routes = _ShuffleTopology.to(n_tasks * buckets_per_task, MAX_FAN_OUT)
    result_ddl = f"{key_col} binary, {summary_ddl}"
    schema = arrow_schema(result_ddl)

    # Sort so that a retried task builds the same runs regardless of input order.
    parcels = texts.sortWithinPartitions(key_col).mapInArrow(
        partial(_emit_runs, fingerprint, routes, RUN_ENTRIES), _PARCEL_DDL
    )
    responses = _resolve_counts(parcels, routes, layer=1)
    return responses.groupBy("run").applyInArrow(
        lambda parcels: _summarise_run(parcels, summarise, schema), result_ddl
    )


def _resolve_counts(
    parcels: DataFrame, routes: _ShuffleTopology, layer: int
) -> DataFrame:
    """Return the responses to a layer's messages: count at the last layer, otherwise recurse."""
    if layer == routes.n_hops:
        return _apply_per_bucket(parcels, _count_bucket)
    forwarded = _apply_per_bucket(
        parcels, lambda group: _merge_and_forward(group, routes, layer)
    )
    responses = _resolve_counts(forwarded, routes, layer + 1).groupBy("run")
    return responses.applyInArrow(
        lambda group: _propagate_responses(group, layer), _PARCEL_DDL
    )


def _apply_per_bucket(
    parcels: DataFrame, func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply `func` to each bucket's messages, assigning buckets to tasks round-robin.

    Buckets are few and equally sized, so hash partitioning would leave some tasks idle and overload
    others. Only the run manifests, whose bucket ids are not contiguous, are hash-partitioned.
    """
    n_tasks = shuffle_partitions(parcels.sparkSession)
    bucket = F.col("bucket")
    partition_key = F.when(bucket >= 0, bucket).otherwise(F.xxhash64(bucket))
    assigned = parcels.withColumn("task", F.pmod(partition_key, n_tasks).cast("int"))
    grouped = assigned.repartitionById(n_tasks, "task").groupBy("task", "bucket")
    return grouped.applyInArrow(
        lambda group: func(group.drop_columns("task")), _PARCEL_DDL
    )


def _emit_runs(
    fingerprint: Callable[[bytes], Fingerprints],
    routes: _ShuffleTopology,
    run_entries: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def pack_current_run() -> pa.RecordBatch:
        return _pack_run(
            run, texts, routes, here=xxhash.xxh3_64_intdigest(run.to_bytes(8))
        )

    run, texts, run_size = TaskContext.get().partitionId() << 32, [], 0
    for key, data in rows_of(batches):
        fingerprints = fingerprint(data)
        texts.append((key, fingerprints))
        run_size += len(fingerprints.hashes) + _TEXT_WEIGHT
        if run_size >= run_entries:
            yield pack_current_run()
            run, texts, run_size = run + 1, [], 0
    if texts:
        yield pack_current_run()


def _pack_run(
    run: int,
    texts: list[tuple[Any, Fingerprints]],
    routes: _ShuffleTopology,
    here: int,
    counts: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Build a run's messages, plus a manifest under a negative bucket id that maps slots to texts.

    Each fingerprint counts as one occurrence unless `counts` is given.
    """
    hashes = np.concatenate([fp.hashes for _, fp in texts])
    checks = np.concatenate(
        [np.full(len(fp.hashes), fp.checks, np.uint32) for _, fp in texts]
    )
    slots, is_first = _sort_and_group(hashes, checks)
    unique_slots = slots[is_first]
    group_sizes = np.diff(np.flatnonzero(is_first), append=len(slots))
    entries = np.empty(len(unique_slots), _ENTRY)
    entries["hash"], entries["check"], entries["slot"] = (
        hashes[unique_slots],
        checks[unique_slots],
        unique_slots,
    )
    entries["count"] = (
        group_sizes if counts is None else _totals(counts[slots], is_first)
    )

    next_hops = routes.next_stops(entries["hash"], run >> _LAYER_BIT, here)
    offsets = [*np.flatnonzero(changes(next_hops)).tolist(), len(entries)]
    parcels = [
        (int(next_hops[a]), run, _serialize_records(entries[a:b]))
        for a, b in zip(offsets, offsets[1:])
    ]
    text_metadata = [(key, len(fp.hashes), fp.note) for key, fp in texts]
    duplicate_slots = slots[~is_first].astype(np.uint32)
    canonical_slots = np.repeat(entries["slot"], group_sizes - 1)
    parcels.append(
        (-1 - run, run, pickle.dumps((text_metadata, duplicate_slots, canonical_slots)))
    )
    return to_record_batch(parcels, _PARCEL)


def _merge_and_forward(
    parcels: pa.Table, routes: _ShuffleTopology, layer: int
) -> pa.Table:
    """Merge messages into a new run, keying each by its source run, with its slots as `note`."""
    bucket = parcels["bucket"][0].as_py()
    if bucket < 0:
        return parcels
    # Sort so that a retried task assigns the same slots.
    parcels = parcels.sort_by("run")
    payloads = [
        _deserialize_records(load, _ENTRY) for load in parcels["load"].to_pylist()
    ]
    fingerprints = [
        Fingerprints(p["hash"], p["check"], p["slot"].copy()) for p in payloads
    ]
    source_runs = list(zip(parcels["run"].to_pylist(), fingerprints))
    counts = np.concatenate([p["count"] for p in payloads])
    return pa.table(
        _pack_run(layer << _LAYER_BIT | bucket, source_runs, routes, bucket, counts)
    )


def _count_bucket(parcels: pa.Table) -> pa.Table:
    bucket = parcels["bucket"][0].as_py()
    if bucket < 0:
        return parcels
    payloads = [
        _deserialize_records(load, _ENTRY) for load in parcels["load"].to_pylist()
    ]
    offsets = np.cumsum([len(p) for p in payloads])
    entries = np.concatenate(payloads)
    del payloads
    order, is_first = _sort_and_group(entries["hash"].copy(), entries["check"].copy())
    counts = np.empty(len(entries), np.uint32)
    counts[order] = _totals(entries["count"][order], is_first)[np.cumsum(is_first) - 1]
    by_run = (np.split(values, offsets[:-1]) for values in (counts, entries["slot"]))
    return _pack_responses(zip(parcels["run"].to_pylist(), *by_run))


def _propagate_responses(parcels: pa.Table, layer: int) -> pa.Table:
    """Forward a relay's responses to its source runs. Earlier layers' manifests pass through."""
    is_relay = parcels["run"][0].as_py() >> _LAYER_BIT == layer
    return _pack_responses(_iter_text_counts(parcels)) if is_relay else parcels


def _pack_responses(
    run_counts: Iterable[tuple[int, np.ndarray, np.ndarray]],
) -> pa.Table:
    """Build responses from (run, counts, slots) tuples, keeping only counts greater than 1."""
    rows = []
    for run, counts, slots in run_counts:
        if len(duplicates := np.flatnonzero(counts > 1)):
            responses = np.empty(len(duplicates), _ANSWER)
            responses["slot"], responses["count"] = (
                slots[duplicates],
                counts[duplicates],
            )
            rows.append((0, run, _serialize_records(responses)))
    return pa.table(to_record_batch(rows, _PARCEL))


def _iter_text_counts(parcels: pa.Table) -> Iterator[tuple[Any, np.ndarray, Any]]:
    """Yield (key, counts, note) for each text in a run."""
    manifest, *payloads = parcels.sort_by("bucket")["load"].to_pylist()
    text_metadata, duplicate_slots, canonical_slots = pickle.loads(manifest)
    offsets = np.cumsum([size for _, size, _ in text_metadata])
    counts = np.ones(offsets[-1], np.uint32)
    for payload in payloads:
        responses = _deserialize_records(payload, _ANSWER)
        counts[responses["slot"]] = responses["count"]
    counts[duplicate_slots] = counts[canonical_slots]
    for (key, size, note), end in zip(text_metadata, offsets.tolist()):
        yield key, counts[end - size : end], note


def _summarise_run(
    parcels: pa.Table, summarise: Callable, schema: pa.Schema
) -> pa.Table:
    rows = [
        (key, *summary)
        for key, counts, note in _iter_text_counts(parcels)
        if (summary := summarise(counts, note)) is not None
    ]
    return pa.table(to_record_batch(rows, schema))


def _totals(counts: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    totals = np.add.reduceat(counts, np.flatnonzero(is_first), dtype=np.int64)
    return np.minimum(totals, _MAX_COUNT)


def _sort_and_group(
    hashes: np.ndarray, checks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the fingerprints, and a mask marking the start of each group."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    is_first = changes(sorted_hashes, checks[order])
    if np.array_equal(is_first, changes(sorted_hashes)):
        return order, is_first
    # Fall back to the slower two-key sort only when equal hashes have different checks.
    order = np.lexsort((checks, hashes))
    return order, changes(sorted_hashes, checks[order])


def _serialize_records(records: np.ndarray) -> bytes:
    """Serialize records grouped by byte position, which improves shuffle compression."""
    return records.view(np.uint8).reshape(len(records), -1).T.tobytes()


def _deserialize_records(load: bytes, dtype: np.dtype) -> np.ndarray:
    byte_planes = np.frombuffer(load, np.uint8).reshape(dtype.itemsize, -1)
    return np.ascontiguousarray(byte_planes.T).view(dtype).ravel()
