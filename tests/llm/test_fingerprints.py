from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rooftree.functions.hashing import mix64
from rooftree.llm import fingerprints
from rooftree.llm.fingerprints import Fingerprints, count_fingerprints, word_hashes
from tests.llm.support import make_random_text


@pytest.mark.parametrize("max_fan_out", [fingerprints.MAX_FAN_OUT, 5, 3])
def test_counts_are_exact_for_any_number_of_shuffle_hops(
    spark, monkeypatch, max_fan_out
):
    monkeypatch.setattr(fingerprints, "MAX_FAN_OUT", max_fan_out)
    monkeypatch.setattr(fingerprints, "RUN_ENTRIES", 200)
    texts = [
        "",
        "hot " * 500,
        *(f"hot {make_random_text(n, 40, n_letters=3)}" for n in range(120)),
    ]
    rows = [(bytes([i]), text.encode()) for i, text in enumerate(texts)]
    counts_df = count_fingerprints(
        spark.createDataFrame(rows, "key binary, data binary"),
        lambda data: Fingerprints(word_hashes(data), note=len(data)),
        lambda counts, n_bytes: (counts.tolist(), n_bytes),
        "counts array<bigint>, n_bytes bigint",
        per_byte=1 / 5,
    )
    word_counts = Counter(" ".join(texts).split())
    assert [(row.counts, row.n_bytes) for row in sorted(counts_df.collect())] == [
        ([word_counts[word] for word in text.split()], len(text)) for text in texts
    ]


@pytest.mark.parametrize("n_buckets", [1, 8192, 8193, 20_000_000, 3_000_000_000])
def test_routing_limits_fan_out_and_reaches_target_bucket(n_buckets):
    topology = fingerprints._ShuffleTopology.to(n_buckets, fingerprints.MAX_FAN_OUT)
    hashes = mix64(np.arange(1, 200_000, dtype=np.uint64))
    current_bucket = 2**64 - 1
    for hop in range(topology.n_hops):
        next_buckets = topology.next_stops(hashes, hop, current_bucket)
        assert len(np.unique(next_buckets)) <= fingerprints.MAX_FAN_OUT
        hashes = hashes[next_buckets == next_buckets[0]]
        current_bucket = int(next_buckets[0])
    assert current_bucket == (int(hashes[0]) >> 32) * n_buckets >> 32


def test_intermediate_hop_merges_hot_fingerprint_into_one_entry():
    topology = fingerprints._ShuffleTopology.to(100, 10)
    skewed_docs = [(b"", Fingerprints(np.full(3, 7, np.uint64)))]
    batches = [
        fingerprints._pack_run(run_id, skewed_docs, topology, here=0)[:1]
        for run_id in range(50)
    ]
    block, _ = fingerprints._merge_and_forward(
        pa.Table.from_batches(batches), topology, 1
    ).to_pylist()
    entries = fingerprints._deserialize_records(block["load"], fingerprints._ENTRY)
    assert entries[["hash", "count"]].tolist() == [(7, 150)]


def test_single_shuffle_distributes_buckets_evenly_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "4"})
    blocks_df = spark.range(60).selectExpr(
        "id % 12 AS bucket", "id AS run", "X'00' AS load"
    )
    one_per_bucket = fingerprints._apply_per_bucket(
        blocks_df, lambda group: group.slice(0, 1)
    )
    assert (
        one_per_bucket._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    bucket_counts = Counter(
        partition
        for (partition,) in one_per_bucket.select(F.spark_partition_id()).collect()
    )
    assert bucket_counts == {0: 3, 1: 3, 2: 3, 3: 3}
