"""Near-duplicate document clustering using an exact Jaccard similarity join on parity sketches.

1. Count block frequencies across all sketches and assign each shingle set to the buckets of its
   rarest blocks. By the pigeonhole principle, two similar sets share at least one bucket. Most
   sets share no bucket and are filtered out.
2. Pick each bucket's most representative member as its hub. Buckets with the same hub form a
   candidate group.
3. Compare each member of a candidate group with the hub. This connects a cluster of near
   duplicates with a few comparisons per member, regardless of cluster size.
4. Compare members still outside their group's largest connected component with all other
   members, so that no match is missed.

Comparisons run in tiles of bounded size. Each tile prunes pairs by Hamming distance, verifies the
remaining pairs on their shingles, and emits only the edges that merge two components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.components import connected_components
from rooftree.llm.corpus import Corpus, extract_doc_id, join_results
from rooftree.llm.fingerprints import count_fingerprints
from rooftree.llm.parity_sketch import PROFILE_SCHEMA, SKETCHES_SCHEMA, Sketcher
from rooftree.llm.salting import (
    replicate_per_salt,
    add_salt,
    salt_bitmask,
    with_group_aggregates,
)
from rooftree.llm.staging import StagingArea, scratch_space, store
from rooftree.llm.tasks import to_record_batch, apply_per_row, rows_of
from rooftree.operators.ordering import top_per_group

# Number of shingles on each side of a tile. Bounds task memory without affecting results.
TILE_SHINGLES = 1 << 19

_CIRCLE = ["hub", "band"]
_LINK = pa.schema({"one": pa.binary(), "other": pa.binary()})


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Shingles are n-grams of `shingle_words` words, with ASCII letters lowercased. A shorter text is
    a single shingle. Adds `n_shingles` and `component_id`, the id of the earliest document in the
    row's connected component (possibly its own). There are no false negatives.

    Null or blank texts have no shingles and match nothing. Rows with a null id are clustered
    normally, and `component_id` is null if a cluster contains only such rows. Duplicate rows get
    the same result. Ties, long texts, empty tables and extra columns follow package conventions.
    """
    corpus = Corpus.of(docs, id_col, text_col)
    rows = join_results(
        corpus.rows, _cluster_documents(corpus, threshold, shingle_words)
    )
    output_cols = {
        "n_shingles": F.col("n_shingles"),
        "component_id": extract_doc_id(F.col("root")),
    }
    return corpus.restore(rows, output_cols)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the earliest row of each `cluster_near_duplicates` cluster, with its columns unchanged.

    Ties between rows with the same id and text are broken by the other columns, cast to strings
    and sorted in ascending order.
    """
    corpus = Corpus.of(docs, id_col, text_col)
    roots = _cluster_documents(corpus, threshold, shingle_words).filter("doc = root")
    tiebreakers = [
        corpus.input(name).cast("string") for name in corpus.names if name != text_col
    ]
    rows = top_per_group(corpus.rows, ["doc"], tiebreakers, 1, "copy_no")
    return corpus.restore(join_results(rows, roots, how="semi"), {})


def _cluster_documents(
    corpus: Corpus, threshold: float, shingle_words: int
) -> DataFrame:
    """Return each distinct `doc` with `n_shingles` and `root`, its cluster's earliest document."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    sketcher = Sketcher(shingle_words, Fraction(threshold).limit_denominator(1_000_000))
    texts = corpus.as_bytes()
    with scratch_space(texts.sparkSession) as staging:
        profiles = count_fingerprints(
            texts, sketcher.block_keys, sketcher.profile, PROFILE_SCHEMA, 1 / 7
        )
        profiles = add_salt(staging.store(profiles), "doc")
        # Collapse documents with identical shingle sets into one node before the join.
        shingle_sets = profiles.filter("reach > 1").groupBy(
            "content", "n_shingles", "reach"
        )
        shingle_sets = staging.store(
            shingle_sets.agg(
                F.min("doc").alias("node"),
                F.count("*").alias("n_copies"),
                F.any_value("counts").alias("counts"),
                salt_bitmask(),
            )
        )
        nodes = staging.store(
            _sketch_nodes(shingle_sets.filter("reach > n_copies"), texts, sketcher)
        )
        roots = shingle_sets.join(
            _cluster_nodes(nodes, sketcher, staging), "node", "left"
        )
        roots = replicate_per_salt(
            roots.select("content", "salts", F.coalesce("root", "node").alias("root"))
        )
        members = profiles.join(roots, ["content", "salt"], "left")
        root = F.coalesce("root", "doc").alias("root")
        return store(members.select("doc", "n_shingles", root).distinct())


def _sketch_nodes(
    shingle_sets: DataFrame, texts: DataFrame, sketcher: Sketcher
) -> DataFrame:
    nodes = join_results(
        texts.toDF("node", "data").dropDuplicates(["node"]), shingle_sets, "node"
    )
    sketches = apply_per_row(
        sketcher.sketches, SKETCHES_SCHEMA, *map(F.col, ("data", "counts", "n_copies"))
    )
    return nodes.select("node", "n_shingles", "data", sketches.alias("sketches"))


def _cluster_nodes(
    nodes: DataFrame, sketcher: Sketcher, staging: StagingArea
) -> DataFrame:
    """Return connected components as (`node`, `root`), using edges within candidate groups."""
    sketches = nodes.select("node", "n_shingles", "data", F.inline("sketches"))
    members = add_salt(staging.store(_candidate_groups(sketches)), "node")

    singletons = members.withColumn("component", F.col("node"))
    sizes = members.groupBy(*_CIRCLE).agg(
        F.count("*").alias("n_members"), salt_bitmask()
    )
    tiles = _assign_tiles(
        singletons,
        sizes.withColumn("n_probes", F.lit(1)),
        F.col("node") == F.col("hub"),
    )
    roots = connected_components(_find_edges(tiles, sketches, sketcher), staging)

    members = members.join(roots, "node", "left")
    members = members.withColumn("component", F.coalesce("root", "node"))
    component_sizes = members.groupBy(*_CIRCLE, "component").agg(
        F.count("*").alias("size"), salt_bitmask()
    )
    sizes = component_sizes.groupBy(*_CIRCLE).agg(
        F.expr("sum(size) AS n_members"),
        F.expr("sum(size) - max(size) AS n_probes"),
        F.expr("max(struct(size, component)).component AS largest"),
        F.expr("bit_or(salts) AS salts"),
    )
    tiles = _assign_tiles(
        members, sizes.filter("n_probes > 0"), F.col("component") != F.col("largest")
    )
    new_edges = staging.store(_find_edges(tiles, sketches, sketcher))
    return (
        roots
        if new_edges.isEmpty()
        else connected_components(roots.union(new_edges), staging)
    )


def _candidate_groups(sketches: DataFrame) -> DataFrame:
    """Group nodes by bucket and return the distinct (`hub`, `band`, `node`) of shared buckets."""
    postings = sketches.select(
        F.explode("buckets").alias("bucket"), "node", "band", "n_private"
    )
    aggregates = {
        "typical": F.min(F.struct("n_private", "node")),
        "n_members": F.count("*"),
    }
    is_shared = F.col("n_members") > 1
    candidates = with_group_aggregates(
        add_salt(postings, "node"), ["bucket", "band"], is_shared, **aggregates
    )
    return candidates.select(
        F.col("typical.node").alias("hub"), "band", "node"
    ).distinct()


def _assign_tiles(members: DataFrame, sizes: DataFrame, is_probe: Column) -> DataFrame:
    """Split each candidate group into a tile grid, hashing probes to rows and members to columns.

    Adds `probes` and `is_probed`, the tile numbers in which each member is a probe and a
    comparison target, respectively.
    """
    nodes_per_side = F.greatest(F.lit(1), TILE_SHINGLES / F.pow(2, "band"))
    n_rows, n_columns = (
        F.ceil(F.col(name) / nodes_per_side) for name in ("n_probes", "n_members")
    )
    row, column = (F.pmod(F.xxhash64("node"), size) for size in (n_rows, n_columns))
    row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    column_tiles = F.sequence(column, n_rows * n_columns - 1, n_columns)
    role_cols = {
        "probes": F.when(is_probe, row_tiles).otherwise(F.array()),
        "is_probed": column_tiles,
    }
    return members.join(replicate_per_salt(sizes), [*_CIRCLE, "salt"]).withColumns(
        role_cols
    )


def _find_edges(
    members: DataFrame, sketches: DataFrame, sketcher: Sketcher
) -> DataFrame:
    assignments = join_results(sketches, members, ["node", "band"])
    assignments = assignments.withColumn(
        "number", F.explode(F.array_union("probes", "is_probed"))
    )
    role_cols = [
        F.expr(f"array_contains({name}, number) {name}")
        for name in ("probes", "is_probed")
    ]
    tile = F.struct(*_CIRCLE, "number").alias("tile")
    tiles = assignments.select(
        tile, *role_cols, "node", "component", "n_shingles", "bits", "data"
    )
    tiles = tiles.repartition("tile").sortWithinPartitions("tile", "node")
    return tiles.mapInArrow(
        partial(_find_edges_in_batches, sketcher), "one binary, other binary"
    )


def _find_edges_in_batches(
    sketcher: Sketcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = groupby(rows_of(batches), key=lambda row: row[0])
    edges = (edge for _, rows in tiles for edge in _find_edges_in_tile(sketcher, rows))
    return (to_record_batch(chunk, _LINK) for chunk in batched(edges, 4096))


def _find_edges_in_tile(
    sketcher: Sketcher, rows: Iterable[tuple]
) -> Iterator[tuple[bytes, bytes]]:
    _, is_probe, is_probed, nodes, components, sizes, bits, texts = zip(*rows)
    label_by_component = {
        component: label for label, component in enumerate(components)
    }
    labels = np.array([label_by_component[component] for component in components])
    is_probed = np.array(is_probed)
    sizes = np.array(sizes)
    bits = np.array(bits).view(np.uint64)
    for probe in np.flatnonzero(is_probe):
        targets = np.flatnonzero(is_probed & (labels != labels[probe]))
        hamming = np.bitwise_count(bits[targets] ^ bits[probe]).sum(
            axis=1, dtype=np.int64
        )
        for target in targets[
            sketcher.may_be_similar(sizes[probe], sizes[targets], hamming)
        ]:
            if labels[target] != labels[probe] and sketcher.are_similar(
                texts[probe], texts[target]
            ):
                labels[labels == labels[target]] = labels[probe]
                yield nodes[probe], nodes[target]
