"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.salting import add_salt, with_group_aggregates
from rooftree.llm.staging import StagingArea


def connected_components(edge_list: DataFrame, staging: StagingArea) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Roots have no row of their own. Each iteration shortens all paths without increasing the edge
    count, so long chains converge in a logarithmic number of iterations.
    """
    cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*cols).alias("node"), F.least(*cols).alias("root")
    )
    edges = staging.store(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = staging.store(_small_star(staging.store(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct(F.col("node").alias("centre"), F.col("root").alias("other"))
    reverse = F.struct(F.col("root").alias("centre"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(forward, reverse)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = add_salt(_symmetrize_edges(edges), "other")
    adjacency = with_group_aggregates(
        adjacency, ["centre"], lowest=F.min("other")
    ).filter("other > centre")
    return adjacency.select(
        F.col("other").alias("node"), F.least("centre", "lowest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    adjacency = with_group_aggregates(
        add_salt(edges, "root"), ["node"], lowest=F.min("root")
    )
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return adjacency.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    aggregates = F.count("*").alias("degree"), F.expr(
        "bool_or(other < centre) AS has_root"
    )
    node_stats = _symmetrize_edges(edges).groupBy("centre").agg(*aggregates)
    return node_stats.filter("has_root AND degree > 1").isEmpty()
