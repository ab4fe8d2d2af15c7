"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscribe.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked to through any chain.

    ``links`` has a row per link between the nodes in columns ``a`` and ``b`` (of one orderable
    type), in either direction; links to itself, repeats and nulls do no harm. Only nodes with a
    link are returned, and each component's smallest node is among them.

    In every round, each node hands its larger neighbours over to its smallest neighbour, then its
    smaller ones. Chains shorten by a factor each time, so rounds grow with the logarithm of the
    longest chain, and they go on until no link changes. The number of links never grows.
    """
    # Every link runs from the larger node to the smaller one.
    larger, smaller = F.greatest(a, b).alias("a"), F.least(a, b).alias("b")
    nodes = cut_lineage(links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(larger, smaller).distinct())
    edges = nodes.where("a <> b")
    state = _state(edges)
    while True:
        edges = cut_lineage(_small_star(_large_star(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    alone = nodes.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).unionByName(
        alone.join(found, "node", "left_anti")
    ).distinct()


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of links (but for hash collisions over both sums at once)."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.bit_xor(F.hash("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to its smallest neighbour, or to itself if none is smaller."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.select(F.col("a").alias("v"), F.col("b").alias("a")).join(smallest, "a", "left").select(F.col("v").alias("a"), F.coalesce("least", "a").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smallest.select("a", F.col("least").alias("b")).unionByName(others).distinct()
