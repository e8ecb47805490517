"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import checkpoint_root, materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with a link, the component named by its smallest node.

    Links count in both directions; links with a NULL end or from a node to
    itself are ignored. Each round hangs a node's larger, then its smaller
    neighbours onto the smallest node near it, until only stars are left.
    Rounds grow with the logarithm of the component size, and every step is a
    join or an aggregate that Spark can split, so one huge component is no
    special case.
    """
    checkpoint_root(links.sparkSession)
    edges = materialize(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                        .where(f"`{a}` <> `{b}`").distinct())
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select("component", "node"))
        nearest = both.groupBy("node").agg(F.min("component").alias("low"))
        larger = (both.join(nearest, "node").where("component > node")
                  .select(F.col("component").alias("node"), F.least("node", "low").alias("component")).distinct())
        lowest = larger.groupBy("node").agg(F.min("component").alias("low"))
        smaller = (larger.join(lowest, "node").where("component > low")
                   .select(F.col("component").alias("node"), F.col("low").alias("component")))
        edges = materialize(smaller.union(lowest).distinct())
    return edges


def _state(edges: DataFrame) -> tuple:
    """A digest of the links, equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))).first())
