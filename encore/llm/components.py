"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import staged


def _lowest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of every ``a``. Stored, so that the join below can split a hot node's edges."""
    return staged(edges.groupBy("a").agg(F.min("b").alias("low")), "lowest-neighbours")


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b: long); component is its smallest node.

    Each pass links the larger neighbours of a node to its smallest one, then the smaller
    ones, until only stars are left; that takes a number of passes logarithmic in the
    graph's size. Loops and repeated edges are harmless; NULL ends are ignored.
    """
    edges = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = staged(both.join(_lowest(both), "a").where("b > a")
                       .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct(), "large-stars")
        low = _lowest(large)
        edges = staged(large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "edges")
