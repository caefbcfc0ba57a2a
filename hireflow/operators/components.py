"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.sinks.staging import Staged


def _star(edges: DataFrame, keep: str) -> DataFrame:
    """Points each node's neighbours (those that satisfy `keep`) and the node
    itself at the smallest of them all."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = edges.join(lowest, "a").where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); a component is named
    by its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller ones do. Chains halve each
    time, so the number of rounds grows with the logarithm of the longest one.
    Edges with a NULL end or with two equal ends are ignored.
    """
    current = Staged(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        large = _star(_both_ways(current.df), "b > a")
        small = Staged(_star(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "b <> low"),
                       "components")
        current.discard()
        current = small
        # The same edges twice in a row: every node points straight at its root.
        now = current.df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = current.df.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.df.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
