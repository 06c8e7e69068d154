"""Connected components of graphs that are held as tables of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from feedwise.session import checkpoint_dir


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours, joined to the smallest node around it instead."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, joined to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that can be reached, for every node of the (a, b) edges between different nodes.

    Each round moves edges towards the smallest nodes, until every node hangs on the root itself;
    the number of rounds grows with the logarithm of the graph's size. Edges are stored between rounds.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        edges = _hang_smaller(_hang_larger(edges).distinct()).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
