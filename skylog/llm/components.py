"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylog.llm.stored import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Per node ``a``, the smallest of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``; the result has one row ``(node, root)``
    per node that occurs in it. Nodes are hung onto smaller ones in rounds until every node
    hangs directly on its root; the number of rounds grows with the logarithm of the longest
    chain. Each round is one written table under ``folder``. No round gathers a node's
    neighbours: it only joins each with their minimum. Links of a node to itself are ignored.
    """
    falling = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    hung = stored(falling.distinct(), folder, "links-0")
    before, done = None, 0
    while True:
        state = hung.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = hung.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return hung.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        before, done = state, done + 1
        # First every larger neighbour, then every smaller one, moves to the smallest.
        both = hung.unionByName(hung.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            both.join(_nearest(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        smaller = larger.join(_nearest(larger), "a")
        hung = stored(
            smaller.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(smaller.select("a", F.col("low").alias("b")))
            .distinct(),
            folder,
            f"links-{done}",
        )
