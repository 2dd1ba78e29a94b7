"""Connected components of a graph of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcarbon.llm.scratch import Scratch


def connected(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The smallest node reachable from each linked node: (node, root), without the roots themselves.

    ``links`` has two long columns ``a`` and ``b``. Each round hangs every
    node's larger neighbours, then its smaller ones, on the smallest of them
    (the large-star and small-star steps of Kiveris et al., 2014) until
    nothing changes; the rounds needed grow with the logarithm of the nodes.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = scratch.keep(links.where("a != b").select(larger, smaller).distinct(), f"{name}0")
    state = None
    for turn in range(1, 100):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        middle = scratch.keep(hung.distinct(), f"{name}{turn}large")
        least = middle.groupBy("a").agg(F.min("b").alias("m"))
        joined = middle.join(least, "a")
        hung = joined.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
        scratch.drop(f"{name}{turn - 1}")
        edges = scratch.keep(hung.distinct(), f"{name}{turn}")
        scratch.drop(f"{name}{turn}large")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    raise RuntimeError("components did not settle")
