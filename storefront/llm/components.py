"""Connected components of a table of links, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.common import kept


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that the links (a, b) reach, for every linked node.

    Each round first ties every node's larger neighbours to its smallest one and then its
    smaller neighbours, so trees flatten quickly; it ends when a round changes nothing.
    """
    edges = kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        tied = larger.join(lowest, "a")
        edges = kept(tied.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest).distinct())
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
