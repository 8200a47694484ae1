"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import kept


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; ``root`` is the least node it can reach.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its least neighbour, then its smaller ones. Long chains
    shorten by a factor each round. All steps are joins and minimum
    aggregations over the link table; the driver sees one checksum a round.
    """
    links = kept(_ordered(links))
    before = None
    while True:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
        both = both.union(links.select("b", "a"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lower)
        links = kept(_ordered(small))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    pair = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return pair.filter("a > b").distinct()
