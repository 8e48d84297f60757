"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpmatch.llm.text import store


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its least node.

    Links are rewired towards the least node in reach, in turn from larger and
    from smaller neighbours, until every component is a star. The number of
    rounds grows with the logarithm of the longest path. Each round is written
    to the shared folder; only its checksum reaches the driver.
    """
    links = store(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        # Large star: every larger neighbour of a node goes to the node's least neighbour.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        # Small star: a node and its smaller neighbours go to the least of them.
        links = store(links, "links")
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = store(moved.where("a != b").union(least).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
