"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlog.llm.tables import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (a > b): every node's partners, and the node itself, are tied to the smallest
    node among them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).distinct())


def _to_larger(links: DataFrame) -> DataFrame:
    """Every node's larger partners are tied to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its
    smallest node.

    Links are re-tied to ever smaller nodes, alternately those to larger and those to
    smaller partners, until every node points at the smallest of its component. That takes
    a number of steps about logarithmic in the longest chain; each moves at most the links.
    Links of a node to itself and links with a missing end are ignored.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        links = stored(_to_smallest(_to_larger(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
