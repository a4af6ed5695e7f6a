"""Connected components of a table of links, by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node near it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """For each node `a` of `links` (`a`, `b`, in any order) but the smallest of its component, that smallest node as `b`.

    Each round ends in a checkpoint, so a lost executor costs one round at
    most. Nothing is collected but a count and a sum of hashes that show
    whether a round changed anything. No links give no rows.
    """
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = links.select(state).first()[0]
    while before[0]:
        links = small_star(large_star(links)).checkpoint()
        after = links.select(state).first()[0]
        if after == before:
            break
        before = after
    return links
