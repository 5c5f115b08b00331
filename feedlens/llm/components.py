"""Connected components of links between ids, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, component) for every id in `links` (a, b): the smallest id it can reach.

    Alternates two steps on (child, parent) pairs until nothing changes: hang the larger
    neighbours of each id on its smallest one, then its smaller neighbours. The number of
    rounds grows with the logarithm of the longest chain, and no task holds a component.
    Links from an id to itself give a component of that id alone.
    """
    tree = scratch.table(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .distinct())
    alone = tree.where("u = v").select("u", "v")
    tree, state = tree.where("u > v"), None
    while state != (state := _state(tree)):
        both = tree.union(tree.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        tree = scratch.table(small.union(least).distinct())
    members = tree.select(F.col("u").alias("id"), F.col("v").alias("component"))
    roots = tree.union(alone).select(F.col("v").alias("id"), F.col("v").alias("component"))
    return members.union(roots).groupBy("id").agg(F.min("component").alias("component"))


def _state(tree: DataFrame) -> tuple:
    """A fingerprint of the pairs, whatever their order."""
    return tuple(tree.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
