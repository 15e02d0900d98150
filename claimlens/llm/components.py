"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import saved


def _least_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("least"))


def _contracted(edges: DataFrame) -> DataFrame:
    """One round on edges u > v: hang each node's larger neighbours on its least
    neighbour, then each node's smaller neighbours likewise."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = _least_neighbours(both).select("u", F.least("u", "least").alias("least"))
    large = (
        both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
    )
    low = _least_neighbours(large)
    small = large.join(low, "u").where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return small.union(low.select("u", F.col("least").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For links (u, v) between numbers, every linked node's component.

    Returns (id, component): component is the smallest number reachable, and
    nodes that are their own smallest are left out. Works for any order and
    repetition of links; links with NULL or from a node to itself count for
    nothing. Each round is two grouped minima and two joins on tables no larger
    than the links, and the number of rounds grows with the logarithm of the
    longest chain.
    """
    edges = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = saved(edges, "components")
    state = None
    while True:
        total = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if total == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        state = total
        edges = saved(_contracted(edges), "components")
