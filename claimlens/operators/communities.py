"""Divide a graph into communities that are tied more closely inside than chance would have it."""

from __future__ import annotations

from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.sources.intermediate import written

#: Stop when a round raises the quality by less than this part.
_ENOUGH = Fraction(1, 1000)
#: Give up after so many rounds in a row without profit, each with half as many nodes.
_FAILURES = 5


def _whole(column: str) -> F.Column:
    return F.col(column).cast("decimal(19,0)")


def _with_targets(ties: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    """Every node with its ties inside its community (``inside``) and the community it would rather be in, if any."""
    sizes = nodes.groupBy("community").agg(F.sum("ends").alias("size"))
    others = nodes.select(F.col("node").alias("other"), "community")
    to_communities = (
        ties.join(others, "other")
        .select("node", "community", "ties")
        .union(nodes.select("node", "community", F.lit(0).cast("long")))
        .groupBy("node", "community")
        .agg(F.sum("ties").alias("ties"))
    )
    own = nodes.select("node", F.col("community").alias("own"), "ends")
    at_home = F.col("community") == F.col("own")
    size = _whole("size") - F.when(at_home, _whole("ends")).otherwise(F.lit(0))
    loss = _whole("ends") * size - _whole("ties") * F.lit(total).cast("decimal(19,0)")
    rated = to_communities.join(own, "node").join(sizes, "community").withColumn("loss", loss)
    best = F.min(F.when(~at_home, F.struct("loss", "community")))
    stay = F.min(F.when(at_home, F.col("loss")))
    return rated.groupBy("node", F.col("own").alias("community"), "ends").agg(
        F.sum(F.when(at_home, F.col("ties")).otherwise(0)).alias("inside"),
        F.when(best["loss"] < stay, best["community"]).alias("target"),
    )


def _rated(nodes: DataFrame, total: int) -> tuple[Fraction, int]:
    """The quality of a division, and how many nodes would rather be elsewhere."""
    sums = nodes.groupBy("community").agg(
        F.sum("inside").alias("inside"), F.sum("ends").alias("ends"), F.count("target").alias("movers")
    )
    row = sums.agg(F.sum("inside"), F.sum(_whole("ends") * _whole("ends")), F.sum("movers")).first()
    return Fraction(int(row[0]), total) - Fraction(int(row[1]), total * total), row[2]


def _settled(ties: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    """Let nodes move to better communities, half of them at a time, until little is gained."""
    best, kept, parts, failures = None, None, 2, 0
    for step in count():
        tried = written(_with_targets(ties, nodes, total), "communities")
        quality, wanting = _rated(tried, total)
        if best is None or quality > best:
            enough = best is not None and quality - best < _ENOUGH * abs(quality)
            best, kept, movers, parts, failures = quality, tried, wanting, max(parts // 2, 2), 0
            if enough or not movers:
                return kept
        else:
            parts, failures = parts * 2, failures + 1
            if failures > _FAILURES:
                return kept
        chosen = F.pmod(F.xxhash64("node", F.lit(step)), F.lit(min(parts, movers))) == 0
        moved = F.when(chosen & F.col("target").isNotNull(), F.col("target")).otherwise(F.col("community"))
        nodes = kept.select("node", moved.alias("community"), "ends")


def communities(nodes: DataFrame, ties: DataFrame) -> DataFrame:
    """Node and community for every node; a community is named after its smallest node.

    ``nodes`` has one text column, ``ties`` the columns a, b and ties (a whole number),
    one row per pair of different nodes. The quality of a division is the share of ties
    inside communities less the share expected if ties met at random. Every node starts
    alone. In each round, half of the nodes, picked by a hash, move to the community
    where they raise the quality most; if together they lower it, the round is repeated
    with fewer. When little is gained, each community becomes one node and they move in
    the same way, until none does. The result doesn't depend on the order of rows. Nodes
    without ties stay alone.

    A round is one pass over the ties; about twenty are usual for any size of graph.
    """
    ties = written(
        ties.select(F.col("a").alias("node"), F.col("b").alias("other"), "ties").union(ties.select("b", "a", "ties")), "ties"
    )
    ends = ties.groupBy("node").agg(F.sum("ties").alias("ends"))
    names = nodes.toDF("node").where("node IS NOT NULL").distinct()
    whole = names.join(ends, "node", "left").select("node", F.coalesce("ends", F.lit(0)).alias("ends"))
    total = int(ties.agg(F.coalesce(F.sum("ties"), F.lit(0))).first()[0])
    members = written(whole.select("node", F.col("node").alias("community")), "communities")
    while total:
        settled = _settled(ties, whole.withColumn("community", F.col("node")), total)
        merged = settled.select(F.col("node").alias("community"), F.col("community").alias("into"))
        members = written(members.join(merged, "community").select("node", F.col("into").alias("community")), "communities")
        if not merged.where("community <> into").count():
            break
        whole = settled.groupBy("community").agg(F.sum("ends").alias("ends")).withColumnRenamed("community", "node")
        ties = written(
            ties.join(merged.toDF("node", "a"), "node")
            .join(merged.toDF("other", "b"), "other")
            .where("a <> b")
            .groupBy(F.col("a").alias("node"), F.col("b").alias("other"))
            .agg(F.sum("ties").alias("ties")),
            "ties",
        )
    smallest = members.groupBy("community").agg(F.min("node").alias("name"))
    return members.join(smallest, "community").select("node", F.col("name").alias("community"))
