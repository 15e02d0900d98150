"""Fewest steps to the nearest of some nodes, where nodes are neighbours if they share a place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.sources.intermediate import written


def steps_to_nearest(memberships: DataFrame, goals: DataFrame) -> DataFrame:
    """For every node that can reach a goal: node, steps and nearest.

    ``memberships`` has the columns node and place; two nodes that are in one place are
    neighbours. ``goals`` has one column, the nodes to reach. steps is the fewest moves
    between neighbours to a goal, 0 for a goal itself; nearest is the smallest goal that
    near. NULL is no node and no place.

    The search starts at all goals at once and goes from nodes to their places and from
    there to the places' nodes, so a place with many nodes costs one row for each of them
    and not one for each pair. Every round is written, and looks at the two rounds
    before it to see which nodes are new.
    """
    memberships = memberships.select("node", "place").where("node IS NOT NULL AND place IS NOT NULL").distinct()
    start = goals.toDF("node").where("node IS NOT NULL").distinct().select("node", F.col("node").alias("nearest"))
    rounds = [written(start, "steps")]
    while rounds[-1].count():
        places = rounds[-1].join(memberships, "node").groupBy("place").agg(F.min("nearest").alias("nearest"))
        reached = places.join(memberships, "place").groupBy("node").agg(F.min("nearest").alias("nearest"))
        for earlier in rounds[-2:]:
            reached = reached.join(earlier.select("node"), "node", "left_anti")
        rounds.append(written(reached, "steps"))
    numbered = (r.select("node", F.lit(steps).alias("steps"), "nearest") for steps, r in enumerate(rounds))
    return reduce(DataFrame.union, numbered)
