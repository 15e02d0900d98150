"""Communities against merging the two best ones again and again."""

from __future__ import annotations

import random
from itertools import combinations

from claimlens.operators.communities import communities


def quality(ties: dict[tuple[int, int], int], division: dict[int, int]) -> float:
    total = 2 * sum(ties.values())
    inside = sum(2 * w for (a, b), w in ties.items() if division[a] == division[b]) / total
    ends: dict[int, int] = {}
    for (a, b), w in ties.items():
        ends[division[a]] = ends.get(division[a], 0) + w
        ends[division[b]] = ends.get(division[b], 0) + w
    return inside - sum((e / total) ** 2 for e in ends.values())


def merged_one_by_one(nodes: list[int], ties: dict[tuple[int, int], int]) -> dict[int, int]:
    division = {n: n for n in nodes}
    while True:
        now = quality(ties, division)
        best = max(
            (quality(ties, {n: a if c == b else c for n, c in division.items()}), -a, -b)
            for a, b in combinations(sorted(set(division.values())), 2)
        )
        if best[0] <= now + 1e-12:
            return division
        division = {n: -best[1] if c == -best[2] else c for n, c in division.items()}


def test_division_is_as_good_as_merging_and_ignores_row_order(spark):
    rng = random.Random(2)
    nodes = list(range(10, 40))
    ties = {
        (a, b): rng.randint(20, 40) if a % 4 == b % 4 else rng.randint(1, 9)
        for a, b in combinations(nodes, 2)
        if a % 4 == b % 4 or rng.random() < 0.5
    }
    rows = [(str(a), str(b), w) for (a, b), w in ties.items()]
    names = [(str(n),) for n in nodes] + [("alone",), ("10",), (None,)]
    found = []
    for _ in range(2):
        rng.shuffle(rows)
        rng.shuffle(names)
        turned = [(b, a, w) if rng.random() < 0.5 else (a, b, w) for a, b, w in rows]
        frames = spark.createDataFrame(names, "name string"), spark.createDataFrame(turned, "a string, b string, ties long")
        result = communities(*(f.repartition(rng.randint(1, 5)) for f in frames)).collect()
        found.append({r["node"]: r["community"] for r in result})
        assert len(result) == len(nodes) + 1
    assert found[0] == found[1]
    assert found[0].pop("alone") == "alone"
    assert all(c == min(n for n in found[0] if found[0][n] == c) for c in found[0].values())
    division = {int(n): int(c) for n, c in found[0].items()}
    assert quality(ties, division) >= 0.99 * quality(ties, merged_one_by_one(nodes, ties))


def test_graph_without_ties(spark):
    names = spark.createDataFrame([("a",), ("b",)], "n string")
    nothing = spark.createDataFrame([], "a string, b string, ties long")
    assert sorted(map(tuple, communities(names, nothing).collect())) == [("a", "a"), ("b", "b")]
