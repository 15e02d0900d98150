"""Steps between counties and sets of drugs, against plain versions on small made-up tables."""

from __future__ import annotations

import random

import pytest

from claimlens.operators.distances import steps_to_nearest


@pytest.mark.parametrize("seed", [1, 2])
def test_steps_equal_a_plain_search(spark, seed):
    """Random places, with cycles and with nodes that reach no goal."""
    rng = random.Random(seed)
    rows = {(f"n{rng.randrange(60):02}", rng.randrange(45)) for _ in range(85)}
    goals = ["n03", "n17", "n31", "elsewhere"]
    expected = {g: (0, g) for g in goals}
    level = 0
    while any(steps == level for steps, _ in expected.values()):
        found: dict[str, str] = {}
        for near in [n for n, (steps, _) in expected.items() if steps == level]:
            for other in {b for a, p in rows if a == near for b, q in rows if q == p} - set(expected):
                found[other] = min(found.get(other, "z"), expected[near][1])
        level += 1
        expected |= {n: (level, goal) for n, goal in found.items()}
    assert level > 2 and len(expected) < 60
    odd = [*rows, *list(rows)[:5], (None, 1), ("n03", None)]
    result = steps_to_nearest(
        spark.createDataFrame(odd, "node string, place long"), spark.createDataFrame([(g,) for g in [*goals, None]], "g string")
    )
    assert sorted(map(tuple, result.collect())) == sorted((n, *found) for n, found in expected.items())
