"""Fitted beta distributions against a fine search over the plain likelihood."""

from __future__ import annotations

from math import lgamma

import numpy as np
import pytest

from claimlens.operators.shrinkage import adjusted_shares


def log_likelihood(counts: list[tuple[int, int]], a: float, b: float) -> float:
    return sum(
        lgamma(k + a) - lgamma(a) + lgamma(n - k + b) - lgamma(b) - lgamma(n + a + b) + lgamma(a + b) for k, n in counts
    )


def searched(counts: list[tuple[int, int]]) -> tuple[float, float]:
    """The best a and b of ever finer grids of their logs."""
    centre, width = np.zeros(2), 9.0
    while width > 1e-7:
        offsets = [(x * width / 5, y * width / 5) for x in range(-5, 6) for y in range(-5, 6)]
        centre = max((centre + o for o in offsets), key=lambda p: log_likelihood(counts, *np.exp(p)))
        width /= 2
    return tuple(np.exp(centre))


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[tuple[int, int]]]:
    """Counts made up for the test."""
    rng = np.random.default_rng(8)

    def drawn(a: float, b: float, members: int) -> list[tuple[int, int]]:
        sizes = rng.integers(11, 3000, members)
        return [(int(rng.binomial(n, p)), int(n)) for n, p in zip(sizes, rng.beta(a, b, members), strict=True)]

    return {"few": drawn(2, 30, 12), "many": drawn(0.4, 6, 80), None: drawn(20, 20, 30)}


def test_shares_follow_the_most_likely_distribution(spark, groups):
    rows = [(g, i, k, n) for g, counts in groups.items() for i, (k, n) in enumerate(counts)]
    members = spark.createDataFrame(rows, "team string, name long, k long, n long").repartition(3)
    best = {g: searched(counts) for g, counts in groups.items()}
    found = adjusted_shares(members, "team", "k", "n").collect()
    assert len(found) == len(rows)
    for r in found:
        a, b = best[r["team"]]
        assert r["adjusted_share"] == pytest.approx((r["k"] + a) / (r["n"] + a + b), abs=1e-6)


@pytest.mark.parametrize(
    ("counts", "shares"),
    [
        ([(0, 20), (0, 300)], [0, 0]),
        ([(20, 20), (30, 30)], [1, 1]),
        ([(5, 20)], [0.25]),
        ([(0, 20), (30, 30), (0, 11)], [0, 1, 0]),
        ([(10, 40), (11, 44), (25, 100)], [0.25, 0.25, 0.25]),
    ],
)
def test_groups_without_a_finite_best_distribution(spark, counts, shares):
    members = spark.createDataFrame([("a", k, n) for k, n in counts], "team string, k long, n long")
    found = {(r["k"], r["n"]): r["adjusted_share"] for r in adjusted_shares(members, "team", "k", "n").collect()}
    assert [found[c] for c in counts] == pytest.approx(shares, abs=1e-12)
