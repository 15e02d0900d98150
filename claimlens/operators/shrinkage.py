"""Correct shares of small counts for chance, by what the members of a group have in common.

The true shares in a group are taken to follow one beta distribution, and each count to
be binomial with its member's true share. The distribution that makes a group's counts
most likely is fitted from how often each count occurs, not from the members, so a
group's fit takes one task no matter how many members it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHIFT = np.arange(12.0)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 12
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    return (y - 0.5) * np.log(y) - y + np.log(2 * np.pi) / 2 + series - np.log(x[:, None] + _SHIFT).sum(axis=1)


def _digamma(x: np.ndarray) -> np.ndarray:
    y = x + 12
    series = 1 / (12 * y**2) - 1 / (120 * y**4) + 1 / (252 * y**6) - 1 / (240 * y**8)
    return np.log(y) - 1 / (2 * y) - series - (1 / (x[:, None] + _SHIFT)).sum(axis=1)


def _trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 12
    series = 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / (42 * y**7) - 1 / (30 * y**9)
    return 1 / y + 1 / (2 * y**2) + series + (1 / (x[:, None] + _SHIFT) ** 2).sum(axis=1)


class _Counts:
    """How often each value occurs, for the terms of the likelihood that depend on one parameter."""

    def __init__(self, values: np.ndarray, times: np.ndarray) -> None:
        self.values, self.times = values.astype(float), times.astype(float)

    def _over(self, function, parameter: float) -> float:
        return float(self.times @ (function(self.values + parameter) - function(np.array([parameter]))))

    def log_rise(self, parameter: float) -> tuple[float, float, float]:
        """Sum of the logs of parameter * (parameter + 1) * ... with a factor per count, and two derivatives."""
        return tuple(self._over(f, parameter) for f in (_log_gamma, _digamma, _trigamma))

    def total(self) -> float:
        return float(self.times @ self.values)

    def squares(self) -> float:
        return float(self.times @ self.values**2)


def beta_prior(hits: _Counts, misses: _Counts, sizes: _Counts) -> tuple[float, float]:
    """Mean and weight (a + b) of the beta distribution that makes the counts most likely.

    The weight is infinite if the counts vary no more than by chance, and 0 if every
    member has only hits or only misses.
    """
    mean = hits.total() / sizes.total()
    if mean in (0.0, 1.0) or sizes.times.sum() == 1:
        return mean, np.inf
    if sizes.squares() == hits.squares() + misses.squares():
        return mean, 0.0
    spread = (hits.squares() - hits.total()) / mean + (misses.squares() - misses.total()) / (1 - mean)
    if spread <= sizes.squares() - sizes.total():
        return mean, np.inf

    def rated(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log likelihood at the logs of a and b, with its gradient and second derivatives."""
        a, b = np.exp(point)
        (fa, da, ca), (fb, db, cb), (fs, ds, cs) = hits.log_rise(a), misses.log_rise(b), sizes.log_rise(a + b)
        slope = np.array([a * (da - ds), b * (db - ds)])
        cross = -a * b * cs
        return fa + fb - fs, slope, np.array([[a * a * (ca - cs) + slope[0], cross], [cross, b * b * (cb - cs) + slope[1]]])

    starts = [np.log([mean * weight, (1 - mean) * weight]) for weight in 10.0 ** np.arange(-2, 7)]
    point = max(starts, key=lambda start: rated(start)[0])
    value, slope, bend = rated(point)
    for _ in range(200):
        # Newton's step where the likelihood is concave, else uphill; halved until it gains.
        values, axes = np.linalg.eigh(bend)
        step = axes @ ((axes.T @ slope) / np.maximum(np.abs(values), 1e-12))
        step *= min(1.0, 2 / max(np.abs(step).max(), 1e-300))
        while np.abs(step).max() > 1e-13:
            tried = rated(point + step)
            if tried[0] > value or np.abs(tried[1]).sum() < np.abs(slope).sum() and tried[0] >= value - 1e-9 * abs(value):
                break
            step /= 2
        else:
            break
        point = point + step
        value, slope, bend = tried
    a, b = np.exp(point)
    return a / (a + b), a + b


def _fit(rows: pa.Table) -> pa.Table:
    kind, value, times = (rows[c].to_numpy(zero_copy_only=False) for c in ("kind", "value", "times"))
    mean, weight = beta_prior(*(_Counts(value[kind == k], times[kind == k]) for k in range(3)))
    return pa.table({"team": rows["team"].slice(0, 1), "mean": [mean], "weight": [float(weight)]})


def adjusted_shares(members: DataFrame, group: str, hits: str, size: str) -> DataFrame:
    """``members`` with adjusted_share, each member's most likely share given those of its group.

    ``hits`` and ``size`` are whole-number columns with 0 <= hits <= size and size above
    0. NULL is a group of its own. Where counts vary no more than by chance, all members
    get the group's share; a group of one keeps its own.
    """
    team = F.struct(F.col(group).alias("name"))
    counts = F.array(F.col(hits), F.col(size) - F.col(hits), F.col(size))
    occurring = (
        members.select(team.alias("team"), F.posexplode(counts).alias("kind", "value"))
        .groupBy("team", "kind", "value")
        .agg(F.count("*").alias("times"))
    )
    priors = occurring.groupBy("team").applyInArrow(
        _fit, f"team struct<name: {members.schema[group].dataType.simpleString()}>, mean double, weight double"
    )
    priors = priors.select("team.name", "mean", "weight")
    mean, weight = priors["mean"], priors["weight"]
    share = (members[hits] + mean * weight) / (members[size] + weight)
    return members.join(priors, members[group].eqNullSafe(priors["name"])).select(
        *(members[c] for c in members.columns), F.when(weight < float("inf"), share).otherwise(mean).alias("adjusted_share")
    )
