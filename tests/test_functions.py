"""Exact rounding, currency text and keyword labels against exact arithmetic."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from claimlens.functions.labels import keyword_label
from claimlens.functions.numeric import money_text, rounded_percent, rounded_ratio


def expected_round(value: Fraction, places: int = 2) -> float:
    """Round an exact fraction half away from zero."""
    scaled = value * 10**places
    sign = -1 if scaled < 0 else 1
    units = (abs(scaled) * 2 + 1) // 2
    return float(sign * units) / 10**places


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(-(10**6), 10**6)),
        min_size=40,
        max_size=40,
    )
)
def test_rounded_ratio_matches_exact_arithmetic(spark, pairs):
    pairs = pairs + [(201, 200), (-201, 200), (1, 3), (2, 3), (5, 0), (0, 7), (1, -8)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    want = [None if d == 0 else expected_round(Fraction(n, d)) for n, d in pairs]
    assert got == want


def test_rounded_ratio_with_money_scale(spark):
    df = spark.createDataFrame(
        [(Decimal("201.00"), 200), (Decimal("0.05"), 10), (Decimal("-0.05"), 10), (None, 3)],
        "cost decimal(18,2), days long",
    )
    got = [r[0] for r in df.select(rounded_ratio("cost", "days", scale=2)).collect()]
    assert got == [1.01, 0.01, -0.01, None]


def test_rounded_percent_half_way(spark):
    df = spark.createDataFrame([(2469, 20000), (1, 8)], "a long, b long")
    got = [r[0] for r in df.select(rounded_percent("a", "b")).collect()]
    # 12.345 and 12.5 exactly: both round away from zero.
    assert got == [12.35, 12.5]


def test_money_text(spark):
    df = spark.createDataFrame(
        [(Decimal("1234567.80"),), (Decimal("0.00"),), (Decimal("-1000.10"),), (None,)], "x decimal(28,2)"
    )
    got = [r[0] for r in df.select(money_text("x")).collect()]
    assert got == ["$1,234,567.80", "$0.00", "-$1,000.10", None]


def test_keyword_label_first_match_ignores_case(spark):
    df = spark.createDataFrame([("codeine-HYDROCODONE",), ("Oxymorphone ER",), ("ASPIRIN",), (None,)], "name string")
    label = keyword_label("name", ["hydrocodone", "oxycodone", "oxymorphone", "codeine"], ["H", "OC", "OM", "C"])
    assert [r[0] for r in df.select(label).collect()] == ["H", "OM", None, None]
