"""The domain-free operators on tiny frames, checked against brute force."""

from __future__ import annotations
from claimlens.operators.ranking import by, common_top_k, top_k, top_k_per_group


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expect(values):
    return sorted(values, key=repr)


def test_top_k_orders_nulls_explicitly(spark):
    df = spark.createDataFrame([("a", 5), ("b", None), ("c", 5), ("d", 9)], "k string, v long")
    first = top_k(df, [by("v", descending=True, nulls_first=True), by("k")], 2)
    assert [tuple(r) for r in first.collect()] == [("b", None), ("d", 9)]
    last = top_k(df, [by("v", descending=True), by("k")], 3)
    assert [tuple(r) for r in last.collect()] == [("d", 9), ("a", 5), ("c", 5)]


def test_top_k_per_group_and_common_items(spark):
    data = [("x", "a", 3), ("x", "b", 2), ("x", "c", 1), ("y", "c", 9), ("y", "a", 8), ("y", "b", 1), (None, "a", 1)]
    df = spark.createDataFrame(data, "g string, item string, v long")
    ranked = top_k_per_group(df, ["g"], [by("v", descending=True), by("item")], 2)
    assert rows(ranked) == rows(
        spark.createDataFrame(
            [("x", "a", 3, 1), ("x", "b", 2, 2), ("y", "c", 9, 1), ("y", "a", 8, 2), (None, "a", 1, 1)],
            "g string, item string, v long, rank int",
        )
    )
    assert rows(common_top_k(ranked, "g", "item", ["x", "y"])) == expect([("a",)])
