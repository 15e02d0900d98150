"""Rankings: overall top-k, top-k within each segment, and items common to
the top-k of several segments.

All three keep the work distributed.  ``top_k`` is an ``orderBy`` followed by
a ``limit``, which Spark plans as ``TakeOrderedAndProject``: every partition
keeps its own k best rows and only those reach the final merge.
``top_k_per_group`` filters a ``row_number`` window, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle, so a segment holding a third
of all rows still ships only k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by(column: str, descending: bool = False, nulls_first: bool | None = None) -> Column:
    """A sort key with explicit NULL placement.

    ``nulls_first`` defaults to NULLs last, whatever the direction, so a
    missing value never wins a ranking unless asked to.
    """
    col = F.col(column)
    first = bool(nulls_first)
    if descending:
        return col.desc_nulls_first() if first else col.desc_nulls_last()
    return col.asc_nulls_first() if first else col.asc_nulls_last()


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order`` (ties broken by it)."""
    if k < 0:
        raise ValueError("k must not be negative")
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group, with their rank as an int column.

    Ranks are positions (``row_number``), so ties are broken by ``order``
    and every group contributes at most ``k`` rows.  NULL group keys form one
    group of their own.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    window = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_column, F.row_number().over(window))
    return ranked.where(F.col(rank_column) <= k)


def common_top_k(ranked: DataFrame, group: str, item: str, groups: Sequence) -> DataFrame:
    """Distinct items that appear in the ranked rows of every listed group.

    ``ranked`` holds the top rows of each group (for example the output of
    :func:`top_k_per_group`); an item qualifies when it occurs for all
    distinct values of ``groups``.  This is an ``INTERSECT`` of the per-group
    lists written as one aggregation, so the input is scanned once.
    """
    wanted = list(dict.fromkeys(groups))
    if not wanted:
        return ranked.select(item).limit(0)
    return (
        ranked.where(F.col(group).isin(wanted))
        .groupBy(item)
        .agg(F.count_distinct(group).alias("_segments"))
        .where(F.col("_segments") == len(wanted))
        .select(item)
    )
