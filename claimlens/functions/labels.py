"""Rule-based labels: ordered conditions where the first match wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """A ``CASE WHEN`` chain: the label of the first rule whose condition holds.

    A NULL condition counts as false, so a NULL input falls through to the
    next rule and finally to ``default`` (NULL when not given).
    """
    if not rules:
        return F.lit(default).cast("string")
    condition, label = rules[0]
    expr = F.when(condition, F.lit(label))
    for condition, label in rules[1:]:
        expr = expr.when(condition, F.lit(label))
    return expr.otherwise(F.lit(default).cast("string"))


def keyword_label(
    text: Column | str,
    keywords: Sequence[str],
    labels: Sequence[str] | None = None,
    ignore_case: bool = True,
) -> Column:
    """Label ``text`` by the first keyword it contains, in the given order.

    ``labels`` gives the output text per keyword (the keyword itself when
    omitted).  Matching is a plain substring test, case-insensitive by
    default; text matching no keyword, or NULL text, gets NULL.
    """
    col = F.col(text) if isinstance(text, str) else text
    labels = list(labels) if labels is not None else list(keywords)
    if ignore_case:
        rules = [(F.lower(col).contains(kw.lower()), lab) for kw, lab in zip(keywords, labels)]
    else:
        rules = [(col.contains(kw), lab) for kw, lab in zip(keywords, labels)]
    return first_match(rules, None)


def flag_is(column: Column | str, value: str = "Y") -> Column:
    """Exact flag test that treats NULL as false."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col == F.lit(value), F.lit(False))


def classify(df: DataFrame, rules: Sequence[tuple[Column, str]], default: str | None, name: str) -> DataFrame:
    """Append column ``name``: the label of the first rule that holds, else ``default``."""
    return df.withColumn(name, first_match(rules, default))
