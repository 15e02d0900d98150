"""Fragments for the DuckDB SQL that states what some reports return.

Each report module keeps, beside its DataFrame code, a SQL text computing the
same result from views named like the tables.  The tests run that SQL in
DuckDB and compare.  These helpers spell the exact rounding rule in SQL so
that both sides round the same exact ratio.
"""

from __future__ import annotations


def rounded_ratio_sql(numerator: str, denominator: str, places: int = 2, scale: int = 0) -> str:
    """SQL for ``numerator / denominator`` rounded half away from zero, DOUBLE.

    Works on exact integers (decimals scaled by ``10**scale``); NULL when an
    input is NULL or the denominator is 0.
    """
    f = 10**scale
    p = 10**places
    n = f"CAST(({numerator}) * {f} AS HUGEINT)"
    d = f"CAST(({denominator}) * {f} AS HUGEINT)"
    return (
        f"(CASE WHEN ({denominator}) = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * {p} + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {p} END)"
    )


def rounded_percent_sql(part: str, whole: str, places: int = 2, scale: int = 0) -> str:
    """SQL for ``100 * part / whole`` rounded half away from zero."""
    return rounded_ratio_sql(f"({part}) * 100", whole, places=places, scale=scale)
