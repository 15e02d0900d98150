"""Helpers to run reference SQL in DuckDB and compare row multisets."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("prescription", "prescriber", "drug", "fips_county", "population", "cbsa", "overdose_deaths", "zip_county")


def duck_connection(tables_dir: str):
    """An in-memory DuckDB with one view per table of ``tables_dir``."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        return ("f", None if math.isnan(value) else round(value, 6))
    if isinstance(value, decimal.Decimal):
        return ("d", value)
    if isinstance(value, (datetime.date, datetime.datetime)):
        return ("t", value.isoformat())
    if value is None:
        return ("0", None)
    return ("v", value)


def _key(row):
    return tuple((n[0], "" if n[1] is None else str(n[1])) for n in map(_norm, row))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Whether two row lists hold the same multiset, doubles within 1e-9."""
    if len(left) != len(right):
        return False, f"{len(left)} rows against {len(right)}"
    for a, b in zip(sorted(left, key=_key), sorted(right, key=_key)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference: {a} against {b}"
    return True, ""
