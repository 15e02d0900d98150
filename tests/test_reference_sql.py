"""Every report against the DuckDB SQL that states its result.

Run on the smallest generated tables and on the odd copy, which carries
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from claimlens import REFERENCE_SQL, REPORTS
from compare import duck_connection, duck_rows, same_rows

FOLDERS = ("sf0.001", "odd")
NAMES = sorted(set(REFERENCE_SQL) & set(REPORTS))


@pytest.fixture(scope="module")
def connections(data_root):
    return {folder: duck_connection(f"{data_root}/{folder}") for folder in FOLDERS}


def test_every_report_but_approximations_has_reference_sql():
    approximate = {name for name in REPORTS if name.startswith("approx_")}
    assert set(REPORTS) - set(REFERENCE_SQL) == approximate


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, data_root, connections, folder, name):
    tables_dir = f"{data_root}/{folder}"
    got = [tuple(r) for r in REPORTS[name](spark, tables_dir).collect()]
    expected = duck_rows(connections[folder], REFERENCE_SQL[name])
    ok, why = same_rows(got, expected)
    assert ok, f"{name} on {folder}: {why}"
