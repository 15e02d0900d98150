"""The reports with the join strategies they get on large inputs.

On a large cluster Spark's size check no longer broadcasts ``prescriber``
or the fact table, so the sort-merge joins are the plans that really run.
Automatic broadcasts are switched off here (explicit hints on bounded
inputs stay), and every report must still return the rows its SQL states.
"""

from __future__ import annotations

import contextlib

import pytest

from claimlens import REFERENCE_SQL, REPORTS
from compare import duck_connection, duck_rows, same_rows

NAMES = sorted(set(REFERENCE_SQL) & set(REPORTS))


@contextlib.contextmanager
def settings(spark, **conf):
    previous = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture(scope="module")
def odd_connection(data_root):
    return duck_connection(f"{data_root}/odd")


@pytest.mark.parametrize("name", NAMES)
def test_report_without_automatic_broadcasts(spark, data_root, odd_connection, name):
    no_broadcast = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    }
    with settings(spark, **no_broadcast):
        got = [tuple(r) for r in REPORTS[name](spark, f"{data_root}/odd").collect()]
    ok, why = same_rows(got, duck_rows(odd_connection, REFERENCE_SQL[name]))
    assert ok, f"{name}: {why}"
