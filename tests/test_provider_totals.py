"""Provider totals from late and repeated files, over restarts, against SQL over all rows at once."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import duckdb
import pyarrow.parquet as pq

from claimlens.sources.schemas import PRESCRIPTION
from claimlens.streaming.provider_totals import (
    PROVIDER_TOTALS_UPDATE_SQL,
    read_provider_totals,
    start_provider_totals,
)
from compare import duck_rows, same_rows


def test_totals_follow_the_files(spark, data_root):
    table = pq.read_table(f"{data_root}/odd/prescription.parquet")
    size = -(-table.num_rows // 3)
    landing, out = (tempfile.mkdtemp(prefix=name, dir="/tmp") for name in ("landing-", "totals-"))
    expected = []
    for turn, part in enumerate((2, 0, 1)):
        pq.write_table(table.slice(part * size, size), f"{landing}/{turn}.parquet")
        if turn:
            # Delivered again under another name, with other rows around it.
            pq.write_table(table.slice(2 * size - 500, 1500), f"{landing}/again-{turn}.parquet")
        start_provider_totals(spark, landing, out, f"{out}/checkpoint").awaitTermination()
        con = duckdb.connect()
        con.execute(f"CREATE VIEW prescription AS SELECT * FROM read_parquet('{landing}/*.parquet')")
        expected.append(duck_rows(con, PROVIDER_TOTALS_UPDATE_SQL))
    start_provider_totals(spark, landing, out, f"{out}/checkpoint").awaitTermination()
    for version, rows in [(0, expected[0]), (1, expected[1]), (None, expected[2])]:
        ok, why = same_rows([tuple(r) for r in read_provider_totals(spark, out, version).collect()], rows)
        assert ok, f"version {version}: {why}"


def test_rows_count_apart_by_where_they_have_nulls_and_need_no_state(spark):
    """Equal rows count once, also in a later file; those with the same values in other columns are others."""
    row = {"npi": 1, "drug_name": "A", "total_claim_count": 10, "total_drug_cost": Decimal("1.50")}
    rows = [row, row, row | {"bene_count": 5}, row | {"total_claim_count_ge65": 5}, {"npi": 2, "drug_name": None}]
    landing, out = (tempfile.mkdtemp(prefix=name, dir="/tmp") for name in ("landing-", "totals-"))
    for some in (rows, rows[2:]):
        full = [tuple(r.get(c) for c in PRESCRIPTION.names) for r in some]
        spark.createDataFrame(full, PRESCRIPTION).coalesce(1).write.mode("append").parquet(landing)
        start_provider_totals(spark, landing, out, f"{out}/checkpoint").awaitTermination()
        found = sorted(tuple(r) for r in read_provider_totals(spark, out).collect())
        assert found == [(1, 30, Decimal("4.50"), 1), (2, None, None, 0)]
    assert not os.path.exists(f"{out}/checkpoint/state")
