"""Streams fed in stages, stopped and restarted, against the batch answer."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from claimlens.streaming.high_volume import high_volume_schema, start_high_volume_alerts
from claimlens.streaming.specialty_claims import read_specialty_totals, start_specialty_claims
from compare import duck_connection, duck_rows, same_rows


def _split_into(source: str, parts: int) -> list[str]:
    """Cut the prescription file into ``parts`` files in a staging folder."""
    table = pq.read_table(f"{source}/prescription.parquet")
    size = -(-table.num_rows // parts)
    staged = tempfile.mkdtemp(prefix="staged-", dir="/tmp")
    names = []
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), f"{staged}/{name}")
        names.append(f"{staged}/{name}")
    return names


def _arrive(path: str, landing: str) -> None:
    """Copy a staged file into the landing folder (no query runs meanwhile)."""
    shutil.copyfile(path, f"{landing}/{os.path.basename(path)}")


def test_specialty_totals_survive_a_restart(spark, data_root):
    source = f"{data_root}/odd"
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    parts = _split_into(source, 3)
    prescriber = spark.read.parquet(f"{source}/prescriber.parquet")
    _arrive(parts[0], landing)
    first = start_specialty_claims(spark, landing, prescriber, f"{out}/totals", f"{out}/checkpoint")
    first.awaitTermination()
    for path in parts[1:]:
        _arrive(path, landing)
    second = start_specialty_claims(spark, landing, prescriber, f"{out}/totals", f"{out}/checkpoint")
    second.awaitTermination()
    got = [tuple(r) for r in read_specialty_totals(spark, f"{out}/totals").collect()]
    expected = duck_rows(
        duck_connection(source),
        "SELECT p.specialty_description, CAST(SUM(r.total_claim_count) AS BIGINT), CAST(COUNT(*) AS BIGINT) "
        "FROM prescription r LEFT JOIN prescriber p ON p.npi = r.npi GROUP BY 1",
    )
    ok, why = same_rows(got, expected)
    assert ok, why


def test_high_volume_alerts_survive_a_restart(spark, data_root):
    source = f"{data_root}/odd"
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    parts = _split_into(source, 3)
    for path in parts[:2]:
        _arrive(path, landing)
    start_high_volume_alerts(spark, landing, f"{out}/alerts", f"{out}/checkpoint", 3000).awaitTermination()
    _arrive(parts[2], landing)
    start_high_volume_alerts(spark, landing, f"{out}/alerts", f"{out}/checkpoint", 3000).awaitTermination()
    start_high_volume_alerts(spark, landing, f"{out}/alerts", f"{out}/checkpoint", 3000).awaitTermination()
    got = [tuple(r) for r in spark.read.schema(high_volume_schema()).parquet(f"{out}/alerts").collect()]
    expected = duck_rows(
        duck_connection(source),
        "SELECT npi, drug_name, total_claim_count FROM prescription WHERE total_claim_count >= 3000",
    )
    ok, why = same_rows(got, expected)
    assert ok, why
