"""The reports on tables where one provider holds a third of all claim rows.

The extra rows are made up for the test: copies of real rows re-keyed to one
provider number, so the hot provider bills many drugs, repeats some rows and
conflicts with itself on others.
"""

from __future__ import annotations

import shutil
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from claimlens import REFERENCE_SQL, REPORTS
from compare import TABLES, duck_connection, duck_rows, same_rows

NAMES = sorted(set(REFERENCE_SQL) & set(REPORTS))


@pytest.fixture(scope="module")
def skewed_dir(data_root):
    source = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="skewed-", dir="/tmp")
    for name in TABLES:
        if name != "prescription":
            shutil.copyfile(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    facts = pq.read_table(f"{source}/prescription.parquet")
    hot_npi = pc.min(facts.column("npi")).as_py()
    rng = np.random.default_rng(7)
    picks = rng.integers(0, facts.num_rows, size=facts.num_rows // 2)
    extra = facts.take(pa.array(picks))
    extra = extra.set_column(0, "npi", pa.array([hot_npi] * extra.num_rows, type=pa.int64()))
    pq.write_table(pa.concat_tables([facts, extra]), f"{folder}/prescription.parquet")
    return folder


@pytest.fixture(scope="module")
def skewed_connection(skewed_dir):
    return duck_connection(skewed_dir)


def test_one_provider_holds_a_third(skewed_connection):
    [(hot, total)] = duck_rows(
        skewed_connection,
        "SELECT MAX(c), SUM(c) FROM (SELECT npi, COUNT(*) AS c FROM prescription GROUP BY npi)",
    )
    assert hot >= total / 3


@pytest.mark.parametrize("name", NAMES)
def test_report_on_skewed_tables(spark, skewed_dir, skewed_connection, name):
    got = [tuple(r) for r in REPORTS[name](spark, skewed_dir).collect()]
    ok, why = same_rows(got, duck_rows(skewed_connection, REFERENCE_SQL[name]))
    assert ok, f"{name}: {why}"
