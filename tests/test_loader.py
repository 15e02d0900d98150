"""Loading under declared schemas: the report, and refusal of bad inputs."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimlens import REPORTS
from claimlens.sources import loader
from claimlens.sources.loader import LOAD_AND_VALIDATE_TABLES_SQL, load_and_validate_tables
from claimlens.sources.schemas import SCHEMAS, TABLE_NAMES
from claimlens.sources.tables import SchemaMismatch, Tables
from compare import duck_connection, duck_rows, same_rows


def test_load_report_and_tables(spark, data_root):
    source = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="load-", dir="/tmp") + "/run"
    report = [tuple(r) for r in load_and_validate_tables(spark, source, out, "claims_load_test").collect()]
    ok, why = same_rows(report, duck_rows(duck_connection(source), LOAD_AND_VALIDATE_TABLES_SQL))
    assert ok, why
    for name in TABLE_NAMES:
        assert spark.table(f"claims_load_test.{name}").count() == spark.read.parquet(f"{source}/{name}.parquet").count()
    from_catalog = REPORTS["opioid_share_all"](spark, Tables.from_catalog(spark, "claims_load_test")).collect()
    from_files = REPORTS["opioid_share_all"](spark, source).collect()
    assert sorted(map(tuple, from_catalog), key=repr) == sorted(map(tuple, from_files), key=repr)


def _copy_tables(data_root: str) -> str:
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for name in TABLE_NAMES:
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def test_missing_column_stops_the_load(spark, data_root):
    folder = _copy_tables(data_root)
    table = pq.read_table(f"{folder}/population.parquet").drop(["population"])
    pq.write_table(table, f"{folder}/population.parquet")
    out = tempfile.mkdtemp(prefix="load-", dir="/tmp") + "/run"
    with pytest.raises(SchemaMismatch, match="population"):
        load_and_validate_tables(spark, folder, out, "claims_load_missing")
    assert not spark.catalog.tableExists("claims_load_missing.prescription")


def test_unreadable_type_stops_the_load(spark, data_root):
    folder = _copy_tables(data_root)
    table = pq.read_table(f"{folder}/overdose_deaths.parquet")
    # Deaths stored as text cannot be read as a count.
    table = table.set_column(2, "overdose_deaths", pa.array([str(v) for v in table.column(2).to_pylist()]))
    pq.write_table(table, f"{folder}/overdose_deaths.parquet")
    out = tempfile.mkdtemp(prefix="load-", dir="/tmp") + "/run"
    with pytest.raises(SchemaMismatch, match="overdose_deaths"):
        load_and_validate_tables(spark, folder, out, "claims_load_badtype")


def test_widening_is_accepted(spark, data_root):
    folder = _copy_tables(data_root)
    table = pq.read_table(f"{folder}/population.parquet")
    table = table.set_column(1, "population", table.column(1).cast(pa.int32()))
    pq.write_table(table, f"{folder}/population.parquet")
    out = tempfile.mkdtemp(prefix="load-", dir="/tmp") + "/run"
    report = {r[0]: r[1] for r in load_and_validate_tables(spark, folder, out, "claims_load_widen").collect()}
    assert report["population"] == pq.read_table(f"{folder}/population.parquet").num_rows
    assert dict(spark.table("claims_load_widen.population").dtypes)["population"] == "bigint"


@pytest.mark.parametrize("fault", ["missing", "type"])
def test_one_bad_part_file_stops_the_load(spark, data_root, fault):
    folder = _copy_tables(data_root)
    table = pq.read_table(f"{data_root}/sf0.001/population.parquet")
    bad = table.slice(50).drop(["population"])
    if fault == "type":
        # Residents stored as text cannot be read as a count.
        bad = bad.append_column("population", pa.array([str(v) for v in table.slice(50).column("population").to_pylist()]))
    parts = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    pq.write_table(table.slice(0, 50), f"{parts}/part-0.parquet")
    pq.write_table(bad, f"{parts}/part-1.parquet")
    shutil.copytree(parts, f"{folder}/mixed/population.parquet")
    for name in TABLE_NAMES:
        if name != "population":
            shutil.copyfile(f"{folder}/{name}.parquet", f"{folder}/mixed/{name}.parquet")
    out = tempfile.mkdtemp(prefix="load-", dir="/tmp") + "/run"
    with pytest.raises(SchemaMismatch, match="population"):
        load_and_validate_tables(spark, f"{folder}/mixed", out, f"claims_load_part_{fault}")
    assert not spark.catalog.tableExists(f"claims_load_part_{fault}.prescription")


def _parts(data_root: str, *changes) -> str:
    """The counties' residents in a folder of part files, each changed by one of the functions."""
    folder = tempfile.mkdtemp(prefix="some parts %-", dir="/tmp")
    table = pq.read_table(f"{data_root}/sf0.001/population.parquet")
    for i, change in enumerate(changes):
        pq.write_table(change(table.slice(20 * i, 20)), f"{folder}/part {i}.parquet")
    return folder


def _rows_checked(spark, monkeypatch, folder: str) -> int:
    """Rows of the counts that checking the part files has written."""
    counts = tempfile.mkdtemp(prefix="counts-", dir="/tmp") + "/run"
    monkeypatch.setattr(loader, "run_folder", lambda session, job: counts)
    loader.check_part_files(spark.read.schema(SCHEMAS["population"]).parquet(folder), "population")
    return spark.read.parquet(counts).count() if os.path.exists(counts) else 0


def test_values_are_not_read_where_all_part_files_are_stored_as_declared(spark, data_root, monkeypatch):
    with_more = lambda t: t.append_column("note", pa.array(["x"] * len(t)))
    assert _rows_checked(spark, monkeypatch, _parts(data_root, lambda t: t, with_more, lambda t: t.slice(0, 0))) == 0


def test_values_are_read_where_a_part_file_has_a_narrower_type(spark, data_root, monkeypatch):
    narrower = lambda t: t.set_column(1, "population", t.column(1).cast(pa.int32()))
    assert _rows_checked(spark, monkeypatch, _parts(data_root, lambda t: t, narrower)) == 2


def test_part_files_may_have_names_that_look_like_patterns(spark, data_root, monkeypatch):
    folder = _parts(data_root, lambda t: t, lambda t: t)
    os.rename(f"{folder}/part 1.parquet", f"{folder}/part [1].parquet")
    assert _rows_checked(spark, monkeypatch, folder) == 2
