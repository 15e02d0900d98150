"""Load the seven raw tables under their declared schemas into a catalog.

Each input is checked against its declared schema before anything is written:
a missing column or a type that cannot be read as declared stops the load, also
where only some part files of a table have the fault.
The rows are then written unchanged to a table of the same name, and a load
report (rows read, rows with a NULL key column, repeated rows) is computed
from the written tables and written beside them.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.profiling import table_profile
from claimlens.session import run_folder
from claimlens.sources.schemas import KEY_COLUMNS, SCHEMAS, TABLE_NAMES
from claimlens.sources.tables import SchemaMismatch, conform

#: Part files whose footers are read at once, each by a short job.
_FOOTERS_AT_ONCE = 16


def read_declared(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table as its declared schema.

    The stored schema comes from the file footers only.  When it matches
    the declaration exactly the data is read with the declared schema;
    when a column needs a lossless widening (int to bigint, say) it is cast.
    """
    declared = SCHEMAS[name]
    stored = spark.read.parquet(path)
    conform(stored, name)  # raises SchemaMismatch before any row is read
    present = {f.name: f.dataType for f in stored.schema.fields}
    if all(present[f.name] == f.dataType for f in declared.fields):
        return spark.read.schema(declared).parquet(path)
    return conform(stored, name)


def _stored_as_declared(table: DataFrame, name: str) -> bool:
    """Whether the footer of every part file has all declared columns in just the declared types."""
    declared = {(f.name, f.dataType) for f in SCHEMAS[name].fields}

    def matches(file: str) -> bool:
        try:
            stored = table.sparkSession.read.parquet(unquote(file)).schema
        except AnalysisException:  # a name with brackets, say, which Spark takes for a pattern
            return False
        return declared <= {(f.name, f.dataType) for f in stored.fields}

    with ThreadPoolExecutor(_FOOTERS_AT_ONCE) as pool:
        return all(pool.map(matches, table.inputFiles()))


def check_part_files(table: DataFrame, name: str) -> None:
    """Raise SchemaMismatch if a part file lacks a declared column or stores it in an unreadable type.

    Footers tell whether all files are stored as declared; then no row is read. If not,
    other types may still be readable, and a column that a file lacks reads as NULL. So one
    pass counts each file's values, and only files where a column is empty that has values
    elsewhere are looked at singly.
    """
    if _stored_as_declared(table, name):
        return
    columns = [f.name for f in SCHEMAS[name].fields]
    counted = table.select(*columns, F.col("_metadata.file_path").alias("_file")).groupBy("_file").agg(
        *(F.count(c).alias(c) for c in columns)
    )
    try:
        folder = run_folder(table.sparkSession, "part-files")
        counted.write.parquet(folder)
    except (PySparkException, Py4JJavaError) as err:
        if "PARQUET_COLUMN_DATA_TYPE_MISMATCH" in str(err):
            raise SchemaMismatch(f"table {name!r} has a part file with an unreadable column: {err}") from err
        raise
    counts = table.sparkSession.read.schema(counted.schema).parquet(folder)
    totals = counts.agg(*(F.sum(c).alias(c) for c in columns)).first()
    filled = [c for c in columns if totals[c]]
    if filled:
        empty = reduce(Column.__or__, [F.col(c) == 0 for c in filled])
        for row in counts.where(empty).select("_file").toLocalIterator():
            conform(table.sparkSession.read.parquet(row["_file"]), name)


def load_and_validate_tables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load, validate and catalog the seven tables; return the load report.

    ``source_dir`` holds ``<name>.parquet`` for every table.  Tables are
    written as Parquet under ``output_dir`` (a new folder under the shared
    checkpoint folder by default) and registered as ``<database>.<name>``;
    the report is ``<database>.load_report``.  ``database`` defaults to a
    name unique to this run, and existing tables are never replaced.
    """
    out = (output_dir or run_folder(spark, "load")).rstrip("/")
    db = database or f"claims_load_{uuid.uuid4().hex[:12]}"
    inputs = {}
    for name in TABLE_NAMES:
        try:
            inputs[name] = read_declared(spark, f"{source_dir.rstrip('/')}/{name}.parquet", name)
            check_part_files(spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet"), name)
        except SchemaMismatch as err:
            raise SchemaMismatch(f"load stopped, nothing written: {err}") from err
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{out}/catalog'")
    frames = {}
    for name, frame in inputs.items():
        frame.write.mode("errorifexists").option("path", f"{out}/{name}").saveAsTable(f"`{db}`.`{name}`")
        frames[name] = spark.table(f"`{db}`.`{name}`")
    profiles = [table_profile(frames[name], name, KEY_COLUMNS[name]) for name in TABLE_NAMES]
    report = reduce(DataFrame.unionByName, profiles)
    report.write.mode("errorifexists").option("path", f"{out}/load_report").saveAsTable(f"`{db}`.`load_report`")
    return spark.table(f"`{db}`.`load_report`")


def _profile_sql(name: str) -> str:
    null_key = " OR ".join(f"{c} IS NULL" for c in KEY_COLUMNS[name])
    return (
        f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, "
        f"CAST(COUNT(*) FILTER (WHERE {null_key}) AS BIGINT) AS null_key_rows, "
        f"CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS duplicate_rows "
        f"FROM {name}"
    )


LOAD_AND_VALIDATE_TABLES_SQL = "\nUNION ALL\n".join(_profile_sql(name) for name in TABLE_NAMES)
