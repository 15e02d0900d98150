"""Read the claims and geography tables from Parquet folders or a catalog.

A report never reads files itself: it receives a :class:`Tables` value (or a
folder path that becomes one) and asks it for DataFrames by name.  Reads are
lazy, so a report that touches two tables scans only those two, and Parquet
column pruning and filter pushdown still reach the scan because the declared
projection is a plain ``select`` of columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it in an unreadable type."""


def _readable_as(actual: T.DataType, declared: T.DataType) -> bool:
    """Whether a stored type can be read as the declared one without loss."""
    if actual == declared:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, T.LongType) and isinstance(actual, integral):
        return True
    if isinstance(declared, T.IntegerType) and isinstance(actual, (T.ByteType, T.ShortType)):
        return True
    if isinstance(declared, T.DoubleType) and isinstance(actual, (T.FloatType, *integral)):
        return True
    if isinstance(declared, T.DecimalType) and isinstance(actual, T.DecimalType):
        whole = declared.precision - declared.scale
        return actual.scale <= declared.scale and actual.precision - actual.scale <= whole
    return False


def conform(df: DataFrame, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``.

    Raises :class:`SchemaMismatch` when a declared column is missing or stored
    in a type that cannot be widened to the declared one.  Extra columns are
    dropped.  Casts are only added where the stored type differs, so the
    common case is a pure column selection that Catalyst prunes into the scan.
    """
    declared = schema or SCHEMAS[name]
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"table {name!r} lacks declared columns {missing}")
    wrong = [
        f"{f.name}: {present[f.name].simpleString()} is not {f.dataType.simpleString()}"
        for f in declared.fields
        if not _readable_as(present[f.name], f.dataType)
    ]
    if wrong:
        raise SchemaMismatch(f"table {name!r} has unreadable columns: {'; '.join(wrong)}")
    return df.select(
        [
            F.col(f.name) if present[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in declared.fields
        ]
    )


class Tables:
    """Lazily loaded, schema-checked tables of one data set.

    ``Tables.from_path(spark, root)`` reads ``root/<name>.parquet`` (a file or
    a folder of part files); ``Tables.from_catalog(spark, db)`` reads
    ``db.<name>``; ``Tables.from_frames(spark, {...})`` wraps DataFrames the
    caller already has, which is how tests feed hand-made rows.
    """

    def __init__(self, spark: SparkSession, reader, label: str):
        self.spark = spark
        self._reader = reader
        self._label = label
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_path(cls, spark: SparkSession, root: str) -> "Tables":
        root = root.rstrip("/")
        return cls(spark, lambda name: spark.read.parquet(f"{root}/{name}.parquet"), root)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Tables":
        return cls(spark, lambda name: spark.table(f"{database}.{name}"), database)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        frames = dict(frames)

        def read(name: str) -> DataFrame:
            if name not in frames:
                raise KeyError(f"no table {name!r} among {sorted(frames)}")
            return frames[name]

        return cls(spark, read, "frames")

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = conform(self._reader(name), name)
        return self._cache[name]

    def replacing(self, name: str, frame: DataFrame) -> "Tables":
        """The same tables with ``name`` replaced by ``frame``.

        For example ``t.replacing("drug", deduplicated_drugs(t.drug))`` runs
        any report on a catalogue that lists each drug name once, so a claim
        counts once instead of once per listing.
        """
        if name not in SCHEMAS:
            raise KeyError(f"no table {name!r}")
        reader = self._reader
        return Tables(self.spark, lambda n: frame if n == name else reader(n), f"{self._label}+{name}")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def __repr__(self) -> str:
        return f"Tables({self._label!r})"


def resolve(spark: SparkSession, source: "Tables | str") -> Tables:
    """Accept either a :class:`Tables` value or a folder of Parquet tables."""
    if isinstance(source, Tables):
        return source
    return Tables.from_path(spark, str(source))

