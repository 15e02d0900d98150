"""Tables that a stream keeps current, of which every version stays readable.

A version holds the new rows of the keys that it changes, in a folder of its own; the
rows of other keys are those of earlier versions. It counts once it is noted as complete,
so a run that fails leaves the last version as it was, and one that is repeated does no harm.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = "version long, attempt string"
#: The version before all others, without rows.
EMPTY = -1


def write_version(rows: DataFrame, path: str, version: int) -> None:
    """Write the rows of all keys that ``version`` changes; number versions in their order."""
    attempt = uuid.uuid4().hex
    rows.write.parquet(f"{path}/rows/version={version}/attempt={attempt}")
    done = rows.sparkSession.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(attempt).alias("attempt"))
    done.coalesce(1).write.mode("append").parquet(f"{path}/complete")


def read_versions(spark: SparkSession, path: str, schema: str, version: int | None = None) -> DataFrame:
    """The rows that each complete version up to ``version`` has written, with the number of that version."""
    complete = spark.read.schema(_VERSION).parquet(f"{path}/complete")
    if version is not None:
        complete = complete.where(F.col("version") <= version)
    complete = complete.groupBy("version").agg(F.max("attempt").alias("attempt"))
    rows = spark.read.schema(f"{schema}, {_VERSION}").parquet(f"{path}/rows")
    return rows.join(complete, ["version", "attempt"]).drop("attempt")


def read_version(spark: SparkSession, path: str, schema: str, key: str, version: int | None = None) -> DataFrame:
    """The table as of ``version``, or as of the last complete one."""
    rows = read_versions(spark, path, schema, version)
    latest = rows.groupBy(key).agg(F.max("version").alias("version"))
    return rows.join(latest, [key, "version"]).drop("version")
