"""Point a file stream at a table's Parquet location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path``.

    ``path`` is a folder that receives files (the usual landing zone) or a
    single Parquet file, which is streamed from its folder through a file
    name filter.  Files are taken oldest first. A micro-batch takes all that
    have arrived, or ``max_files_per_trigger`` of them if that is given.
    """
    path = path.rstrip("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    first = spark.read.schema(schema).parquet(path).select("_metadata.file_name").first()
    if first and first["file_name"] == path.rsplit("/", 1)[-1]:
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
