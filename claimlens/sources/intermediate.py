"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlens.session import run_folder


def written(frame: DataFrame, job: str) -> DataFrame:
    """The same rows, written to a new folder and read back.

    For results that later steps read several times, or that must not change if a
    task runs again on another executor.
    """
    folder = run_folder(frame.sparkSession, job)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
