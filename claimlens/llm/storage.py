"""Intermediate tables that outlive the executors that computed them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlens.session import run_folder


def saved(frame: DataFrame, job: str) -> DataFrame:
    """Write a DataFrame to a new folder that all executors share and read it back.

    Later steps read the files instead of recomputing the plan, so a lost
    executor costs only its running tasks.
    """
    folder = run_folder(frame.sparkSession, job)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
