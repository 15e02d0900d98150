"""Shared fixtures: one local Spark session and the test-table folders.

TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from claimlens.sources.schemas import SCHEMAS
from claimlens.sources.tables import Tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("claimlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


def make_tables(spark, **rows) -> Tables:
    """Tables built from small row lists (dicts); unnamed tables are empty."""
    frames = {}
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        frames[name] = spark.createDataFrame(
            [tuple(r.get(f.name) for f in schema.fields) for r in data], schema
        )
    return Tables.from_frames(spark, frames)
