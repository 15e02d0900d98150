"""Session settings and the shared folder that jobs write into.

Jobs that write tables, stream checkpoints or report folders put them under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), read from
the session, in a new sub-folder per run, so a run never touches files it
did not create.  Only a local session without that setting gets a private
temporary folder; a cluster session without it is refused, because a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Counts the provider table before its filter, which exceeds the default of 10 MB on large inputs.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1t",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution and skew-join splitting switched on.

    ``shuffle_partitions`` should match the cluster: a few per core locally,
    thousands on a large cluster (adaptive execution coalesces small ones).
    """
    builder = SparkSession.builder.master(master).appName("claimlens")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def broadcasts_up_to(spark: SparkSession, size: int) -> Iterator[None]:
    """Meanwhile, joins of the session broadcast no table above ``size`` bytes unless asked to."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name, None) for name in names}
    limit = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    for name in names:
        spark.conf.set(name, str(min(limit, size)))
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimlens-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster before running write jobs")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/claimlens/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
