"""Keep each user's sessions current while events arrive, however late or often.

A user's event starts a new session if it comes more than a gap after the one before.
No event is too late: one that falls between two sessions may join them. Since a
session's start, end and number of events are all that later events need to know of it,
each batch is merged with the written sessions of the users it touches, and the new
sessions of these users replace the old ones. Events within one gap-long stretch of the
clock always share a session, so they are counted before they are shuffled, and a user
with very many events costs a row for each such stretch.

Repeated deliveries are recognised by Spark's state of all different events, which the
query's checkpoint keeps. Each batch writes a new version of the table. One that runs again
after a crash starts from the version before it, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimlens.session import run_folder
from claimlens.sources.intermediate import written
from claimlens.streaming.sources import read_table_stream
from claimlens.streaming.versions import EMPTY, read_version, write_version

EVENTS = (
    T.StructType()
    .add("event_id", T.LongType())
    .add("ts", T.TimestampNTZType())
    .add("user_id", T.LongType())
    .add("event_type", T.StringType())
    .add("value", T.DoubleType())
    .add("props", T.StringType())
)
_SESSIONS = "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, events long"


def _minutes(gap: int) -> F.Column:
    return F.make_dt_interval(mins=F.lit(gap))


def merged_sessions(parts: DataFrame, gap: int) -> DataFrame:
    """Join sessions or parts of them (user_id, session_start, session_end, events) that are at most ``gap`` minutes apart."""
    by_start = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("session_start") - before <= _minutes(gap), 0).otherwise(1)
    return (
        parts.withColumn("new", starts)
        .withColumn("number", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "number")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("number")
    )


def read_sessions(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The sessions of all users as of the last complete batch, or as of batch ``version``."""
    return read_version(spark, path, _SESSIONS, "user_id", version)


def start_event_sessions(
    spark: SparkSession,
    landing: str,
    path: str,
    checkpoint: str,
    gap: int = 30,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start to keep sessions under ``path`` current with the event files in ``landing``.

    ``gap`` is in minutes. Rows equal in all columns are one event; rows without
    user_id or ts belong to no session. Started again with the same folders, the query
    goes on where it stopped.
    """
    path = path.rstrip("/")
    write_version(spark.createDataFrame([], _SESSIONS), path, EMPTY)

    def update(batch: DataFrame, epoch: int) -> None:
        counted = batch.groupBy("user_id", F.window("ts", f"{gap} minutes")).agg(
            F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("events")
        )
        new = written(counted.drop("window"), "session-parts")
        old = read_sessions(batch.sparkSession, path, epoch - 1).join(new.select("user_id").distinct(), "user_id", "left_semi")
        write_version(merged_sessions(old.unionByName(new), gap), path, epoch)

    events = read_table_stream(spark, landing, EVENTS, max_files_per_trigger)
    writer = (
        events.where("user_id IS NOT NULL AND ts IS NOT NULL")
        .dropDuplicates()
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(update)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def event_sessions(spark: SparkSession, source: str, gap: int = 30, output_dir: str | None = None) -> DataFrame:
    """Stream the ``events`` table of a folder until all its files are processed; return every user's sessions."""
    out = (output_dir or run_folder(spark, "event-sessions")).rstrip("/")
    start_event_sessions(spark, f"{source.rstrip('/')}/events.parquet", out, f"{out}/checkpoint", gap).awaitTermination()
    return read_sessions(spark, out)


EVENT_SESSIONS_SQL = """
WITH marked AS (
    SELECT user_id, ts, COALESCE(ts - LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, TRUE) AS new
    FROM (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
),
numbered AS (
    SELECT *, SUM(new::INT) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS number FROM marked
)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS events FROM numbered GROUP BY user_id, number
"""
