"""Running claims per specialty while prescription rows arrive as a stream.

The stream is joined to the static ``prescriber`` table and aggregated per
specialty in complete mode; the running sums live in the query's state
store inside its checkpoint, so a restarted query continues from the last
committed batch without losing or double counting rows.  After each batch
the full totals (one row per specialty) are written to a new folder
``epoch=<batch>/attempt=<id>`` under the totals path.  Nothing is ever
overwritten: a batch replayed after a crash writes a second attempt with the
same content, and readers take the newest committed epoch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlens.plans.common import CLAIMS, SPECIALTY
from claimlens.session import run_folder
from claimlens.sources.schemas import PRESCRIPTION
from claimlens.sources.tables import Tables, resolve
from claimlens.streaming.sources import read_table_stream


def running_specialty_claims(stream: DataFrame, prescriber: DataFrame) -> DataFrame:
    """The streaming aggregate: per specialty, summed claims and row count.

    Rows whose provider is unlisted, or has no specialty, form the NULL
    group.
    """
    lookup = prescriber.select("npi", SPECIALTY)
    joined = stream.select("npi", CLAIMS).join(lookup, "npi", "left")
    return joined.groupBy(SPECIALTY).agg(
        F.sum(CLAIMS).cast("bigint").alias("total_claims"),
        F.count(F.lit(1)).alias("rows"),
    )


def start_specialty_claims(
    spark: SparkSession,
    landing: str,
    prescriber: DataFrame,
    totals_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the running-totals query; returns the running query.

    With ``available_now`` it processes every file present and stops;
    otherwise it keeps polling ``landing`` for new files.
    """
    totals_path = totals_path.rstrip("/")

    def write_totals(batch: DataFrame, epoch: int) -> None:
        folder = f"{totals_path}/epoch={epoch:012d}/attempt={uuid.uuid4().hex}"
        batch.coalesce(1).write.mode("errorifexists").parquet(folder)

    stream = read_table_stream(spark, landing, PRESCRIPTION, max_files_per_trigger)
    writer = (
        running_specialty_claims(stream, prescriber)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_totals)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_specialty_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The latest committed totals written by the running-totals query."""
    versions = spark.read.parquet(totals_path.rstrip("/"))
    latest_epoch = versions.agg(F.max("epoch").alias("e")).select("e").scalar()
    newest = versions.where(F.col("epoch") == latest_epoch)
    chosen = newest.agg(F.max("attempt").alias("a")).select("a").scalar()
    return newest.where(F.col("attempt") == chosen).select(SPECIALTY, "total_claims", "rows")


def stream_specialty_claims(
    spark: SparkSession, source: Tables | str, output_dir: str | None = None
) -> DataFrame:
    """Run the running-totals stream over the ``prescription`` table of
    ``source`` until every present file is processed; return the totals."""
    t = resolve(spark, source)
    if not isinstance(source, str):
        raise TypeError("the stream reads files: pass the folder holding prescription.parquet")
    out = (output_dir or run_folder(spark, "specialty_claims_stream")).rstrip("/")
    query = start_specialty_claims(
        spark, f"{source.rstrip('/')}/prescription.parquet", t.prescriber, f"{out}/totals", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return read_specialty_totals(spark, f"{out}/totals")


STREAM_SPECIALTY_CLAIMS_SQL = """
SELECT p.specialty_description, CAST(SUM(r.total_claim_count) AS BIGINT) AS total_claims,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM prescription r LEFT JOIN prescriber p ON p.npi = r.npi
GROUP BY p.specialty_description
"""
