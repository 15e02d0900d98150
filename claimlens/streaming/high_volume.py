"""Append every arriving high-volume prescription row to an alert table.

A stateless filter over the stream, written with Spark's file sink: the
sink's commit log in the output folder makes each batch's files visible
exactly once, and the checkpoint records which input files were consumed,
so a restart neither loses nor repeats alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimlens.plans.common import CLAIMS
from claimlens.session import run_folder
from claimlens.sources.schemas import PRESCRIPTION
from claimlens.streaming.sources import read_table_stream


def high_volume_rows(stream: DataFrame, min_claims: int = 3000) -> DataFrame:
    """Rows with at least ``min_claims`` claims: npi, drug and count."""
    return stream.where(F.col(CLAIMS) >= min_claims).select("npi", "drug_name", CLAIMS)


def start_high_volume_alerts(
    spark: SparkSession,
    landing: str,
    alerts_path: str,
    checkpoint: str,
    min_claims: int = 3000,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the alert query, appending matches as Parquet to ``alerts_path``."""
    stream = read_table_stream(spark, landing, PRESCRIPTION, max_files_per_trigger)
    writer = (
        high_volume_rows(stream, min_claims)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", alerts_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_high_volume_rows(
    spark: SparkSession, source: str, min_claims: int = 3000, output_dir: str | None = None
) -> DataFrame:
    """Run the alert stream over the ``prescription`` table in ``source``
    until every present file is processed; return the alert table."""
    out = (output_dir or run_folder(spark, "high_volume_stream")).rstrip("/")
    query = start_high_volume_alerts(
        spark, f"{source.rstrip('/')}/prescription.parquet", f"{out}/alerts", f"{out}/checkpoint", min_claims
    )
    query.awaitTermination()
    return spark.read.schema(high_volume_schema()).parquet(f"{out}/alerts")


def high_volume_schema() -> StructType:
    """Schema of the alert table."""
    fields = {f.name: f for f in PRESCRIPTION.fields}
    return StructType([fields["npi"], fields["drug_name"], fields[CLAIMS]])


STREAM_HIGH_VOLUME_ROWS_SQL = """
SELECT npi, drug_name, total_claim_count FROM prescription WHERE total_claim_count >= 3000
"""
