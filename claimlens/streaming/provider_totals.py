"""Keep every provider's totals current by reading only the claim files that are new.

Files may arrive late, in any order, and again under another name; rows equal in all
columns count once. The stream's checkpoint knows the files that have been counted, and
128 bits of every row are kept to know it again. The totals are stored as a row per provider
and drug, since that is enough to add new claims to and to count a provider's drugs; each
batch replaces the rows of the providers it touches. A provider with very many rows is
summed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlens.operators.profiling import row_codes
from claimlens.plans.common import CLAIMS, COST
from claimlens.session import run_folder
from claimlens.sources.schemas import PRESCRIPTION
from claimlens.streaming.sources import read_table_stream
from claimlens.streaming.versions import EMPTY, read_version, read_versions, write_version

_SUMS = "npi long, drug_name string, claims long, cost decimal(28,2)"
_COUNTED = "npi long, drug_name string, claims long, cost decimal(18,2), code_a long, code_b long"


def _coded(rows: DataFrame) -> DataFrame:
    """The different rows with what is summed of them and two independent hashes of all columns."""
    summed = ("npi", "drug_name", F.col(CLAIMS).alias("claims"), F.col(COST).alias("cost"))
    return rows.select(*summed, *row_codes(rows.columns)).distinct()


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy("npi", "drug_name").agg(
        F.sum("claims").alias("claims"), F.sum("cost").cast("decimal(28,2)").alias("cost")
    )


def read_provider_totals(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Every provider's claims, cost and number of drugs, as of the last complete version or an earlier one."""
    # A version has all rows of the providers that it changes.
    totals = (
        read_versions(spark, path.rstrip("/"), _SUMS, version)
        .groupBy("npi", "version")
        .agg(
            F.sum("claims").alias("total_claims"),
            F.sum("cost").cast("decimal(28,2)").alias("total_drug_cost"),
            F.count("drug_name").alias("drugs"),
        )
    )
    last = F.max_by(F.struct("total_claims", "total_drug_cost", "drugs"), "version").alias("last")
    return totals.groupBy("npi").agg(last).select("npi", "last.*")


def start_provider_totals(
    spark: SparkSession,
    landing: str,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start to add the prescription files in ``landing`` that haven't been counted to the totals under ``path``.

    Versions are numbered from 0, one per batch. Started again with the same folders, the
    query goes on where it stopped. Rows without npi belong to no provider.
    """
    path = path.rstrip("/")
    counted = f"{path}/counted"
    write_version(spark.createDataFrame([], _SUMS), path, EMPTY)
    write_version(spark.createDataFrame([], _COUNTED), counted, EMPTY)

    def update(batch: DataFrame, version: int) -> None:
        session = batch.sparkSession
        known = read_versions(session, counted, _COUNTED, version - 1).select("code_a", "code_b")
        write_version(_coded(batch).join(known, ["code_a", "code_b"], "left_anti"), counted, version)
        new = read_versions(session, counted, _COUNTED, version).where(F.col("version") == version)
        new = new.select("npi", "drug_name", "claims", "cost")
        before = read_version(session, path, _SUMS, "npi", version - 1)
        old = before.join(new.select("npi").distinct(), "npi", "left_semi")
        write_version(_summed(old.unionByName(new)), path, version)

    rows = read_table_stream(spark, landing, PRESCRIPTION, max_files_per_trigger)
    writer = (
        rows.where("npi IS NOT NULL").writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def provider_totals_update(spark: SparkSession, source: str, output_dir: str | None = None) -> DataFrame:
    """Count all files of a folder's ``prescription`` table that are new to ``output_dir``; return the totals."""
    out = (output_dir or run_folder(spark, "provider-totals")).rstrip("/")
    landing = f"{source.rstrip('/')}/prescription.parquet"
    start_provider_totals(spark, landing, out, f"{out}/checkpoint").awaitTermination()
    return read_provider_totals(spark, out)


PROVIDER_TOTALS_UPDATE_SQL = """
SELECT npi, CAST(SUM(total_claim_count) AS BIGINT) AS total_claims,
       CAST(SUM(total_drug_cost) AS DECIMAL(28,2)) AS total_drug_cost, COUNT(DISTINCT drug_name) AS drugs
FROM (SELECT DISTINCT * FROM prescription WHERE npi IS NOT NULL)
GROUP BY npi
"""
