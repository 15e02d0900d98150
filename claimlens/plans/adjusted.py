"""Opioid shares that don't mistake the luck of small numbers for a habit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.shrinkage import adjusted_shares
from claimlens.plans.common import CLAIMS, SPECIALTY, listing_counts, providers
from claimlens.sources.tables import Tables, resolve


def adjusted_opioid_rates(spark: SparkSession, source: Tables | str) -> DataFrame:
    """Every provider's opioid percentage, as claimed and corrected by that of the specialty's other providers.

    A claim is an opioid claim if any catalogue row of its drug says so, and counts once.
    """
    t = resolve(spark, source)
    opioids = listing_counts(t.drug).where("opioid_listings > 0").select("drug_name", F.lit(True).alias("opioid"))
    claims = (
        t.prescription.where(F.col(CLAIMS) > 0)
        .select("npi", "drug_name", CLAIMS)
        .join(opioids, "drug_name", "left")
        .groupBy("npi")
        .agg(
            F.sum(CLAIMS).alias("total_claims"),
            F.coalesce(F.sum(F.when(F.col("opioid"), F.col(CLAIMS))), F.lit(0)).alias("opioid_claims"),
        )
        .join(providers(t.prescriber, SPECIALTY), "npi")
    )
    return adjusted_shares(claims, SPECIALTY, "opioid_claims", "total_claims").select(
        "npi",
        SPECIALTY,
        "total_claims",
        "opioid_claims",
        (100 * F.col("opioid_claims") / F.col("total_claims")).alias("opioid_rate"),
        (100 * F.col("adjusted_share")).alias("adjusted_rate"),
    )
