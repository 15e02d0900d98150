"""Building blocks shared by the claim reports.

Two facts about the data shape every plan here:

* ``drug`` is a catalogue in which a name may be listed several times.  A
  claim joined to it counts once per listing, and the reports keep that on
  purpose.  Instead of multiplying fact rows by joining the catalogue, the
  plans join a per-name count of listings (a few thousand rows, broadcast by
  Spark's size check) and multiply the claim count by it, map side.
* ``prescription`` is grouped by provider and a provider's rows are heavy
  tailed.  Reports that need the provider's specialty or city first reduce
  the fact table to one row per provider with map-side partial sums, and
  only then join ``prescriber``.  The large join is then on provider-grain
  rows, and a hot provider is one row, not a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.labels import flag_is

CLAIMS = "total_claim_count"
COST = "total_drug_cost"
DAYS = "total_day_supply"
SPECIALTY = "specialty_description"
CITY = "nppes_provider_city"
FIRST = "nppes_provider_first_name"
LAST = "nppes_provider_last_org_name"
OPIOID = "opioid_drug_flag"
LONG_ACTING = "long_acting_opioid_drug_flag"

# The four largest Tennessee cities, the default segment list of the city reports.
LARGE_CITIES = ("NASHVILLE", "MEMPHIS", "KNOXVILLE", "CHATTANOOGA")

# The two pain specialties compared by the subtotal reports.
PAIN_SPECIALTIES = ("Interventional Pain Management", "Pain Management")

# Opioid keywords in matching order (first match wins) with their labels.
OPIOID_KEYWORDS = ("hydrocodone", "oxycodone", "oxymorphone", "morphine", "codeine", "fentanyl")
OPIOID_LABELS = ("Hydrocodone", "Oxycodone", "Oxymorphone", "Morphine", "Codeine", "Fentanyl")


def listing_counts(drug: DataFrame) -> DataFrame:
    """Per drug name: how many catalogue rows list it, how many of those are
    flagged as opioid (``opioid_drug_flag`` exactly ``'Y'``), and how many
    as a long-acting opioid (both opioid flags ``'Y'``)."""
    long_acting = flag_is(OPIOID) & flag_is(LONG_ACTING)
    return (
        drug.where(F.col("drug_name").isNotNull())
        .groupBy("drug_name")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.sum(F.when(flag_is(OPIOID), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("opioid_listings"),
            F.sum(F.when(long_acting, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("long_acting_listings"),
        )
    )


def provider_claims(
    prescription: DataFrame,
    drug: DataFrame | None = None,
    unknown_drugs: str = "keep",
) -> DataFrame:
    """One row per ``npi`` of ``prescription`` with its claim sums.

    Always: ``rows`` (fact rows), ``claims`` (sum of total_claim_count),
    ``claims_counted`` (rows with a count) and ``drug_cost``; sums are NULL
    when every input is NULL.

    With ``drug``, each fact row is paired with every catalogue row of its
    name, and also: ``pairs``; ``paired_claims``, the claim sum over pairs;
    ``opioid_pairs``; ``opioid_claims``, the claim sum over opioid pairs
    (NULL when there are none); ``long_acting_claims`` likewise over
    long-acting opioid pairs.  ``unknown_drugs='keep'`` pairs a name missing
    from the catalogue once, as a non-opioid (a left join); ``'drop'`` drops
    it (an inner join), and a provider left with no pairs has no row.
    """
    columns = ["npi", "drug_name", CLAIMS, COST]
    facts = prescription.select(*columns)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.sum(CLAIMS).alias("claims"),
        F.count(CLAIMS).alias("claims_counted"),
        F.sum(COST).alias("drug_cost"),
    ]
    if drug is None:
        return facts.groupBy("npi").agg(*aggs)
    if unknown_drugs not in ("keep", "drop"):
        raise ValueError("unknown_drugs must be 'keep' or 'drop'")
    counts = listing_counts(drug)
    if unknown_drugs == "keep":
        paired = facts.join(counts, "drug_name", "left").select(
            *columns,
            F.coalesce(F.col("listings"), F.lit(1)).alias("listings"),
            F.coalesce(F.col("opioid_listings"), F.lit(0)).alias("opioid_listings"),
            F.coalesce(F.col("long_acting_listings"), F.lit(0)).alias("long_acting_listings"),
        )
    else:
        paired = facts.join(counts, "drug_name", "inner")
    claims = F.col(CLAIMS)
    return paired.groupBy("npi").agg(
        *aggs,
        F.sum("listings").alias("pairs"),
        F.sum(claims * F.col("listings")).alias("paired_claims"),
        F.sum("opioid_listings").alias("opioid_pairs"),
        F.sum(F.when(F.col("opioid_listings") > 0, claims * F.col("opioid_listings"))).alias("opioid_claims"),
        F.sum(F.when(F.col("long_acting_listings") > 0, claims * F.col("long_acting_listings"))).alias(
            "long_acting_claims"
        ),
    )


def providers(prescriber: DataFrame, *columns: str) -> DataFrame:
    """``npi`` and the requested attribute columns of ``prescriber``."""
    return prescriber.select("npi", *columns)


def name_claims(prescription: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Claim, cost and day sums per drug name (and any extra fact keys).

    A hot drug name is collapsed by map-side partial sums before the
    shuffle, so it costs one row per map task.
    """
    return prescription.groupBy(*keys, "drug_name").agg(
        F.sum(CLAIMS).alias("claims"),
        F.sum(COST).alias("drug_cost"),
        F.sum(DAYS).alias("day_supply"),
    )


def int_county_key(column: str) -> F.Column:
    """A 5-digit text county code read as an integer ('01001' is 1001)."""
    return F.col(column).cast("int")
