"""Claim rankings, opioid shares and drug cost reports.

Every report takes ``(spark, source)`` where ``source`` is a folder of
Parquet tables or a :class:`~claimlens.sources.tables.Tables` value, plus
keyword parameters with the catalogue's defaults, and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL
over views named like the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.labels import first_match, flag_is
from claimlens.functions.numeric import money_text, rounded_percent, rounded_ratio
from claimlens.operators.gaps import missing_members
from claimlens.operators.profiling import dedupe_catalog, key_duplication
from claimlens.operators.ranking import by, top_k
from claimlens.plans.common import (
    CLAIMS,
    FIRST,
    LAST,
    OPIOID,
    SPECIALTY,
    name_claims,
    provider_claims,
    providers,
)
from claimlens.plans.sqltext import rounded_percent_sql, rounded_ratio_sql
from claimlens.sources.tables import Tables, resolve

Source = Tables | str


# --- providers -------------------------------------------------------------


def provider_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Claims per provider number over all its drugs, repeated rows included."""
    t = resolve(spark, source)
    return provider_claims(t.prescription).select("npi", F.col("claims").alias("total_claims_sum"))


def top_provider(spark: SparkSession, source: Source) -> DataFrame:
    """The provider number with the most claims.

    A NULL total ranks above every number; ties go to the smaller npi.  The
    provider need not be listed in ``prescriber``.
    """
    totals = provider_totals(spark, source)
    return top_k(totals, [by("total_claims_sum", descending=True, nulls_first=True), by("npi")], 1)


TOP_PROVIDER_SQL = """
SELECT npi, CAST(SUM(total_claim_count) AS BIGINT) AS total_claims_sum
FROM prescription
GROUP BY npi
ORDER BY total_claims_sum DESC NULLS FIRST, npi ASC NULLS LAST
LIMIT 1
"""


def top_provider_details(spark: SparkSession, source: Source) -> DataFrame:
    """Name and specialty of the top provider, with its claims.

    The winner is chosen first and then looked up, so an unlisted winner
    yields no row rather than the runner-up.  The winner is one row, so it
    is broadcast and ``prescriber`` is only streamed past it.
    """
    t = resolve(spark, source)
    winner = top_provider(spark, t)
    return (
        F.broadcast(winner)
        .join(providers(t.prescriber, FIRST, LAST, SPECIALTY), "npi", "inner")
        .select(FIRST, LAST, SPECIALTY, "total_claims_sum")
    )


TOP_PROVIDER_DETAILS_SQL = """
WITH winner AS (
    SELECT npi, CAST(SUM(total_claim_count) AS BIGINT) AS total_claims_sum
    FROM prescription
    GROUP BY npi
    ORDER BY total_claims_sum DESC NULLS FIRST, npi ASC NULLS LAST
    LIMIT 1
)
SELECT p.nppes_provider_first_name, p.nppes_provider_last_org_name, p.specialty_description, w.total_claims_sum
FROM winner w JOIN prescriber p ON p.npi = w.npi
"""


def top_provider_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """The (first name, last name, specialty) group with the most claims.

    Namesakes with one specialty merge into one group; claims of unlisted
    providers drop out.  Ties go to the smallest names, NULLs last.
    """
    t = resolve(spark, source)
    named = provider_claims(t.prescription).join(providers(t.prescriber, FIRST, LAST, SPECIALTY), "npi", "inner")
    groups = named.groupBy(FIRST, LAST, SPECIALTY).agg(F.sum("claims").alias("total_claims_sum"))
    order = [by("total_claims_sum", descending=True, nulls_first=True), by(FIRST), by(LAST), by(SPECIALTY)]
    return top_k(groups, order, 1)


TOP_PROVIDER_BY_NAME_SQL = """
SELECT p.nppes_provider_first_name, p.nppes_provider_last_org_name, p.specialty_description,
       CAST(SUM(r.total_claim_count) AS BIGINT) AS total_claims_sum
FROM prescription r JOIN prescriber p ON p.npi = r.npi
GROUP BY 1, 2, 3
ORDER BY 4 DESC NULLS FIRST, 1 ASC NULLS LAST, 2 ASC NULLS LAST, 3 ASC NULLS LAST
LIMIT 1
"""


# --- specialties -----------------------------------------------------------


def specialty_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Claims per specialty; unlisted providers fall in the NULL group."""
    t = resolve(spark, source)
    per_provider = provider_claims(t.prescription).join(providers(t.prescriber, SPECIALTY), "npi", "left")
    return per_provider.groupBy(SPECIALTY).agg(F.sum("claims").alias("total_claims_sum"))


def top_specialty(spark: SparkSession, source: Source) -> DataFrame:
    """The specialty with the most claims (NULL total first, ties by name)."""
    order = [by("total_claims_sum", descending=True, nulls_first=True), by(SPECIALTY)]
    return top_k(specialty_totals(spark, source), order, 1)


TOP_SPECIALTY_SQL = """
SELECT p.specialty_description, CAST(SUM(r.total_claim_count) AS BIGINT) AS total_claims_sum
FROM prescription r LEFT JOIN prescriber p ON p.npi = r.npi
GROUP BY 1
ORDER BY 2 DESC NULLS FIRST, 1 ASC NULLS LAST
LIMIT 1
"""


def top_opioid_specialty(spark: SparkSession, source: Source) -> DataFrame:
    """The specialty with the most opioid claims.

    A claim counts once per opioid listing of its drug name.  Only
    specialties with at least one opioid pairing compete.
    """
    t = resolve(spark, source)
    opioid = provider_claims(t.prescription, t.drug, unknown_drugs="drop").where(F.col("opioid_pairs") > 0)
    per_specialty = (
        opioid.join(providers(t.prescriber, SPECIALTY), "npi", "left")
        .groupBy(SPECIALTY)
        .agg(F.sum("opioid_claims").alias("total_claims_sum"))
    )
    order = [by("total_claims_sum", descending=True, nulls_first=True), by(SPECIALTY)]
    return top_k(per_specialty, order, 1)


TOP_OPIOID_SPECIALTY_SQL = """
SELECT p.specialty_description, CAST(SUM(r.total_claim_count) AS BIGINT) AS total_claims_sum
FROM prescription r
JOIN drug d ON d.drug_name = r.drug_name
LEFT JOIN prescriber p ON p.npi = r.npi
WHERE d.opioid_drug_flag = 'Y'
GROUP BY 1
ORDER BY 2 DESC NULLS FIRST, 1 ASC NULLS LAST
LIMIT 1
"""


def idle_specialties_having(spark: SparkSession, source: Source) -> DataFrame:
    """Specialties whose summed claims are NULL after a full join.

    Claims and providers are fully outer joined on npi; a specialty
    qualifies when none of its joined rows has a claim count.
    """
    t = resolve(spark, source)
    joined = provider_claims(t.prescription).join(providers(t.prescriber, SPECIALTY), "npi", "full")
    return (
        joined.groupBy(SPECIALTY)
        .agg(F.sum("claims").alias("_claims"))
        .where(F.col("_claims").isNull())
        .select(SPECIALTY)
    )


IDLE_SPECIALTIES_HAVING_SQL = """
SELECT p.specialty_description
FROM prescription r FULL JOIN prescriber p ON p.npi = r.npi
GROUP BY p.specialty_description
HAVING SUM(r.total_claim_count) IS NULL
"""


def idle_specialties_except(spark: SparkSession, source: Source) -> DataFrame:
    """Specialties none of whose providers has a prescription row.

    NULL is a specialty like any other here; claim counts do not matter,
    only whether rows exist.
    """
    t = resolve(spark, source)
    return missing_members(providers(t.prescriber, SPECIALTY), t.prescription.select("npi"), "npi", SPECIALTY)


IDLE_SPECIALTIES_EXCEPT_SQL = """
SELECT specialty_description FROM prescriber
EXCEPT
SELECT specialty_description FROM prescriber WHERE npi IN (SELECT npi FROM prescription)
"""


def _opioid_share(per_provider: DataFrame, prescriber: DataFrame, how: str) -> DataFrame:
    joined = per_provider.join(providers(prescriber, SPECIALTY), "npi", how)
    # Pairs with a known count and no opioid flag add 0 to the numerator, so
    # whenever the denominator is known the numerator is the opioid sum or 0.
    return joined.groupBy(SPECIALTY).agg(
        rounded_percent(F.sum(F.coalesce(F.col("opioid_claims"), F.lit(0))), F.sum("paired_claims")).alias(
            "opioid_perc"
        )
    )


def opioid_share_all(spark: SparkSession, source: Source) -> DataFrame:
    """Percentage of each specialty's claims that are opioid claims.

    Idle specialties are listed with NULL; drug names missing from the
    catalogue count as non-opioid claims; duplicate listings count each.
    """
    t = resolve(spark, source)
    return _opioid_share(provider_claims(t.prescription, t.drug, "keep"), t.prescriber, "full")


OPIOID_SHARE_ALL_SQL = f"""
SELECT p.specialty_description,
       {rounded_percent_sql("SUM(CASE WHEN d.opioid_drug_flag = 'Y' THEN r.total_claim_count ELSE 0 END)",
                            "SUM(r.total_claim_count)")} AS opioid_perc
FROM prescription r
LEFT JOIN drug d ON d.drug_name = r.drug_name
FULL JOIN prescriber p ON p.npi = r.npi
GROUP BY p.specialty_description
"""


def opioid_share_active(spark: SparkSession, source: Source) -> DataFrame:
    """Opioid percentage per specialty over listed providers and known drugs."""
    t = resolve(spark, source)
    return _opioid_share(provider_claims(t.prescription, t.drug, "drop"), t.prescriber, "inner")


OPIOID_SHARE_ACTIVE_SQL = f"""
SELECT p.specialty_description,
       {rounded_percent_sql("SUM(CASE WHEN d.opioid_drug_flag = 'Y' THEN r.total_claim_count ELSE 0 END)",
                            "SUM(r.total_claim_count)")} AS opioid_perc
FROM prescription r
JOIN prescriber p ON p.npi = r.npi
JOIN drug d ON d.drug_name = r.drug_name
GROUP BY p.specialty_description
"""


def long_acting_opioid_share(spark: SparkSession, source: Source) -> DataFrame:
    """Per specialty with opioid claims: opioid claims, the part on
    long-acting opioids, and its exactly rounded percentage.

    Each opioid listing of a drug name counts, as in the other opioid
    reports; unlisted providers form the NULL specialty.
    """
    t = resolve(spark, source)
    opioid = provider_claims(t.prescription, t.drug, unknown_drugs="drop").where(F.col("opioid_pairs") > 0)
    per_specialty = (
        opioid.join(providers(t.prescriber, SPECIALTY), "npi", "left")
        .groupBy(SPECIALTY)
        .agg(
            F.sum("opioid_claims").cast("bigint").alias("opioid_claims"),
            F.coalesce(F.sum("long_acting_claims"), F.lit(0)).cast("bigint").alias("long_acting_claims"),
        )
    )
    return per_specialty.withColumn("long_acting_perc", rounded_percent("long_acting_claims", "opioid_claims"))


_LONG_ACTING_SUM = "SUM(CASE WHEN d.long_acting_opioid_drug_flag = 'Y' THEN r.total_claim_count ELSE 0 END)"

LONG_ACTING_OPIOID_SHARE_SQL = f"""
SELECT p.specialty_description,
       CAST(SUM(r.total_claim_count) AS BIGINT) AS opioid_claims,
       CAST({_LONG_ACTING_SUM} AS BIGINT) AS long_acting_claims,
       {rounded_percent_sql(_LONG_ACTING_SUM, "SUM(r.total_claim_count)")} AS long_acting_perc
FROM prescription r
JOIN drug d ON d.drug_name = r.drug_name
LEFT JOIN prescriber p ON p.npi = r.npi
WHERE d.opioid_drug_flag = 'Y'
GROUP BY p.specialty_description
"""


def idle_provider_count(spark: SparkSession, source: Source) -> DataFrame:
    """How many listed provider numbers never appear in ``prescription``."""
    t = resolve(spark, source)
    listed = t.prescriber.select("npi").where(F.col("npi").isNotNull()).distinct()
    active = t.prescription.select("npi").distinct()
    return listed.join(active, "npi", "left_anti").agg(F.count(F.lit(1)).alias("count"))


IDLE_PROVIDER_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS count
FROM (SELECT npi FROM prescriber WHERE npi IS NOT NULL EXCEPT SELECT npi FROM prescription)
"""


# --- drugs and cost --------------------------------------------------------


def generic_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Claim, cost and day sums per generic name.

    Fact rows are first summed per drug name (a hot name is collapsed map
    side), then paired with each catalogue listing of the name; unknown
    names form the NULL generic group.
    """
    t = resolve(spark, source)
    per_name = name_claims(t.prescription)
    listed = per_name.join(t.drug.select("drug_name", "generic_name"), "drug_name", "left")
    return listed.groupBy("generic_name").agg(
        F.sum("claims").cast("bigint").alias("total_claims"),
        F.sum("drug_cost").cast("decimal(28,2)").alias("total_drug_cost"),
        F.sum("day_supply").cast("bigint").alias("total_day_supply"),
    )


def generic_cost_report(spark: SparkSession, source: Source) -> DataFrame:
    """Claims, cost, days of supply and exact cost per day of every generic."""
    totals = generic_totals(spark, source)
    return totals.withColumn(
        "cost_per_day", rounded_ratio(F.col("total_drug_cost"), F.col("total_day_supply"), places=2, scale=2)
    )


GENERIC_COST_REPORT_SQL = f"""
SELECT d.generic_name,
       CAST(SUM(r.total_claim_count) AS BIGINT) AS total_claims,
       CAST(SUM(r.total_drug_cost) AS DECIMAL(28, 2)) AS total_drug_cost,
       CAST(SUM(r.total_day_supply) AS BIGINT) AS total_day_supply,
       {rounded_ratio_sql("SUM(r.total_drug_cost)", "SUM(r.total_day_supply)", 2, 2)} AS cost_per_day
FROM prescription r LEFT JOIN drug d ON d.drug_name = r.drug_name
GROUP BY d.generic_name
"""


def costliest_generic(spark: SparkSession, source: Source) -> DataFrame:
    """The generic name with the highest summed drug cost (NULL sums last)."""
    totals = generic_totals(spark, source).select("generic_name", "total_drug_cost")
    return top_k(totals, [by("total_drug_cost", descending=True), by("generic_name")], 1)


COSTLIEST_GENERIC_SQL = """
SELECT d.generic_name, CAST(SUM(r.total_drug_cost) AS DECIMAL(28, 2)) AS total_drug_cost
FROM prescription r LEFT JOIN drug d ON d.drug_name = r.drug_name
GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS LAST
LIMIT 1
"""


def costliest_generic_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """The generic name with the highest cost per day of supply.

    Ranked on the value rounded to cents; a zero or unknown day count gives
    NULL, which ranks last.
    """
    report = generic_cost_report(spark, source).select("generic_name", "cost_per_day")
    return top_k(report, [by("cost_per_day", descending=True), by("generic_name")], 1)


COSTLIEST_GENERIC_PER_DAY_SQL = f"""
SELECT generic_name, cost_per_day FROM (
    SELECT d.generic_name,
           {rounded_ratio_sql("SUM(r.total_drug_cost)", "SUM(r.total_day_supply)", 2, 2)} AS cost_per_day
    FROM prescription r LEFT JOIN drug d ON d.drug_name = r.drug_name
    GROUP BY d.generic_name
)
ORDER BY cost_per_day DESC NULLS LAST, generic_name ASC NULLS LAST
LIMIT 1
"""


def drug_type_column() -> F.Column:
    """'opioid', else 'antibiotic', else 'neither', from the catalogue flags."""
    return first_match(
        [(flag_is(OPIOID), "opioid"), (flag_is("antibiotic_drug_flag"), "antibiotic")],
        "neither",
    )


def drug_types(spark: SparkSession, source: Source) -> DataFrame:
    """Each catalogue row labelled opioid, antibiotic or neither (opioid wins)."""
    t = resolve(spark, source)
    return t.drug.select("drug_name", drug_type_column().alias("drug_type"))


DRUG_TYPE_CASE_SQL = (
    "CASE WHEN opioid_drug_flag = 'Y' THEN 'opioid' "
    "WHEN antibiotic_drug_flag = 'Y' THEN 'antibiotic' ELSE 'neither' END"
)

DRUG_TYPES_SQL = f"""
SELECT drug_name, {DRUG_TYPE_CASE_SQL} AS drug_type FROM drug
"""


def spend_by_drug_type(spark: SparkSession, source: Source) -> DataFrame:
    """Total drug cost per drug type as currency text, largest first.

    Cost is summed per drug name first, then once per labelled listing;
    names missing from the catalogue drop out.
    """
    t = resolve(spark, source)
    per_name = name_claims(t.prescription).select("drug_name", "drug_cost")
    typed = per_name.join(drug_types(spark, t), "drug_name", "inner")
    sums = typed.groupBy("drug_type").agg(F.sum("drug_cost").alias("_cost"))
    return sums.orderBy(by("_cost", descending=True)).select("drug_type", money_text("_cost").alias("sum_cost"))


SPEND_BY_DRUG_TYPE_SQL = f"""
WITH typed AS (SELECT drug_name, {DRUG_TYPE_CASE_SQL} AS drug_type FROM drug),
sums AS (
    SELECT t.drug_type, SUM(r.total_drug_cost) AS s
    FROM prescription r JOIN typed t ON t.drug_name = r.drug_name
    GROUP BY t.drug_type
)
SELECT drug_type,
       CASE WHEN s < 0 THEN '-$' || format('{{:,.2f}}', CAST(-s AS DOUBLE))
            ELSE '$' || format('{{:,.2f}}', CAST(s AS DOUBLE)) END AS sum_cost
FROM sums
ORDER BY s DESC NULLS LAST
"""


def drug_name_duplication(spark: SparkSession, source: Source) -> DataFrame:
    """How many catalogue names there are, against how many distinct ones."""
    t = resolve(spark, source)
    return key_duplication(t.drug, "drug_name")


DRUG_NAME_DUPLICATION_SQL = """
SELECT CAST(COUNT(drug_name) AS BIGINT) AS name_count,
       CAST(COUNT(DISTINCT drug_name) AS BIGINT) AS distinct_name_count
FROM drug
"""


DRUG_FLAGS = ("opioid_drug_flag", "long_acting_opioid_drug_flag", "antibiotic_drug_flag", "antipsychotic_drug_flag")


def deduplicated_drugs(drug: DataFrame) -> DataFrame:
    """One catalogue row per drug name: smallest generic, any-'Y' flags."""
    return dedupe_catalog(drug, "drug_name", ["generic_name"], DRUG_FLAGS)


def _flag_sql(column: str) -> str:
    return (
        f"CASE WHEN bool_or(coalesce({column} = 'Y', false)) THEN 'Y' "
        f"WHEN COUNT({column}) > 0 THEN 'N' END AS {column}"
    )


DEDUPE_DRUG_CATALOG_SQL = f"""
SELECT drug_name, MIN(generic_name) AS generic_name,
       {", ".join(_flag_sql(c) for c in DRUG_FLAGS)}
FROM drug
WHERE drug_name IS NOT NULL
GROUP BY drug_name
"""


# --- high-volume rows ------------------------------------------------------


def high_volume(spark: SparkSession, source: Source, min_claims: int = 3000) -> DataFrame:
    """Prescription rows with at least ``min_claims`` claims, by drug name."""
    t = resolve(spark, source)
    rows = t.prescription.where(F.col(CLAIMS) >= min_claims).select("drug_name", CLAIMS)
    return rows.orderBy(by("drug_name"))


HIGH_VOLUME_SQL = """
SELECT drug_name, total_claim_count FROM prescription
WHERE total_claim_count >= 3000
ORDER BY drug_name
"""


def _high_volume_rows(t: Tables, min_claims: int) -> DataFrame:
    rows = t.prescription.where(F.col(CLAIMS) >= min_claims).select("npi", "drug_name", CLAIMS)
    return rows.join(t.drug.select("drug_name", OPIOID), "drug_name", "left")


def high_volume_flagged(spark: SparkSession, source: Source, min_claims: int = 3000) -> DataFrame:
    """High-volume rows with the opioid flag of each listing of the drug."""
    t = resolve(spark, source)
    return _high_volume_rows(t, min_claims).select("drug_name", CLAIMS, OPIOID)


HIGH_VOLUME_FLAGGED_SQL = """
SELECT r.drug_name, r.total_claim_count, d.opioid_drug_flag
FROM prescription r LEFT JOIN drug d ON d.drug_name = r.drug_name
WHERE r.total_claim_count >= 3000
"""


def high_volume_named(spark: SparkSession, source: Source, min_claims: int = 3000) -> DataFrame:
    """High-volume flagged rows with the provider's first and last name."""
    t = resolve(spark, source)
    named = _high_volume_rows(t, min_claims).join(providers(t.prescriber, FIRST, LAST), "npi", "left")
    return named.select("drug_name", CLAIMS, OPIOID, FIRST, LAST)


HIGH_VOLUME_NAMED_SQL = """
SELECT r.drug_name, r.total_claim_count, d.opioid_drug_flag,
       p.nppes_provider_first_name, p.nppes_provider_last_org_name
FROM prescription r
LEFT JOIN drug d ON d.drug_name = r.drug_name
LEFT JOIN prescriber p ON p.npi = r.npi
WHERE r.total_claim_count >= 3000
"""


def senior_claim_share(spark: SparkSession, source: Source) -> DataFrame:
    """Per billed drug name, the percentage of claims for patients 65 and older, as bounds.

    A suppressed count is 0 at least. At most it is the row's claims, or 10 where
    the flag says that it is below 11. Without suppressed rows both bounds are equal.
    """
    t = resolve(spark, source)
    seniors = F.col("total_claim_count_ge65")
    most = F.when(F.col("ge65_suppress_flag") == "*", F.least(F.col(CLAIMS), F.lit(10))).otherwise(F.col(CLAIMS))
    sums = t.prescription.groupBy("drug_name").agg(
        F.sum(CLAIMS).cast("bigint").alias("total_claims"),
        F.count_if(seniors.isNull()).alias("suppressed_rows"),
        F.sum(F.coalesce(seniors, F.lit(0))).alias("_low"),
        F.sum(F.coalesce(seniors, most)).alias("_high"),
    )
    return sums.select(
        "drug_name",
        "total_claims",
        "suppressed_rows",
        rounded_percent("_low", "total_claims").alias("ge65_perc_low"),
        rounded_percent("_high", "total_claims").alias("ge65_perc_high"),
    )


SENIOR_CLAIM_SHARE_SQL = f"""
WITH bounds AS (
    SELECT drug_name, total_claim_count AS n, total_claim_count_ge65 AS known,
           CASE WHEN ge65_suppress_flag = '*' THEN least(total_claim_count, 10) ELSE total_claim_count END AS most
    FROM prescription
)
SELECT drug_name, CAST(SUM(n) AS BIGINT) AS total_claims, COUNT(*) - COUNT(known) AS suppressed_rows,
       {rounded_percent_sql("SUM(COALESCE(known, 0))", "SUM(n)")} AS ge65_perc_low,
       {rounded_percent_sql("SUM(COALESCE(known, most))", "SUM(n)")} AS ge65_perc_high
FROM bounds GROUP BY drug_name
"""


def generic_substitution_savings(spark: SparkSession, source: Source) -> DataFrame:
    """What the brands of each generic drug cost, and what their days would save at the generic's price.

    A drug name belongs to the smallest generic name that the catalogue lists for
    it, and is the generic version if both are equal. Rows without a cost or
    without days of supply are left out.
    """
    t = resolve(spark, source)
    priced = t.prescription.where("total_drug_cost IS NOT NULL AND total_day_supply > 0")
    per_name = priced.groupBy("drug_name").agg(
        F.sum("total_drug_cost").alias("cost"), F.sum("total_day_supply").alias("days")
    )
    listed = t.drug.groupBy("drug_name").agg(F.min("generic_name").alias("generic_name"))
    generic = F.col("drug_name") == F.col("generic_name")
    sums = per_name.join(listed, "drug_name").groupBy("generic_name").agg(
        F.sum(F.when(~generic, F.col("cost"))).cast("decimal(28,2)").alias("brand_cost"),
        F.sum(F.when(~generic, F.col("days"))).cast("bigint").alias("brand_days"),
        F.sum(F.when(generic, F.col("cost"))).cast("decimal(28,2)").alias("_cost"),
        F.sum(F.when(generic, F.col("days"))).cast("bigint").alias("_days"),
    )
    saved = F.col("brand_cost") * F.col("_days") - F.col("_cost") * F.col("brand_days")
    return sums.where("brand_days IS NOT NULL AND _days IS NOT NULL").select(
        "generic_name",
        "brand_cost",
        "brand_days",
        (F.col("_cost").cast("double") / F.col("_days")).alias("generic_cost_per_day"),
        rounded_ratio(saved, F.col("_days"), places=2, scale=2).alias("savings"),
    )


GENERIC_SUBSTITUTION_SAVINGS_SQL = f"""
WITH listed AS (SELECT drug_name, MIN(generic_name) AS generic_name FROM drug GROUP BY drug_name),
sums AS (
    SELECT l.generic_name,
           SUM(r.total_drug_cost) FILTER (WHERE r.drug_name <> l.generic_name) AS bc,
           SUM(r.total_day_supply) FILTER (WHERE r.drug_name <> l.generic_name) AS bd,
           SUM(r.total_drug_cost) FILTER (WHERE r.drug_name = l.generic_name) AS gc,
           SUM(r.total_day_supply) FILTER (WHERE r.drug_name = l.generic_name) AS gd
    FROM prescription r JOIN listed l ON l.drug_name = r.drug_name
    WHERE r.total_drug_cost IS NOT NULL AND r.total_day_supply > 0
    GROUP BY l.generic_name
)
SELECT generic_name, CAST(bc AS DECIMAL(28, 2)) AS brand_cost, CAST(bd AS BIGINT) AS brand_days,
       CAST(gc AS DOUBLE) / gd AS generic_cost_per_day,
       {rounded_ratio_sql("bc * gd - gc * bd", "gd", 2, 2)} AS savings
FROM sums WHERE bd IS NOT NULL AND gd IS NOT NULL
"""
