"""Delivered claims as one clean table, and a second table of rows that can't be trusted."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.plans.claims import deduplicated_drugs
from claimlens.plans.common import CITY, SPECIALTY
from claimlens.session import run_folder
from claimlens.sources.intermediate import written
from claimlens.sources.tables import Tables, resolve

PROVIDER = (SPECIALTY, "nppes_provider_zip5", "nppes_provider_state")
DRUG = (
    "generic_name",
    "opioid_drug_flag",
    "long_acting_opioid_drug_flag",
    "antibiotic_drug_flag",
    "antipsychotic_drug_flag",
)


def _known_providers(t: Tables) -> DataFrame:
    """Provider attributes by npi, with hashes of the drug names that it has several prescription rows for."""
    city = F.upper(F.trim(CITY)).alias("city")
    people = t.prescriber.select("npi", SPECIALTY, city, *PROVIDER[1:], F.lit(True).alias("_provider")).distinct()
    several = (
        t.prescription.groupBy("npi", F.hash("drug_name").alias("drug"))
        .agg(F.count("*").alias("rows"))
        .where("rows > 1")
        .groupBy("npi")
        .agg(F.collect_list("drug").alias("_several"))
    )
    return written(people.join(several, "npi", "full"), "known-providers")


def _attributed_claims(t: Tables) -> DataFrame:
    """Every prescription row with its provider's and drug's attributes, ``reasons`` and ``repeated``.

    ``reasons`` lacks conflicts. They are only possible among rows with ``repeated``, as
    are repeated rows.
    """
    drugs = deduplicated_drugs(t.drug).select("drug_name", *DRUG, F.lit(True).alias("_drug"))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_provider").isNull(), F.lit("unknown_provider")),
            F.when(F.col("_drug").isNull(), F.lit("unknown_drug")),
        )
    )
    several = F.coalesce(F.array_contains("_several", F.hash("drug_name")), F.lit(False))
    # Merged, since the providers' file is many times smaller than they are in memory.
    joined = t.prescription.join(_known_providers(t).hint("merge"), "npi", "left").join(drugs, "drug_name", "left")
    return joined.select(
        *(*t.prescription.columns, SPECIALTY, "city", *PROVIDER[1:], *DRUG, reasons.alias("reasons")),
        (several | F.col("npi").isNull()).alias("repeated"),
    )


def _settled(repeated: DataFrame, columns: list[str]) -> DataFrame:
    """The different rows, with the reason conflicting where several share a provider and drug.

    ``columns`` are those of the prescription table.
    """
    key = ["npi", "drug_name"]
    conflicts = repeated.select(columns).distinct().groupBy(*key).agg(F.count("*").alias("_rows")).where("_rows > 1")
    conflicting = F.when(F.col("_rows").isNotNull(), F.array(F.lit("conflicting"))).otherwise(F.array().cast("array<string>"))
    rows = repeated.distinct().join(conflicts, key, "left")
    return rows.select(*repeated.drop("reasons").columns, F.concat("reasons", conflicting).alias("reasons"))


def judged_claims(t: Tables) -> DataFrame:
    """Every distinct prescription row with its provider's and drug's attributes and ``reasons``.

    ``reasons`` lists why a row can't be trusted: unknown_provider, unknown_drug,
    or conflicting where different rows share a provider and drug. It is empty for
    good rows.
    """
    claims = _attributed_claims(t)
    single, repeated = (claims.where(which).drop("repeated") for which in ("NOT repeated", "repeated"))
    return single.unionByName(_settled(repeated, t.prescription.columns))


def curated_claims(
    spark: SparkSession, source: Tables | str, output_dir: str | None = None, table: str | None = None
) -> DataFrame:
    """Write trusted claims, one row per provider and drug, as a table and return it.

    All other rows go to ``<table>_quarantine`` as delivered, with every reason
    that holds. Both tables are new; their files lie under ``output_dir``, by
    default a new folder.
    """
    t = resolve(spark, source)
    out = (output_dir or run_folder(spark, "curated_claims")).rstrip("/")
    name = table or f"curated_claims_{uuid.uuid4().hex[:12]}"
    columns = t.prescription.columns
    kind = F.when(F.size("reasons") == 0, "trusted").otherwise("quarantined")
    claims = _attributed_claims(t)
    # Rows that need no comparison with others are in their place once they are written.
    placed = claims.withColumn("kind", F.when(F.col("repeated"), "repeated").otherwise(kind)).drop("repeated")
    placed.write.mode("errorifexists").partitionBy("kind").parquet(f"{out}/claims")
    repeated = spark.read.schema(placed.schema).parquet(f"{out}/claims").where("kind = 'repeated'").drop("kind")
    settled = _settled(repeated, columns).withColumn("kind", kind)
    settled.write.mode("append").partitionBy("kind").parquet(f"{out}/claims")
    tables = {
        name: ("trusted", claims.drop("reasons", "repeated")),
        f"{name}_quarantine": ("quarantined", claims.select(*columns, "reasons")),
    }
    for table_name, (part, rows) in tables.items():
        spark.catalog.createTable(table_name, f"{out}/claims/kind={part}", "parquet", rows.schema)
    return spark.table(name)


CURATED_CLAIMS_SQL = """
WITH facts AS (SELECT DISTINCT * FROM prescription),
single AS (SELECT npi, drug_name FROM facts GROUP BY npi, drug_name HAVING COUNT(*) = 1),
people AS (
    SELECT DISTINCT npi, specialty_description, upper(trim(nppes_provider_city)) AS city, nppes_provider_zip5,
           nppes_provider_state
    FROM prescriber
),
drugs AS (
    SELECT drug_name, MIN(generic_name) AS generic_name, MAX(opioid_drug_flag) AS opioid_drug_flag,
           MAX(long_acting_opioid_drug_flag) AS long_acting_opioid_drug_flag,
           MAX(antibiotic_drug_flag) AS antibiotic_drug_flag, MAX(antipsychotic_drug_flag) AS antipsychotic_drug_flag
    FROM drug GROUP BY drug_name
)
SELECT f.*, p.* EXCLUDE (npi), d.* EXCLUDE (drug_name)
FROM facts f
JOIN single s ON s.npi = f.npi AND s.drug_name = f.drug_name
JOIN people p ON p.npi = f.npi
JOIN drugs d ON d.drug_name = f.drug_name
"""
