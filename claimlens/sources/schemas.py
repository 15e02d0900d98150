"""Declared schemas of the seven claims and geography tables.

Every column is nullable: the delivered files make no NULL guarantees that a
reader may rely on, so the reports handle NULL explicitly instead.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STRING = T.StringType()
BIGINT = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
MONEY = T.DecimalType(18, 2)

PRESCRIPTION = _schema(
    ("npi", BIGINT),
    ("drug_name", STRING),
    ("bene_count", BIGINT),
    ("total_claim_count", BIGINT),
    ("total_30_day_fill_count", DOUBLE),
    ("total_day_supply", BIGINT),
    ("total_drug_cost", MONEY),
    ("total_claim_count_ge65", BIGINT),
    ("ge65_suppress_flag", STRING),
)

PRESCRIBER = _schema(
    ("npi", BIGINT),
    ("nppes_provider_last_org_name", STRING),
    ("nppes_provider_first_name", STRING),
    ("nppes_provider_mi", STRING),
    ("nppes_credentials", STRING),
    ("nppes_provider_gender", STRING),
    ("nppes_entity_code", STRING),
    ("nppes_provider_city", STRING),
    ("nppes_provider_zip5", STRING),
    ("nppes_provider_state", STRING),
    ("specialty_description", STRING),
    ("description_flag", STRING),
)

DRUG = _schema(
    ("drug_name", STRING),
    ("generic_name", STRING),
    ("opioid_drug_flag", STRING),
    ("long_acting_opioid_drug_flag", STRING),
    ("antibiotic_drug_flag", STRING),
    ("antipsychotic_drug_flag", STRING),
)

FIPS_COUNTY = _schema(
    ("fipscounty", STRING),
    ("county", STRING),
    ("state", STRING),
)

POPULATION = _schema(
    ("fipscounty", STRING),
    ("population", BIGINT),
)

CBSA = _schema(
    ("cbsa", STRING),
    ("cbsaname", STRING),
    ("fipscounty", STRING),
)

OVERDOSE_DEATHS = _schema(
    ("fipscounty", INT),
    ("year", INT),
    ("overdose_deaths", BIGINT),
)

ZIP_COUNTY = _schema(
    ("zip5", STRING),
    ("fipscounty", STRING),
    ("address_share", T.DecimalType(5, 4)),
)

SCHEMAS: dict[str, T.StructType] = {
    "prescription": PRESCRIPTION,
    "prescriber": PRESCRIBER,
    "drug": DRUG,
    "fips_county": FIPS_COUNTY,
    "population": POPULATION,
    "cbsa": CBSA,
    "overdose_deaths": OVERDOSE_DEATHS,
    "zip_county": ZIP_COUNTY,
}

# Columns that identify a row of each table; a NULL in any of them makes the
# row unusable as a join key and is counted by the load report.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "prescription": ("npi", "drug_name"),
    "prescriber": ("npi",),
    "drug": ("drug_name",),
    "fips_county": ("fipscounty",),
    "population": ("fipscounty",),
    "cbsa": ("cbsa", "fipscounty"),
    "overdose_deaths": ("fipscounty", "year"),
}

# The tables that a load brings in.
TABLE_NAMES: tuple[str, ...] = tuple(KEY_COLUMNS)
