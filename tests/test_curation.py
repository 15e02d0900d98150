"""Trusted and quarantined claims."""

from __future__ import annotations

import pytest

from claimlens.plans.curation import CURATED_CLAIMS_SQL, curated_claims, judged_claims
from claimlens.sources.tables import Tables
from compare import duck_connection, duck_rows, same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_curated_claims_match_reference_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    name = f"curated_{folder.replace('.', '_')}"
    good = curated_claims(spark, tables, table=name)
    ok, why = same_rows([tuple(r) for r in good.collect()], duck_rows(duck_connection(tables), CURATED_CLAIMS_SQL))
    assert ok, why
    distinct = Tables.from_path(spark, tables).prescription.distinct().count()
    assert spark.table(f"{name}_quarantine").count() == distinct - good.count()


def test_only_repeated_claims_are_compared(spark):
    """Claims are shuffled once, by provider; what follows is for those with several rows per provider and drug."""
    from conftest import make_tables

    t = make_tables(spark, prescription=[{"npi": 1, "drug_name": "A", "total_claim_count": 5}] * 2)
    found = judged_claims(t)
    assert [r["reasons"] for r in found.collect()] == [["unknown_provider", "unknown_drug"]]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    single = plan[: plan.index("Aggregate [npi")]
    assert "NOT " in single and "Union" in single


def test_no_trusted_claims(spark):
    from conftest import make_tables

    assert curated_claims(spark, make_tables(spark)).count() == 0


def test_every_reason_is_listed(spark):
    from conftest import make_tables

    claims = [(1, "A", 5), (1, "A", 5), (1, "B", 5), (2, "A", 5), (2, "A", 6), (9, "Z", 5), (9, "Z", 7)]
    t = make_tables(
        spark,
        prescription=[{"npi": n, "drug_name": d, "total_claim_count": c} for n, d, c in claims],
        prescriber=[{"npi": 1, "nppes_provider_city": " Nashville "}, {"npi": 2}],
        drug=[{"drug_name": "A", "generic_name": g, "opioid_drug_flag": f} for g, f in (("y", "N"), ("x", "Y"))],
    )
    found = judged_claims(t).collect()
    assert sorted((r["npi"], r["drug_name"], r["reasons"]) for r in found) == [
        (1, "A", []),
        (1, "B", ["unknown_drug"]),
        (2, "A", ["conflicting"]),
        (2, "A", ["conflicting"]),
        (9, "Z", ["unknown_provider", "unknown_drug", "conflicting"]),
        (9, "Z", ["unknown_provider", "unknown_drug", "conflicting"]),
    ]
    good = next(r for r in found if not r["reasons"])
    assert (good["city"], good["generic_name"], good["opioid_drug_flag"]) == ("NASHVILLE", "x", "Y")
