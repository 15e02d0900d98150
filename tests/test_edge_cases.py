"""Semantics on a few hand-written rows, with results worked out by hand.

All providers, drugs and counties below are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from claimlens.plans import claims
from claimlens.plans.claims import deduplicated_drugs
from conftest import make_tables


def rx(npi, drug, claims_count, cost=None, days=None):
    return {
        "npi": npi,
        "drug_name": drug,
        "total_claim_count": claims_count,
        "total_drug_cost": None if cost is None else Decimal(cost),
        "total_day_supply": days,
    }


def provider(npi, specialty, city="NASHVILLE", first="ANN", last="LEE"):
    return {
        "npi": npi,
        "specialty_description": specialty,
        "nppes_provider_city": city,
        "nppes_provider_first_name": first,
        "nppes_provider_last_org_name": last,
    }


def drug(name, generic=None, opioid="N", antibiotic="N"):
    return {
        "drug_name": name,
        "generic_name": generic or name,
        "opioid_drug_flag": opioid,
        "antibiotic_drug_flag": antibiotic,
        "long_acting_opioid_drug_flag": "N",
        "antipsychotic_drug_flag": "N",
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_duplicate_listing_counts_twice_and_dedupe_once(spark):
    t = make_tables(
        spark,
        prescription=[rx(1, "PAINX", 10)],
        prescriber=[provider(1, "Pain Management")],
        drug=[drug("PAINX", "A", "Y"), drug("PAINX", "B", "Y")],
    )
    assert rows(claims.top_opioid_specialty(spark, t)) == [("Pain Management", 20)]
    deduped = rows(deduplicated_drugs(t.drug))
    assert deduped == [("PAINX", "A", "Y", "N", "N", "N")]
    once = t.replacing("drug", deduplicated_drugs(t.drug))
    assert rows(claims.top_opioid_specialty(spark, once)) == [("Pain Management", 10)]


def test_unknown_drug_counts_in_all_share_only(spark):
    t = make_tables(
        spark,
        prescription=[rx(1, "PAINX", 10), rx(1, "MYSTERY", 30)],
        prescriber=[provider(1, "Pain Management")],
        drug=[drug("PAINX", opioid="Y")],
    )
    assert rows(claims.opioid_share_all(spark, t)) == [("Pain Management", 25.0)]
    assert rows(claims.opioid_share_active(spark, t)) == [("Pain Management", 100.0)]


def test_unknown_top_provider_has_no_details(spark):
    t = make_tables(
        spark,
        prescription=[rx(9, "X", 50), rx(1, "X", 10)],
        prescriber=[provider(1, "Cardiology")],
    )
    assert rows(claims.top_provider(spark, t)) == [(9, 50)]
    assert rows(claims.top_provider_details(spark, t)) == []


def test_namesakes_merge_by_name(spark):
    t = make_tables(
        spark,
        prescription=[rx(1, "X", 6), rx(2, "X", 6), rx(3, "X", 10)],
        prescriber=[
            provider(1, "Cardiology", first="JO", last="SMITH"),
            provider(2, "Cardiology", first="JO", last="SMITH"),
            provider(3, "Cardiology", first="AL", last="BROWN"),
        ],
    )
    assert rows(claims.top_provider_details(spark, t)) == [("AL", "BROWN", "Cardiology", 10)]
    assert rows(claims.top_provider_by_name(spark, t)) == [("JO", "SMITH", "Cardiology", 12)]


def test_null_claims_rank_first_and_count_as_idle_only_when_summed(spark):
    t = make_tables(
        spark,
        prescription=[rx(1, "X", None), rx(2, "X", 100)],
        prescriber=[provider(1, "Podiatry"), provider(2, "Cardiology"), provider(3, "Chiropractic")],
    )
    assert rows(claims.top_provider(spark, t)) == [(1, None)]
    having = {r[0] for r in rows(claims.idle_specialties_having(spark, t))}
    except_ = {r[0] for r in rows(claims.idle_specialties_except(spark, t))}
    assert having == {"Podiatry", "Chiropractic"}
    assert except_ == {"Chiropractic"}


def test_null_specialty_is_a_value_for_except(spark):
    t = make_tables(
        spark,
        prescription=[rx(1, "X", 5)],
        prescriber=[provider(1, "Cardiology"), provider(2, None)],
    )
    assert rows(claims.idle_specialties_except(spark, t)) == [(None,)]


def test_half_way_cost_per_day_rounds_up_and_zero_days_rank_last(spark):
    t = make_tables(
        spark,
        prescription=[rx(1, "A", 11, "201.00", 200), rx(1, "B", 11, "999.00", 0)],
        drug=[drug("A", "ALPHA"), drug("B", "BETA")],
    )
    report = {r[0]: r[4] for r in rows(claims.generic_cost_report(spark, t))}
    assert report == {"ALPHA": 1.01, "BETA": None}
    assert rows(claims.costliest_generic_per_day(spark, t)) == [("ALPHA", 1.01)]


def test_tie_goes_to_smaller_npi(spark):
    t = make_tables(spark, prescription=[rx(7, "X", 10), rx(3, "X", 10)])
    assert rows(claims.top_provider(spark, t)) == [(3, 10)]


def test_money_text_orders_by_amount(spark):
    t = make_tables(
        spark,
        prescription=[rx(1, "A", 11, "900.00"), rx(1, "B", 11, "1000.00"), rx(1, "C", 11, "1234567.80")],
        drug=[drug("A", opioid="Y"), drug("B", antibiotic="Y"), drug("C")],
    )
    assert rows(claims.spend_by_drug_type(spark, t)) == [
        ("neither", "$1,234,567.80"),
        ("antibiotic", "$1,000.00"),
        ("opioid", "$900.00"),
    ]


def test_negative_money_puts_sign_first(spark):
    t = make_tables(spark, prescription=[rx(1, "A", 11, "-5.50")], drug=[drug("A")])
    assert rows(claims.spend_by_drug_type(spark, t)) == [("neither", "-$5.50")]


def test_drug_type_prefers_opioid(spark):
    t = make_tables(spark, drug=[drug("BOTH", opioid="Y", antibiotic="Y"), drug("AB", antibiotic="Y"), drug("N")])
    assert sorted(rows(claims.drug_types(spark, t))) == [("AB", "antibiotic"), ("BOTH", "opioid"), ("N", "neither")]


def counties(*rows_):
    return [{"fipscounty": f, "county": c, "state": s} for f, c, s in rows_]
