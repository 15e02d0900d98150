"""Every report against its SQL on small random tables.

The tables are made up for the test.  Narrow value domains make ties in
every ranking likely; every column that may be NULL sometimes is; rows
repeat, keys are missing on either side of each join, day counts and
populations can be zero, and drug names carry the opioid keywords in
mixed case.
"""

from __future__ import annotations

import tempfile
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimlens import REFERENCE_SQL, REPORTS
from compare import duck_connection, duck_rows, same_rows

NAMES = sorted(set(REFERENCE_SQL) & set(REPORTS))
SEEDS = (11, 23)


def _maybe(rng, values, null_share):
    return [None if rng.random() < null_share else v for v in values]


def _write(folder: str, name: str, columns: dict, types: dict) -> None:
    table = pa.table({c: pa.array(v, type=types[c]) for c, v in columns.items()})
    pq.write_table(table, f"{folder}/{name}.parquet")


def make_tables(seed: int) -> str:
    rng = np.random.default_rng(seed)
    folder = tempfile.mkdtemp(prefix=f"random-{seed}-", dir="/tmp")
    string, bigint, integer = pa.string(), pa.int64(), pa.int32()

    specialties = ["Pain Management", "Interventional Pain Management", "Family Practice", "Cardiology", "Dentist"]
    cities = ["NASHVILLE", "MEMPHIS", "KNOXVILLE", "CHATTANOOGA", "NASHVILLE ", "Memphis", "JACKSON"]
    n_providers = 40
    npis = list(range(1000, 1000 + n_providers))
    _write(
        folder,
        "prescriber",
        {
            "npi": npis,
            "nppes_provider_last_org_name": [str(rng.choice(["SMITH", "JONES", "LEE"])) for _ in npis],
            "nppes_provider_first_name": _maybe(rng, [str(rng.choice(["ANN", "BO"])) for _ in npis], 0.2),
            "nppes_provider_mi": [None] * n_providers,
            "nppes_credentials": _maybe(rng, ["MD"] * n_providers, 0.3),
            "nppes_provider_gender": _maybe(rng, ["F"] * n_providers, 0.3),
            "nppes_entity_code": ["I"] * n_providers,
            "nppes_provider_city": _maybe(rng, [str(rng.choice(cities)) for _ in npis], 0.1),
            "nppes_provider_zip5": [f"3720{npi % 5}" for npi in npis],
            "nppes_provider_state": ["TN"] * n_providers,
            "specialty_description": _maybe(rng, [str(rng.choice(specialties)) for _ in npis], 0.1),
            "description_flag": ["S"] * n_providers,
        },
        {
            "npi": bigint, "nppes_provider_last_org_name": string, "nppes_provider_first_name": string,
            "nppes_provider_mi": string, "nppes_credentials": string, "nppes_provider_gender": string,
            "nppes_entity_code": string, "nppes_provider_city": string, "nppes_provider_zip5": string,
            "nppes_provider_state": string, "specialty_description": string, "description_flag": string,
        },
    )

    drug_names = ["HYDROCODONE-APAP", "Oxycodone HCL", "codeine-hydrocodone", "MORPHINE", "FENTANYL",
                  "OXYMORPHONE", "STATINA", "AMOXIL", "BRANDX", "BRANDY"]
    generics = ["HYDROCODONE/APAP", "OXYCODONE", "CODEINE", "MORPHINE SULFATE", "FENTANYL", "OXYMORPHONE",
                "STATIN", "AMOXICILLIN", "OXYCODONE ER", "PLAIN"]
    drug_rows = [(n, g) for n, g in zip(drug_names, generics)] + [
        (drug_names[i], generics[(i + 3) % len(generics)]) for i in rng.choice(len(drug_names), 6)
    ]

    def flags(share):
        return [str(rng.choice(["Y", "N"], p=[share, 1 - share])) for _ in drug_rows]

    _write(
        folder,
        "drug",
        {
            "drug_name": [n for n, _ in drug_rows],
            "generic_name": [g for _, g in drug_rows],
            "opioid_drug_flag": flags(0.5),
            "long_acting_opioid_drug_flag": flags(0.3),
            "antibiotic_drug_flag": flags(0.3),
            "antipsychotic_drug_flag": flags(0.3),
        },
        {c: string for c in ["drug_name", "generic_name", "opioid_drug_flag", "long_acting_opioid_drug_flag",
                             "antibiotic_drug_flag", "antipsychotic_drug_flag"]},
    )

    n_rows = 400
    rx_npis = [int(rng.choice(npis + [5000, 5001])) for _ in range(n_rows)]
    rx_names = [str(rng.choice(drug_names + ["UNLISTED A", "UNLISTED B"])) for _ in range(n_rows)]
    claims = _maybe(rng, [int(rng.integers(11, 40)) * 10 for _ in range(n_rows)], 0.05)
    days = _maybe(rng, [int(rng.choice([0, 30, 60, 90])) for _ in range(n_rows)], 0.05)
    cost = _maybe(rng, [Decimal(int(rng.integers(0, 100000))) / 100 for _ in range(n_rows)], 0.05)
    repeats = rng.choice(n_rows, 30)
    keep = list(range(n_rows)) + [int(i) for i in repeats]
    _write(
        folder,
        "prescription",
        {
            "npi": [rx_npis[i] for i in keep],
            "drug_name": [rx_names[i] for i in keep],
            "bene_count": [None] * len(keep),
            "total_claim_count": [claims[i] for i in keep],
            "total_30_day_fill_count": [1.0] * len(keep),
            "total_day_supply": [days[i] for i in keep],
            "total_drug_cost": [cost[i] for i in keep],
            "total_claim_count_ge65": [None] * len(keep),
            "ge65_suppress_flag": [None] * len(keep),
        },
        {
            "npi": bigint, "drug_name": string, "bene_count": bigint, "total_claim_count": bigint,
            "total_30_day_fill_count": pa.float64(), "total_day_supply": bigint,
            "total_drug_cost": pa.decimal128(18, 2), "total_claim_count_ge65": bigint, "ge65_suppress_flag": string,
        },
    )

    codes = [f"{47000 + 2 * i + 1:05d}" for i in range(8)] + [f"{1000 + 2 * i + 1:05d}" for i in range(4)]
    county_names = [str(rng.choice(["ADAMS", "BROWN", "CLAY"])) for _ in codes]
    _write(
        folder,
        "fips_county",
        {
            "fipscounty": codes + ["47000", "01000"],
            "county": county_names + ["STATEWIDE", "STATEWIDE"],
            "state": ["TN"] * 8 + ["AL"] * 4 + ["TN", "AL"],
        },
        {"fipscounty": string, "county": string, "state": string},
    )
    with_people = [c for c in codes + ["47000"] if rng.random() < 0.7]
    _write(
        folder,
        "population",
        {"fipscounty": with_people, "population": [int(rng.choice([0, 1000, 5000, 30000])) for _ in with_people]},
        {"fipscounty": string, "population": bigint},
    )
    members = [c for c in codes if rng.random() < 0.6]
    _write(
        folder,
        "cbsa",
        {
            "cbsa": [str(rng.choice(["10001", "10002", "10003"])) for _ in members],
            "cbsaname": [str(rng.choice(["Alpha, TN", "Beta, TN-AL"])) for _ in members],
            "fipscounty": members,
        },
        {"cbsa": string, "cbsaname": string, "fipscounty": string},
    )
    death_rows = [(int(c), int(y)) for c in codes for y in (2015, 2016, 2017) if rng.random() < 0.7]
    death_rows += death_rows[:3]
    _write(
        folder,
        "overdose_deaths",
        {
            "fipscounty": [c for c, _ in death_rows],
            "year": [y for _, y in death_rows],
            "overdose_deaths": [int(rng.integers(0, 12)) for _ in death_rows],
        },
        {"fipscounty": integer, "year": integer, "overdose_deaths": bigint},
    )
    reached = [(f"3720{i}", codes[(2 * i + k) % len(codes)], share) for i in range(4) for k, share in enumerate(("0.2501", "0.7499"))]
    _write(
        folder,
        "zip_county",
        {
            "zip5": [z for z, _, _ in reached],
            "fipscounty": [c for _, c, _ in reached],
            "address_share": [Decimal(share) for _, _, share in reached],
        },
        {"zip5": string, "fipscounty": string, "address_share": pa.decimal128(5, 4)},
    )
    return folder


@pytest.fixture(scope="module", params=SEEDS)
def random_tables(request):
    folder = make_tables(request.param)
    return folder, duck_connection(folder)


@pytest.mark.parametrize("name", NAMES)
def test_report_on_random_tables(spark, random_tables, name):
    folder, con = random_tables
    got = [tuple(r) for r in REPORTS[name](spark, folder).collect()]
    ok, why = same_rows(got, duck_rows(con, REFERENCE_SQL[name]))
    assert ok, f"{name}: {why}"
