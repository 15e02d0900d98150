"""Related reports that must agree with one another on the same tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimlens.plans import claims
from claimlens.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables.from_path(spark, f"{data_root}/sf0.01")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_idle_specialties_agree_without_null_counts(spark, tables):
    assert tables.prescription.where(F.col("total_claim_count").isNull()).count() == 0
    assert rows(claims.idle_specialties_having(spark, tables)) == rows(claims.idle_specialties_except(spark, tables))
