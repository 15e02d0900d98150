"""Physical-plan properties that keep the reports fast on large inputs,
and the row order of the reports whose order is part of their result."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimlens import REPORTS
from claimlens.plans import claims


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_in_any_plan(spark, small_dir, name):
    text = plan_text(REPORTS[name](spark, small_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text, f"{name} runs Python: {marker}"


def test_filter_and_columns_reach_the_scan(spark, small_dir):
    text = plan_text(claims.high_volume(spark, small_dir))
    assert "PushedFilters: [IsNotNull(total_claim_count), GreaterThanOrEqual(total_claim_count,3000)]" in text
    assert "ReadSchema: struct<drug_name:string,total_claim_count:bigint>" in text


def test_provider_totals_read_two_columns_and_combine_map_side(spark, small_dir):
    text = plan_text(claims.top_provider(spark, small_dir))
    assert "ReadSchema: struct<npi:bigint,total_claim_count:bigint>" in text
    assert "partial_sum" in text
    assert "TakeOrderedAndProject" in text


def test_catalogue_listing_counts_are_broadcast(spark, small_dir):
    text = plan_text(claims.top_opioid_specialty(spark, small_dir))
    assert "BroadcastHashJoin" in text


def _is_sorted(values, reverse=False) -> bool:
    present = [v for v in values if v is not None]
    return present == sorted(present, reverse=reverse)


def final_plan_text(df) -> str:
    """The adaptive plan as finally executed, without the initial plan."""
    df.collect()
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


def window_bracket_groups(line: str) -> int:
    """Top-level ``[...]`` groups after ``Window``: three when the window is
    partitioned (expressions, partition keys, order), two when it is not."""
    text = line[line.index("Window [") + len("Window ") :]
    groups, depth = 0, 0
    for char in text:
        if char == "[":
            depth += 1
            if depth == 1:
                groups += 1
        elif char == "]":
            depth -= 1
    return groups


def test_window_check_sees_an_unpartitioned_window(spark):
    df = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    lines = [line for line in buffer.getvalue().splitlines() if "Window [" in line]
    assert lines and all(window_bracket_groups(line) == 2 for line in lines)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_window_without_partitioning(spark, small_dir, name):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        REPORTS[name](spark, small_dir).explain()
    windows = [line for line in buffer.getvalue().splitlines() if " Window [" in line]
    assert all(window_bracket_groups(line) == 3 for line in windows), f"{name} has a window over all rows"
