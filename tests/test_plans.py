"""Plan checks: what Catalyst makes of the job, not just what it returns."""

from __future__ import annotations

import pytest

from repricer.model import BASE_SCOPE
from repricer.operators.selection import stale_price_lines
from repricer.plans.job import reprice_plan
from repricer.sources.tables import load_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.fixture(scope="module")
def plan(spark, sf001):
    return reprice_plan(load_tables(spark, sf001), BASE_SCOPE)


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_no_python_runs_in_the_job(plan):
    frames = [plan.repriced, plan.totals, *plan.tables.values()]
    for df in frames:
        text = _executed(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_money_never_passes_through_double(plan):
    for df in [plan.repriced, plan.totals, *plan.tables.values()]:
        assert "double" not in _optimized(df).lower()
        assert all(t.startswith(("decimal", "string", "int", "date", "timestamp", "boolean", "bigint"))
                   for _, t in df.dtypes)


def test_selection_pushes_filters_and_prunes_columns(spark, sf001):
    df = stale_price_lines(load_tables(spark, sf001), BASE_SCOPE)
    df.collect()
    text = _executed(df)
    scans = [line for line in text.splitlines() if "order_lines.parquet" in line]
    assert scans
    scan = scans[0]
    assert "PushedFilters: [" in scan and "division_id" in scan.split("PushedFilters: [")[1]
    assert "line_note" not in scan.split("ReadSchema:")[1]
    assert "isFinalPlan=true" in text and "*(" in text


def test_large_change_sets_join_in_a_way_that_can_spill(spark, sf001):
    spark.conf.set("repricer.broadcast.maxRows", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        tables = reprice_plan(load_tables(spark, sf001), BASE_SCOPE).tables
        assert all("ShuffledHashJoin" not in _executed(df) and "SortMergeJoin" in _executed(df) for df in tables.values())
    finally:
        spark.conf.unset("repricer.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
