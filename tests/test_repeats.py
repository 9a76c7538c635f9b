"""Exact repeated-row and repeated-key counts on every path of the counter."""

from __future__ import annotations

import pytest

from repricer.operators import joins
from repricer.operators.repeats import key_repeat_stats, repeat_stats

ROWS = [("a", 1, None)] * 4 + [("a", 1, 2.0)] * 2 + [(None, None, None)] * 3 + [("b", i, 1.0) for i in range(50)]

# (smallest input for the hash-first pass, broadcast row bound)
PATHS = [(None, None), (0, None), (0, "0")]


@pytest.fixture(params=PATHS, ids=["direct", "hash-first", "hash-first-no-broadcast"])
def path(request, spark, monkeypatch):
    min_bytes, bound = request.param
    if min_bytes is not None:
        monkeypatch.setattr(joins, "TWO_PHASE_MIN_BYTES", min_bytes)
    if bound is not None:
        spark.conf.set("repricer.broadcast.maxRows", bound)
    yield
    spark.conf.unset("repricer.broadcast.maxRows")


def test_repeat_stats_counts_exact_copies(spark, path):
    df = spark.createDataFrame(ROWS, "k string, n int, v double")
    got = repeat_stats(df).first().asDict()
    assert got == {"row_count": 59, "distinct_rows": 53, "repeated_groups": 3, "extra_rows": 6}


def test_key_repeat_stats(spark, path):
    df = spark.createDataFrame(ROWS, "k string, n int, v double")
    got = key_repeat_stats(df, ["k", "n"]).first().asDict()
    assert got == {"key_values_repeated": 2, "rows_in_repeats": 9}
