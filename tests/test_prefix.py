"""Running sums within groups, with one group far larger than the others."""

from __future__ import annotations

from pyspark.sql import functions as F

from repricer.operators.prefix import running_sum


def test_running_sum_matches_python_when_one_group_spans_partitions(spark):
    rows = [("hot", i, i % 7) for i in range(5000)] + [(f"g{i % 13}", i, 1) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, pos int, v int").repartition(5)
    got = {
        (r["k"], r["pos"]): r["c"]
        for r in running_sum(df, ["k"], ["pos"], F.col("v"), "c").collect()
    }
    want = {}
    totals: dict[str, int] = {}
    for k, pos, v in sorted(rows, key=lambda r: (r[0], r[1])):
        totals[k] = totals.get(k, 0) + v
        want[(k, pos)] = totals[k]
    assert got == want


def test_exclusive_running_sum(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 7), ("b", 1, 3)], "k string, pos int, v int")
    got = {(r["k"], r["pos"]): r["c"] for r in running_sum(df, ["k"], ["pos"], F.col("v"), "c", inclusive=False).collect()}
    assert got == {("a", 1): 0, ("a", 2): 5, ("b", 1): 0}
