"""Runs by assigned list, recalculation, periodic runs, comparison, undo and code repair."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repricer.model import BASE_SCOPE, LK, OK, OUTPUT_TABLES, Scope
from repricer.operators.checks import KeyRepeatError
from repricer.operators.updates import order_totals
from repricer.plans import batch, compare, open_orders, periodic, repair, undo
from repricer.plans.job import Run
from repricer.sources import runs
from repricer.sources.tables import load_tables
from repricer.sources.workspace import reuse
from tests.tables import D, frame, make_tables
from tests.test_against_duckdb import multiset

SCOPE = Scope(dt.date(2025, 1, 1), "01", "NP", "4,7")


def order(n, division="01", kind="NP", **values):
    return dict(division_id=division, order_type=kind, order_number=n, **values)


@pytest.fixture(scope="module")
def small(spark, data_root):
    return load_tables(spark, str(data_root / "sf0.001"))


def assert_same_tables(a, b):
    for name in OUTPUT_TABLES:
        columns = b.get(name).columns
        assert multiset(a.get(name).select(*columns).collect()) == multiset(b.get(name).collect()), name


def written(spark, run, t):
    return batch.rerun_tables(spark, run, t)


def latest(spark, root, t):
    [path] = runs.complete_runs(spark, root)
    return written(spark, Run(path, {}, None), t)


@pytest.fixture(scope="module")
def two_lists(spark):
    line = dict(qty_ordered=2, qty_invoiced=0, qty_delivered=0, unit_tax_amount=0, net_subtotal_excl_tax=10)
    return make_tables(
        spark,
        order_headers=[order(n, issue_date=dt.date(2025, 2, 1), total_excl_tax=10) for n in "123"],
        order_lines=[order(n, line_number=1, product_id="A", unit_price_excl_tax=5, **line) for n in "123"],
        products=[dict(product_id="A")],
        price_list_items=[dict(price_list_id=a, product_id="A", unit_price=p) for a, p in
                          [("4", 6), ("4", 9), ("4", 6), ("7", 5), ("7", 8)]],
    )


def test_each_order_uses_its_own_list(spark, two_lists, scratch):
    assigned = spark.createDataFrame(
        [("01", "NP", "1", "4"), ("01", "NP", "2", "7")],
        "division_id string, order_type string, order_number string, price_list_id string",
    )
    got = open_orders.reprice_by_assigned_list(spark, two_lists, assigned, SCOPE, scratch).collect()
    # Order 2 already has the lowest price of its list; order 3 has no list.
    assert [tuple(r)[2:] for r in got] == [("1", "4", 1, D("12.00"), D("12.00"))]
    after = latest(spark, scratch, two_lists)
    assert open_orders.reprice_by_assigned_list(spark, after, assigned, SCOPE).count() == 0
    with pytest.raises(KeyRepeatError):
        open_orders.reprice_by_assigned_list(spark, two_lists, assigned.union(assigned), SCOPE)


def test_recalculation_keeps_prices_and_settles(spark, small, scratch):
    first = open_orders.recalculate_open_orders(spark, small, BASE_SCOPE, scratch)
    assert first.where("lines_changed > 0").count() > 0
    after = latest(spark, scratch, small)
    prices = [multiset(t.order_lines.select(*LK, "unit_price_excl_tax").collect()) for t in (small, after)]
    assert prices[0] == prices[1]
    second = open_orders.recalculate_open_orders(spark, after)
    assert second.count() == first.count()
    assert second.where("lines_changed + discount_rows_changed + tax_rows_changed > 0").count() == 0


def test_periodic_runs_equal_full_runs(spark, small, scratch):
    older = F.col("modified_at") <= F.lit("2025-06-01").cast("timestamp")
    before = small.with_tables(order_lines=small.order_lines.where(older))
    first = periodic.run_changed_orders(spark, before, runs_root=scratch)
    assert_same_tables(written(spark, first, small), written(spark, batch.run(spark, before), small))
    runs.write_table(small.order_lines.limit(1), runs.new_run(spark, scratch), "order_lines")
    batch.run(spark, small, BASE_SCOPE.with_(price_lists="9"), scratch)
    second = periodic.run_changed_orders(spark, small, runs_root=scratch)
    full = batch.run(spark, small)
    assert_same_tables(written(spark, second, small), written(spark, full, small))
    changed = small.order_lines.where(~F.coalesce(older, F.lit(False))).select(*OK).distinct().count()
    assert second.summary(spark).first()["ChangedOrders"] == changed > 0
    assert 0 < second.counters["TargetLines"] < full.counters["TargetLines"]


def test_changed_orders(spark):
    def lines(*rows):
        return frame(spark, "order_lines", [
            order(n, line_number=i, modified_at=day and dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc))
            for n, i, day in rows
        ])

    before = lines(("same", 1, 1), ("same", 2, 2), ("newer", 1, 1), ("gone", 1, 1), ("gone", 2, 1), ("more", 1, 1))
    now = lines(("same", 2, 2), ("same", 1, 1), ("newer", 1, 3), ("gone", 1, 1), ("more", 1, 1), ("more", 2, 1),
                ("no time", 1, None))
    assert {r["order_number"] for r in periodic.changed_orders(now, before).collect()} == {
        "newer", "gone", "more", "no time"
    }


def test_restart_after_a_stop_equals_an_uninterrupted_run(spark, small, scratch):
    whole = batch.run(spark, small)
    stopped = runs.new_run(spark, scratch)
    for name in ("order_lines", "order_headers"):
        runs.write_table(whole.table(spark, name).limit(5), stopped, name)
    summary = batch.reprice_resume(spark, small, scratch).collect()
    assert summary == whole.summary(spark).collect()
    assert_same_tables(latest(spark, scratch, small), written(spark, whole, small))
    assert [p.split("/")[-1] for p in runs.incomplete_runs(spark, scratch)] == [stopped.split("/")[-1]]


def test_comparison_counts_every_repeated_row(spark, small, scratch):
    a = batch.run(spark, small)
    b = batch.run(spark, small, BASE_SCOPE.with_(price_lists="7,4"))
    rows = {r["table_name"]: r for r in compare.compare_run_folders(spark, a.path, b.path, f"{scratch}/ab").collect()}
    swapped = {r["table_name"]: r for r in compare.compare_run_folders(spark, b.path, a.path).collect()}
    for name in OUTPUT_TABLES:
        x, y = (multiset(r.table(spark, name).collect()) for r in (a, b))
        left, right = x - y, y - x
        orders = {k[:3] for k in left} | {k[:3] for k in right}
        r = rows[name]
        assert (r["only_a"], r["only_b"], r["orders_differing"]) == (left.total(), right.total(), len(orders)), name
        assert r["rows_equal"] == (x & y).total()
        assert (swapped[name]["only_a"], swapped[name]["only_b"]) == (r["only_b"], r["only_a"])
        unpaired = spark.read.parquet(f"{scratch}/ab/{name}")
        assert multiset(unpaired.where("run = 'a'").drop("run").collect()) == left
    with pytest.raises(compare.IncompleteRunError):
        compare.compare_run_folders(spark, a.path, runs.new_run(spark, scratch))


def test_comparison_keeps_only_what_does_not_match(spark, small, scratch, monkeypatch):
    a, b = (runs.new_run(spark, scratch) for _ in range(2))
    for name in OUTPUT_TABLES:
        runs.write_table(small.get(name), a, name)
        runs.write_table(small.get(name).unionByName(small.get(name).limit(1)), b, name)
    for run in (a, b):
        runs.write_summary(spark.range(1), run)
    kept = []
    monkeypatch.setattr(compare, "reuse", lambda df: kept.append(reuse(df)) or kept[-1])
    rows = compare.compare_run_folders(spark, a, b).collect()
    assert [(r["only_a"], r["only_b"], r["orders_differing"]) for r in rows] == [(0, 1, 1)] * len(OUTPUT_TABLES)
    assert [df.count() for df in kept] == [1] * len(OUTPUT_TABLES)


def test_repeats_and_nulls_in_a_comparison(spark):
    a = spark.createDataFrame([("1", None, "x")] * 3 + [("1", "x", None)], "order_number string, p string, q string")
    a = a.select(F.lit("01").alias("division_id"), F.lit("NP").alias("order_type"), "*")
    b = a.where("p is null").limit(1)
    odd = compare.row_balance(a, b).where("n_a > n_b").withColumn("_surplus", F.col("n_a") - F.col("n_b"))
    left = compare.unpaired(a, odd.select(*compare.ROW, "_surplus"))
    assert sorted((r["p"] or "", r["q"] or "") for r in left.collect()) == [("", "x"), ("", "x"), ("x", "")]


def test_undo_without_invoiced_lines_restores_everything(spark, small, scratch):
    run = batch.run(spark, small)
    got = undo.undo_run(spark, run.path, small, written(spark, run, small), scratch)
    assert got.where("n_kept > 0").count() == 0 < got.count()
    [folder] = [p for p in runs.list_folders(spark, scratch)]
    restored = small.with_tables(**{n: spark.read.parquet(f"{folder}/{n}") for n in OUTPUT_TABLES})
    assert_same_tables(restored, small)


def test_undo_keeps_lines_invoiced_since(spark, scratch):
    line = dict(product_id="A", qty_ordered=2, qty_invoiced=0, qty_delivered=0, unit_price_excl_tax=5,
                unit_tax_amount=0, net_subtotal_excl_tax=10, net_subtotal_incl_tax=10)
    before = make_tables(
        spark,
        order_headers=[order("1", issue_date=dt.date(2025, 2, 1), total_excl_tax=3, total_incl_tax=3)],
        order_lines=[order("1", line_number=i, **line) for i in (1, 2)],
        order_taxes=[order("1", tax_id=1, tax_rate=10, taxable_amount=3, tax_amount=0)],
        products=[dict(product_id="A")],
        price_list_items=[dict(price_list_id="4", product_id="A", unit_price=8)],
    )
    run = batch.run(spark, before, SCOPE)
    store = written(spark, run, before)
    billed = F.when(F.col("line_number") == 1, F.lit(1)).otherwise(F.col("qty_invoiced")).cast("decimal(12,3)")
    store = store.with_tables(order_lines=store.order_lines.withColumn("qty_invoiced", billed))
    got = undo.undo_run(spark, run.path, before, store, scratch).first()
    # The kept line is worth 16.00 (17.60 with tax), the other one 10.00 again.
    assert tuple(got)[3:] == (1, 1, D("26.00"), D("27.60"))
    [folder] = runs.list_folders(spark, scratch)
    lines = spark.read.parquet(f"{folder}/order_lines").orderBy("line_number").collect()
    assert [r["unit_price_excl_tax"] for r in lines] == [D(8), D(5)]
    tax = spark.read.parquet(f"{folder}/order_taxes").first()
    assert (tax["taxable_amount"], tax["tax_amount"]) == (D("26.00"), D("2.60"))


def test_codes_get_one_spelling(spark, scratch):
    t = make_tables(
        spark,
        order_headers=[order("1", " 01"), order("2"), order("2", kind="np "), order("3", kind="np")],
        order_lines=[order("1", " 01", line_number=1, product_id="fg-1 "), order("2", kind="np ", line_number=1),
                     order("3", kind="np", line_number=1, product_id="a"), order("3", line_number=1),
                     order("4", kind="Np", line_number=1, product_id="A")],
        order_taxes=[order("1", " 01", tax_id=1), order("1", " 01", tax_id=1), order("3", kind="nP", tax_id=1)],
        products=[dict(product_id=p) for p in ("FG-1", "A", "a ")],
        price_list_items=[dict(price_list_id="4 ", product_id="fg-1", unit_price=1)],
    )
    counts = {r[0]: tuple(r)[1:] for r in repair.repair_order_codes(spark, t, f"{scratch}/fixed").collect()}
    # Order 2 has two headers and order 3 two first lines once their types are clean.
    assert counts["order_headers"] == (4, 1, 2)
    assert counts["order_lines"] == (5, 2, 2)
    assert counts["order_taxes"] == (3, 2, 1)
    assert counts["price_list_items"] == (1, 1, 0)
    held = spark.read.parquet(f"{scratch}/fixed/held_orders.parquet").collect()
    assert {r["order_number"] for r in held} == {"2", "3"}
    fixed = t.with_tables(**{n: spark.read.parquet(f"{scratch}/fixed/{n}.parquet") for n in counts})
    assert {r["product_id"] for r in fixed.order_lines.collect()} == {"FG-1", None, "a", "A"}
    again = repair.repair_order_codes(spark, fixed, f"{scratch}/again").collect()
    assert [r["n_changed"] for r in again] == [0] * 7
    with pytest.raises(FileExistsError):
        repair.repair_order_codes(spark, t, f"{scratch}/fixed")


def test_a_run_never_lands_in_its_input_however_it_is_written(spark, scratch):
    for source, root in ((scratch, f"file:{scratch}/runs"), (f"file:{scratch}", scratch), (f"file://{scratch}/", f"{scratch}/a/../b")):
        with pytest.raises(ValueError, match="overlap"):
            runs.new_run(spark, root, (source,))
    assert runs.new_run(spark, f"{scratch}-runs", (scratch,))


def test_totals_beyond_the_broadcast_bound_read_only_the_scope(spark, small, scratch):
    run = batch.run(spark, small)
    repriced = run.targets(spark)
    plan = order_totals(small.order_lines, repriced, repriced.select(*OK).distinct(), 1 << 40, BASE_SCOPE)
    assert "In(division_id, [01,02])" in plan._jdf.queryExecution().executedPlan().toString()
