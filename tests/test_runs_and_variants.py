"""Runs on the small tables: reruns, stored-copy merges, variants and estimates.

Each result is checked against an independent statement of the same thing:
a plain-Python simulation, the written run, exact counts, or the law the
variant promises.
"""

from __future__ import annotations

import collections
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from repricer.model import BASE_SCOPE, LK, OK, OUTPUT_TABLES
from repricer.operators.selection import affected_orders, chosen_price_rows, pending_lines, target_lines
from repricer.plans import batch, estimates, job, variants
from repricer.plans.reports import stale_price_lines
from repricer.plans.job import out_of_reach_carried, run_reprice
from repricer.sources import store
from repricer.sources.tables import load_tables
from repricer.sources.workspace import new_folder
from tests.test_against_duckdb import multiset


@pytest.fixture(scope="module")
def small(spark, data_root):
    return load_tables(spark, str(data_root / "sf0.01"))


def _simulate_until_stable(lines, rows, max_runs=10):
    """Plain-Python replay of repeated runs over (line, product, price) tuples."""
    def key(p):
        return Decimal(-1) if p is None else p

    prices = {k: p for k, (_, p) in lines.items()}
    history = [dict(prices)]
    runs_as_target = collections.Counter()
    last_targets: set = set()
    for k in range(1, max_runs + 1):
        targets = {}
        for line, (product, _) in lines.items():
            differing = [r for r in rows.get(product, []) if key(r[2]) != key(prices[line])]
            if differing:
                best = min(differing, key=lambda r: (r[0], r[2] is not None, r[2] or 0, r[1]))
                targets[line] = best[2]
        prices.update(targets)
        runs_as_target.update(targets.keys())
        last_targets = set(targets)
        history.append(dict(prices))
        if not targets or (k >= 2 and history[k] == history[k - 2]):
            break
    return {line: (n, prices[line], line in last_targets) for line, n in runs_as_target.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_until_stable_matches_simulation(spark, data_root, folder):
    small = load_tables(spark, str(data_root / folder))
    got = {
        tuple(r[c] for c in LK): (r["runs_as_target"], r["final_price"], r["oscillates"])
        for r in batch.reprice_until_stable(spark, small).collect()
    }
    lines = {
        tuple(r[c] for c in LK): (r["product_id"], r["unit_price_excl_tax"])
        for r in pending_lines(small, BASE_SCOPE).collect()
    }
    rows = collections.defaultdict(list)
    for r in chosen_price_rows(small.price_list_items, BASE_SCOPE).collect():
        rows[r["product_id"]].append((r["list_rank"], r["price_list_id"], r["unit_price"]))
    assert got == _simulate_until_stable(lines, rows)


def test_merge_into_store_equals_full_run(spark, small, scratch):
    store_dir = new_folder(scratch, "store")
    store.create_store(spark, {n: small.get(n) for n in OUTPUT_TABLES}, store_dir, n_buckets=16)
    report = {r["table_name"]: r for r in batch.merge_into_store(spark, store_dir, small, BASE_SCOPE).collect()}
    run = run_reprice(spark, small, BASE_SCOPE, f"{scratch}/runs")
    for name in OUTPUT_TABLES:
        merged = store.read_store_table(spark, store_dir, name).drop(store.BUCKET)
        written = run.table(spark, name)
        assert multiset(merged.collect()) == multiset(written.select(*merged.columns).collect()), name
        before, after = report[name]["rows_before"], report[name]["rows_after"]
        assert before == after == small.get(name).count()
        changed = small.get(name).exceptAll(written.select(*small.get(name).columns)).count()
        assert report[name]["rows_changed"] == changed, name


def test_stopped_merge_is_finished_by_the_next(spark, data_root, scratch, monkeypatch):
    small = load_tables(spark, str(data_root / "sf0.001"))
    run = run_reprice(spark, small, BASE_SCOPE, f"{scratch}/runs")
    want = {n: multiset(run.table(spark, n).select(*small.get(n).columns).collect()) for n in OUTPUT_TABLES}
    replace = store.replace_buckets
    store_dir = new_folder(scratch, "store")
    store.create_store(spark, {n: small.get(n) for n in OUTPUT_TABLES}, store_dir, n_buckets=2, division_slots=1)
    for last in OUTPUT_TABLES:

        def stopping(spark, store_dir, name, staging, last=last):
            replace(spark, store_dir, name, staging)
            if name == last:
                raise RuntimeError("stopped")

        monkeypatch.setattr(store, "replace_buckets", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            batch.merge_into_store(spark, store_dir, small, BASE_SCOPE)
    monkeypatch.setattr(store, "replace_buckets", replace)
    assert batch.merge_into_store(spark, store_dir, small, BASE_SCOPE).count() == len(OUTPUT_TABLES)
    assert store.unfinished_merge(spark, store_dir) is None
    for name, rows in want.items():
        merged = store.read_store_table(spark, store_dir, name).select(*small.get(name).columns)
        assert multiset(merged.collect()) == rows, name


def test_stable_precedence_leaves_nothing_for_a_rerun(spark, small):
    first = variants.reprice_stable_precedence(spark, small)
    assert first.count() > 0
    changes = first.select(*LK, F.col("new_price").alias("_new"), F.lit(True).alias("_t"))
    applied = (
        small.order_lines.join(changes, list(LK), "left")
        .withColumn(
            "unit_price_excl_tax",
            F.when(F.col("_t"), F.col("_new")).otherwise(F.col("unit_price_excl_tax")),
        )
        .drop("_new", "_t")
    )
    again = variants.reprice_stable_precedence(spark, small.with_tables(order_lines=applied))
    assert again.count() == 0


def test_header_discount_shares_add_up(spark, small):
    shares = variants.header_discount_share_allocation(spark, small)
    run = run_reprice(spark, small, BASE_SCOPE)
    whole = run.table(spark, "order_header_discounts").filter(F.col("discount_pct") > 0)
    whole = whole.join(affected_orders(target_lines(small, BASE_SCOPE)), list(OK), "left_semi")
    per_order_whole = {
        tuple(r[c] for c in OK): (r["discount_amount_excl_tax"], r["discount_amount_incl_tax"])
        for r in whole.dropDuplicates(list(OK)).collect()
    }
    rows = collections.defaultdict(list)
    for r in shares.collect():
        rows[tuple(r[c] for c in OK)].append(r)
    assert set(rows) == set(per_order_whole)
    for k, rs in rows.items():
        we, wi = per_order_whole[k]
        s = sum(r["discount_pct"] for r in rs)
        assert sum(r["discount_amount_excl_tax"] for r in rs) == we
        assert sum(r["discount_amount_incl_tax"] for r in rs) == wi
        for r in rs:
            exact = we * r["discount_pct"] / s
            assert abs(r["discount_amount_excl_tax"] - exact) < Decimal("0.01")


def test_estimates_within_their_bounds(spark, small):
    targets = target_lines(small, BASE_SCOPE)
    exact = {
        r["division_id"]: (r["p"], r["o"])
        for r in targets.groupBy("division_id")
        .agg(F.count_distinct("product_id").alias("p"), F.count_distinct(*OK).alias("o"))
        .collect()
    }
    for r in estimates.approx_distinct_stale_products(spark, small).collect():
        p, o = exact[r["division_id"]]
        assert abs(r["approx_products"] - p) <= 0.05 * p and abs(r["approx_orders"] - o) <= 0.05 * o

    ratios = sorted(
        float(r["new_price"] / r["unit_price_excl_tax"])
        for r in targets.filter(
            F.col("new_price").isNotNull() & F.col("unit_price_excl_tax").isNotNull()
            & (F.col("unit_price_excl_tax") != 0)
        ).collect()
    )
    n = len(ratios)
    for r in estimates.approx_price_change_quantiles(spark, small).collect():
        lo = sum(1 for x in ratios if x < r["value"])
        hi = sum(1 for x in ratios if x <= r["value"])
        assert lo - 0.01 * n <= r["q"] * n <= hi + 0.01 * n

    pending = small.order_lines.filter(
        (F.col("qty_invoiced") < F.col("qty_ordered")) & (F.col("qty_delivered") < F.col("qty_ordered"))
        & F.col("product_id").isNotNull()
    )
    counts = {r["product_id"]: r["count"] for r in pending.groupBy("product_id").count().collect()}
    total = sum(counts.values())
    got = {r["product_id"]: r["approx_lines"] for r in estimates.approx_heavy_hitter_products(spark, small).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.009 * total and abs(c - counts[p]) <= 0.001 * total for p, c in got.items())


def test_sample_size_and_seed(spark, small):
    n = target_lines(small, BASE_SCOPE).count()
    a = estimates.sample_target_lines(spark, small, seed=1)
    b = estimates.sample_target_lines(spark, small, seed=2)
    bound = 3 * math.sqrt(0.0099 * n) + 1
    for s in (a, b):
        assert abs(s.count() - 0.01 * n) <= bound
    assert multiset(a.collect()) != multiset(b.collect())
    assert a.exceptAll(stale_price_lines(spark, small)).count() == 0


def test_plan_changes_equal_line_delta(spark, small):
    from repricer.plans.job import reprice_plan

    plan = reprice_plan(small, BASE_SCOPE)
    delta = batch.order_line_changes(spark, small)
    assert multiset(plan.changes("order_lines").collect()) == multiset(delta.collect())
    changed_taxes = plan.changes("order_taxes")
    assert changed_taxes.exceptAll(plan.tables["order_taxes"]).count() == 0


def test_per_division_runs_add_up_to_the_base_run(spark, small):
    from repricer.model import SUMMARY_COLUMNS

    rows = {r["division_id"]: r for r in batch.reprice_per_division(spark, small, ("01", "02", "03")).collect()}
    base = batch.reprice_pending_orders(spark, small).first()
    for c in SUMMARY_COLUMNS:
        assert rows["01"][c] + rows["02"][c] == base[c], c


def test_merge_leaves_untouched_buckets_alone(spark, small, scratch):
    import os

    store_dir = new_folder(scratch, "store")
    store.create_store(spark, {n: small.get(n) for n in OUTPUT_TABLES}, store_dir)
    lines_dir = store_dir.replace("file:", "") + "/order_lines"

    def files():
        return {d: sorted(os.listdir(f"{lines_dir}/{d}")) for d in os.listdir(lines_dir) if d.startswith(store.BUCKET)}

    before = files()
    batch.merge_into_store(spark, store_dir, small, BASE_SCOPE)
    after = files()
    touched = {
        f"{store.BUCKET}={r[0]}"
        for r in affected_orders(target_lines(small, BASE_SCOPE))
        .select(store.store_bucket(spark, store_dir))
        .distinct()
        .collect()
    }
    assert touched and len(touched) < len(before)
    for d in before:
        if d in touched:
            assert after[d] != before[d], d
        else:
            assert after[d] == before[d], d


def test_only_rows_in_reach_are_matched(small):
    """Rows of other divisions and order types are carried over, so a run doesn't shuffle them."""
    inside, carried = out_of_reach_carried(small, BASE_SCOPE, {})
    for name in OUTPUT_TABLES:
        codes = inside.get(name).select("division_id", "order_type").distinct().collect()
        assert {tuple(r) for r in codes} <= {("01", "NP"), ("02", "NP")}
        assert multiset(inside.get(name).unionByName(carried[name]).collect()) == multiset(small.get(name).collect())


def test_divisions_share_one_selection(spark, small, monkeypatch):
    selections = []
    monkeypatch.setattr(batch, "target_lines", lambda *a: selections.append(a) or target_lines(*a))
    monkeypatch.setattr(job, "target_lines", lambda *a: selections.append(a) or target_lines(*a))
    rows = batch.reprice_per_division(spark, small, ("01", "02")).collect()
    assert len(selections) == 1
    per_division = target_lines(small, BASE_SCOPE).groupBy("division_id").agg(F.sum("n_candidates")).collect()
    assert {r["division_id"]: r["TargetLines"] for r in rows} == dict(map(tuple, per_division))
