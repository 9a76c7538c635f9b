"""One-line edge cases of selection and the line steps, each on its own tiny tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repricer.model import REPRICED_LINE_COLUMNS, Scope
from repricer.operators.checks import KeyRepeatError
from repricer.operators.selection import stale_price_lines
from repricer.plans.job import repriced_targets, run_reprice
from repricer.model import TABLE_NAMES
from repricer.plans.reports import price_list_precedence_report
from repricer.sources import runs
from repricer.sources.tables import MissingColumnError, load_tables
from repricer.sources.workspace import checkpoint_root, list_folders
from tests.tables import D, make_tables

SCOPE = Scope(dt.date(2025, 1, 1), "01,02", "NP", "4,7")
OK1 = dict(division_id="01", order_type="NP", order_number="1")


def build(spark, lines, prices, order_taxes=(), line_discounts=(), header_discounts=(),
          line_taxes=(), products=None, headers=None):
    headers = headers or [dict(OK1, issue_date=dt.date(2025, 2, 1))]
    products = products or [dict(product_id="A", product_type="FG")]
    return make_tables(
        spark,
        order_headers=headers,
        order_lines=lines,
        order_taxes=list(order_taxes),
        order_line_taxes=list(line_taxes),
        order_line_discounts=list(line_discounts),
        order_header_discounts=list(header_discounts),
        products=products,
        price_list_items=prices,
    )


def line(price, q=(1, 0, 0), product="A", n=1, **extra):
    row = dict(OK1, line_number=n, product_id=product, qty_ordered=q[0], qty_invoiced=q[1],
               qty_delivered=q[2], unit_price_excl_tax=price)
    row.update(extra)
    return row


def price(p, lst="4", product="A"):
    return dict(price_list_id=lst, product_id=product, unit_price=p)


def n_targets(spark, t, scope=SCOPE):
    return stale_price_lines(t, scope).count()


@pytest.mark.parametrize("stored,listed", [(None, -1), (-1, None), (None, None)])
def test_null_and_minus_one_are_the_same_price(spark, stored, listed):
    assert n_targets(spark, build(spark, [line(stored)], [price(listed)])) == 0


def test_unknown_or_unlisted_product_is_skipped(spark):
    assert n_targets(spark, build(spark, [line(5, product="Z")], [price(9, product="Z")])) == 0
    assert n_targets(spark, build(spark, [line(5)], [price(9, lst="9")])) == 0


def test_all_null_order_rates_give_zero_unit_tax(spark):
    t = build(spark, [line(5, unit_tax_amount=1.00)], [price(10)],
              order_taxes=[dict(OK1, tax_id=1, tax_rate=None)])
    r = repriced_targets(t, SCOPE).first()
    assert r["unit_tax_amount"] == D("0.00") and r["has_order_tax"]


def test_no_order_tax_row_keeps_stored_unit_tax(spark):
    t = build(spark, [line(5, unit_tax_amount=0.77)], [price(10)])
    r = repriced_targets(t, SCOPE).first()
    assert r["unit_tax_amount"] == D("0.77") and r["unit_price_incl_tax"] == D("10.77")


def test_negative_line_discount_is_applied(spark):
    t = build(spark, [line(1)], [price(4.10)],
              line_discounts=[dict(OK1, line_number=1, discount_id=1, discount_pct=-15)])
    r = repriced_targets(t, SCOPE).first()
    assert (r["line_discount_excl_tax"], r["net_subtotal_excl_tax"]) == (D("-0.62"), D("4.72"))


def test_header_discount_ignores_zero_negative_and_null_rates(spark, scratch):
    hd = [dict(OK1, discount_id=i, discount_pct=p, discount_amount_excl_tax=7, discount_amount_incl_tax=7)
          for i, p in [(1, 10), (2, -1), (3, None), (4, 0)]]
    t = build(spark, [line(1)], [price(100)], header_discounts=hd)
    out = run_reprice(spark, t, SCOPE, scratch).table(spark, "order_header_discounts")
    got = {r["discount_id"]: r["discount_amount_excl_tax"] for r in out.collect()}
    assert got == {1: D("10.00"), 2: D("7.00"), 3: D("7.00"), 4: D("7.00")}


def test_line_tax_row_without_line_gets_tax_recomputed(spark, scratch):
    lt = [dict(OK1, line_number=9, tax_id=1, tax_rate=10, taxable_amount=50, tax_amount=0)]
    t = build(spark, [line(1)], [price(2)], line_taxes=lt)
    r = run_reprice(spark, t, SCOPE, scratch).table(spark, "order_line_taxes").first()
    assert (r["taxable_amount"], r["tax_amount"]) == (D("50.00"), D("5.00"))


@pytest.mark.parametrize("q", [(2, 0, 2), (2, 2, 0), (None, 0, 0), (2, None, 0), (2, 0, None)])
def test_not_pending(spark, q):
    assert n_targets(spark, build(spark, [line(1, q=q)], [price(2)])) == 0


def test_four_decimal_list_price(spark):
    t = build(spark, [line(1, q=(100, 0, 0))], [price(1.2345)],
              order_taxes=[dict(OK1, tax_id=1, tax_rate=21)])
    r = repriced_targets(t, SCOPE).first()
    got = (r["unit_price_excl_tax"], r["unit_tax_amount"], r["gross_subtotal_excl_tax"], r["gross_subtotal_incl_tax"])
    assert got == (D("1.2345"), D("0.26"), D("123.45"), D("149.00"))


def test_changed_tax_rate_alone_is_not_a_target(spark):
    t = build(spark, [line(10, unit_tax_amount=1)], [price(10)], order_taxes=[dict(OK1, tax_id=1, tax_rate=21)])
    assert n_targets(spark, t) == 0


def test_price_list_tokens_are_trimmed_and_deduplicated(spark):
    t = build(spark, [line(1)], [price(3, "7"), price(2, "4")])
    a = stale_price_lines(t, SCOPE).first()
    b = stale_price_lines(t, SCOPE.with_(price_lists=" 4 , 7,4")).first()
    assert a == b and a["new_price"] == D("2")


def test_codes_compare_exactly(spark):
    headers = [dict(OK1, order_type="np", issue_date=dt.date(2025, 2, 1))]
    t = build(spark, [line(1, order_type="np")], [price(2)], headers=headers)
    assert n_targets(spark, t) == 0


def test_start_date_is_exclusive(spark):
    headers = [dict(OK1, issue_date=dt.date(2025, 1, 1))]
    assert n_targets(spark, build(spark, [line(1)], [price(2)], headers=headers)) == 0


def test_zero_quantity_gives_null_net_unit_price(spark):
    r = repriced_targets(build(spark, [line(1, q=(0, -1, -1))], [price(2)]), SCOPE).first()
    assert r["net_unit_price_excl_tax"] is None and r["gross_subtotal_excl_tax"] == D("0.00")


def test_repeated_price_rows_count_as_candidates(spark):
    t = build(spark, [line(1)], [price(2), price(2), price(3, "7")])
    r = stale_price_lines(t, SCOPE).first()
    assert (r["n_candidates"], r["new_price"]) == (3, D("2"))


def test_null_list_price_wins_ties_and_reprices_to_null(spark):
    t = build(spark, [line(1)], [price(None), price(5)], order_taxes=[dict(OK1, tax_id=1, tax_rate=21)])
    r = repriced_targets(t, SCOPE).first()
    assert r["unit_price_excl_tax"] is None
    assert all(r[c] == D("0.00") for c in REPRICED_LINE_COLUMNS[1:])


@pytest.mark.parametrize("table", ["order_headers", "order_lines", "products"])
def test_repeated_keys_fail_before_any_write(spark, scratch, table):
    t = build(spark, [line(1)], [price(2)])
    doubled = t.get(table).unionByName(t.get(table).limit(1))
    t = t.with_tables(**{table: doubled})
    staged = list_folders(spark, f"{checkpoint_root(spark)}/repricer/staging")
    with pytest.raises(KeyRepeatError):
        run_reprice(spark, t, SCOPE, scratch)
    assert runs.run_folders(spark, scratch) == []
    assert list_folders(spark, f"{checkpoint_root(spark)}/repricer/staging") == staged


def test_source_without_a_needed_column_is_refused(spark, scratch):
    t = build(spark, [line(1)], [price(2)])
    frames = {name: t.get(name) for name in TABLE_NAMES}
    frames["price_list_items"] = frames["price_list_items"].drop("unit_price")
    with pytest.raises(MissingColumnError, match="unit_price"):
        run_reprice(spark, load_tables(spark, frames), SCOPE, scratch)
    assert runs.run_folders(spark, scratch) == []


def test_precedence_report_where_two_lists_disagree(spark):
    t = build(spark, [line(1), line(2, n=2)], [price(2), price(3, "7"), price(3, "7")])
    rows = price_list_precedence_report(spark, t, SCOPE).collect()
    assert sorted(map(tuple, rows)) == [("A", "4", "4", D("2"), 1, 0), ("A", "7", "4", D("2"), 1, 1)]


def test_no_targets_writes_inputs_unchanged(spark, scratch):
    t = build(spark, [line(2)], [price(2)], order_taxes=[dict(OK1, tax_id=1, tax_rate=21)])
    run = run_reprice(spark, t, SCOPE, scratch)
    assert run.message == "No pending lines to recalculate."
    assert set(run.summary(spark).first().asDict().values()) == {0}
    for name in ("order_lines", "order_taxes"):
        assert run.table(spark, name).exceptAll(t.get(name)).count() == 0
        assert t.get(name).exceptAll(run.table(spark, name)).count() == 0
    assert runs.run_message(spark, run.path) == "No pending lines to recalculate."


def test_run_refuses_to_write_inside_an_input(spark, scratch):
    t = build(spark, [line(1)], [price(2)])
    with pytest.raises(ValueError):
        run_reprice(spark, t, SCOPE, f"{scratch}/runs", inputs=(scratch,))


def test_result_does_not_depend_on_partitioning(spark):
    lines = [line(1 + i % 3, n=i) for i in range(1, 40)]
    t = build(spark, lines, [price(2), price(3, "7")],
              line_discounts=[dict(OK1, line_number=i, discount_id=1, discount_pct=5) for i in range(1, 40, 2)])
    a = repriced_targets(t, SCOPE)
    shuffled = t.with_tables(order_lines=t.order_lines.repartition(7).orderBy(F.rand(3)))
    b = repriced_targets(shuffled, SCOPE)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
