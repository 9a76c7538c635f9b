"""A hand-derived example covering every step of the job, half-cent ties included.

Scope: orders issued after 2025-01-01, divisions 01 and 02, type NP, lists 4
then 7. Every expected value below was worked out by hand from the step
formulas; none was produced by the code under test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repricer.model import REPRICED_LINE_COLUMNS, Scope
from repricer.plans.job import reprice_plan, run_reprice
from tests.tables import D, make_tables

SCOPE = Scope(dt.date(2025, 1, 1), "01,02", "NP", "4,7")

O1 = ("01", "NP", "1001")
O2 = ("02", "NP", "1001")
O3 = ("01", "NP", "1003")
O4 = ("01", "NP", "1004")


def ok(o):
    return dict(zip(("division_id", "order_type", "order_number"), o))


def line(o, n, product, q, price, **extra):
    ordered, invoiced, delivered = q
    row = dict(ok(o), line_number=n, product_id=product, qty_ordered=ordered,
               qty_invoiced=invoiced, qty_delivered=delivered, unit_price_excl_tax=price)
    for c in REPRICED_LINE_COLUMNS[1:]:
        row[c] = 0
    row.update(extra)
    return row


@pytest.fixture(scope="module")
def example(spark):
    headers = [
        dict(ok(O1), issue_date=dt.date(2025, 2, 1), total_excl_tax=0, total_incl_tax=0),
        dict(ok(O2), issue_date=dt.date(2025, 2, 1), total_excl_tax=0, total_incl_tax=0),
        dict(ok(O3), issue_date=dt.date(2025, 1, 1), total_excl_tax=0, total_incl_tax=0),
        dict(ok(O4), issue_date=dt.date(2025, 3, 1), total_excl_tax=0, total_incl_tax=0),
    ]
    lines = [
        line(O1, 1, "A", (3, 1, 0), 9.00),
        line(O1, 2, "B", (2, 0, 0), 20.00, net_subtotal_excl_tax=40.00, net_subtotal_incl_tax=44.00),
        line(O1, 3, "A", (1, 1, 0), 9.00, net_subtotal_excl_tax=None, net_subtotal_incl_tax=None),
        line(O2, 1, "C", (1, 0, 0), None, unit_tax_amount=0.50),
        line(O3, 1, "A", (1, 0, 0), 9.00),
        line(O4, 1, "D", (2, 0, 0), 5.00),
        line(O4, 2, "E", (1, 0, 0), 9.00),
        line(O4, 3, "B", (0, -1, -1), 19.00),
    ]
    money0 = dict(taxable_amount=0, tax_amount=0)
    order_taxes = [
        dict(ok(O1), tax_id=1, tax_rate=8, **money0),
        dict(ok(O1), tax_id=2, tax_rate=2, **money0),
        dict(ok(O3), tax_id=1, tax_rate=21, **money0),
        dict(ok(O4), tax_id=1, tax_rate=21, **money0),
    ]
    disc0 = dict(discount_amount_excl_tax=0, discount_amount_incl_tax=0)
    header_discounts = [
        dict(ok(O1), discount_id=1, discount_pct=5, **disc0),
        dict(ok(O1), discount_id=2, discount_pct=2.5, **disc0),
        dict(ok(O1), discount_id=3, discount_pct=0, **disc0),
    ]
    line_discounts = [
        dict(ok(O1), line_number=1, discount_id=1, discount_pct=10, **disc0),
        dict(ok(O1), line_number=1, discount_id=2, discount_pct=5, **disc0),
        dict(ok(O2), line_number=1, discount_id=1, discount_pct=15, **disc0),
    ]
    line_taxes = [
        dict(ok(O1), line_number=1, tax_id=1, tax_rate=8, **money0),
        dict(ok(O1), line_number=1, tax_id=2, tax_rate=2, **money0),
        dict(ok(O1), line_number=2, tax_id=1, tax_rate=8, taxable_amount=30.00, tax_amount=0),
    ]
    products = [
        dict(product_id=p, product_type=ty) for p, ty in
        [("A", "FG"), ("B", "FG"), ("C", "RM"), ("D", "FG"), ("E", "FG")]
    ]
    prices = [
        dict(price_list_id=a, product_id=b, unit_price=c) for a, b, c in [
            ("4", "A", 10.05), ("9", "A", 99.00), ("4", "B", 20.00), ("7", "C", 4.10),
            ("4", "D", None), ("4", "E", 10.00), ("7", "E", 12.00),
        ]
    ]
    return make_tables(
        spark,
        order_headers=headers,
        order_lines=lines,
        order_taxes=order_taxes,
        order_line_taxes=line_taxes,
        order_line_discounts=line_discounts,
        order_header_discounts=header_discounts,
        products=products,
        price_list_items=prices,
    )


EXPECTED_LINES = {
    (O1, 1): (10.05, 1.01, 11.06, 30.15, 33.18, 4.52, 4.98, 25.63, 28.20, 8.54),
    (O2, 1): (4.10, 0.50, 4.60, 4.10, 4.60, 0.62, 0.69, 3.48, 3.91, 3.48),
    (O4, 1): (None, 0.00, 0.00, 0.00, 0.00, 0.00, 0.00, 0.00, 0.00, 0.00),
    (O4, 2): (10.00, 2.10, 12.10, 10.00, 12.10, 0.00, 0.00, 10.00, 12.10, 10.00),
    (O4, 3): (20.00, 4.20, 24.20, 0.00, 0.00, 0.00, 0.00, 0.00, 0.00, None),
}


def _key(row, cols=("division_id", "order_type", "order_number")):
    return tuple(row[c] for c in cols)


@pytest.fixture(scope="module")
def run(spark, example):
    return run_reprice(spark, example, SCOPE)


def test_target_lines_values(spark, run):
    lines = {(_key(r), r["line_number"]): r for r in run.table(spark, "order_lines").collect()}
    for k, values in EXPECTED_LINES.items():
        got = tuple(lines[k][c] for c in REPRICED_LINE_COLUMNS)
        assert got == tuple(D(v) for v in values), k


def test_untouched_lines_keep_stored_values(spark, example, run):
    before = {(_key(r), r["line_number"]): r.asDict() for r in example.order_lines.collect()}
    after = {(_key(r), r["line_number"]): r.asDict() for r in run.table(spark, "order_lines").collect()}
    for k in [(O1, 2), (O1, 3), (O3, 1)]:
        assert after[k] == before[k]


def test_headers(spark, run):
    got = {_key(r): (r["total_excl_tax"], r["total_incl_tax"]) for r in run.table(spark, "order_headers").collect()}
    assert got[O1] == (D("65.63"), D("72.20"))
    assert got[O2] == (D("3.48"), D("3.91"))
    assert got[O4] == (D("10.00"), D("12.10"))
    assert got[O3] == (D("0.00"), D("0.00"))


def test_line_discounts_carry_whole_discount(spark, run):
    rows = run.table(spark, "order_line_discounts").collect()
    got = sorted((_key(r), r["discount_id"], r["discount_amount_excl_tax"], r["discount_amount_incl_tax"]) for r in rows)
    assert got == sorted([
        (O1, 1, D("4.52"), D("4.98")),
        (O1, 2, D("4.52"), D("4.98")),
        (O2, 1, D("0.62"), D("0.69")),
    ])


def test_header_discounts(spark, run):
    rows = run.table(spark, "order_header_discounts").collect()
    got = {r["discount_id"]: (r["discount_amount_excl_tax"], r["discount_amount_incl_tax"]) for r in rows}
    assert got == {1: (D("4.92"), D("5.42")), 2: (D("4.92"), D("5.42")), 3: (D("0.00"), D("0.00"))}


def test_line_taxes(spark, run):
    rows = run.table(spark, "order_line_taxes").collect()
    got = sorted((r["line_number"], r["tax_id"], r["taxable_amount"], r["tax_amount"]) for r in rows)
    assert got == [(1, 1, D("25.63"), D("2.05")), (1, 2, D("25.63"), D("0.51")), (2, 1, D("30.00"), D("2.40"))]


def test_order_taxes(spark, run):
    rows = run.table(spark, "order_taxes").collect()
    got = {(_key(r), r["tax_id"]): (r["taxable_amount"], r["tax_amount"]) for r in rows}
    assert got[(O1, 1)] == (D("65.63"), D("5.25"))
    assert got[(O1, 2)] == (D("65.63"), D("1.31"))
    assert got[(O4, 1)] == (D("10.00"), D("2.10"))
    assert got[(O3, 1)] == (D("0.00"), D("0.00"))


def test_summary(spark, run):
    s = run.summary(spark).first().asDict()
    assert s["TargetLines"] == 6 and s["AffectedOrders"] == 3
    assert s["Step1_UnitPriceUpdated"] == 5 and s["Step2_UnitTaxRecalc"] == 4
    for c in ("Step3_UnitPriceInclTax", "Step4_GrossSubtotalExcl", "Step5_GrossSubtotalIncl",
              "Step6_7_LineDiscounts", "Step8_NetSubtotalExcl", "Step9_NetSubtotalIncl",
              "Step10_NetUnitPriceExcl"):
        assert s[c] == 5, c
    assert (s["Step11_HeaderTotals"], s["Step12_DiscountSync"], s["Step13_HeaderDiscounts"]) == (3, 3, 2)
    assert s["Step14_LineTaxBase"] == 2
    assert (s["Step15_LineTaxAmount"], s["Step16_HeaderTaxBase"], s["Step17_HeaderTaxAmount"]) == (3, 3, 3)


def test_lazy_plan_equals_written_run(spark, example, run):
    plan = reprice_plan(example, SCOPE)
    for name, df in plan.tables.items():
        written = run.table(spark, name)
        assert df.exceptAll(written).count() == 0 and written.exceptAll(df).count() == 0, name


def test_second_run_flips_disagreeing_lists(spark, example, run):
    from repricer.plans.batch import rerun_tables

    second = run_reprice(spark, rerun_tables(spark, run, example), SCOPE)
    lines = second.table(spark, "order_lines").filter(F.col("product_id") == "E").collect()
    assert [r["unit_price_excl_tax"] for r in lines] == [D("12.00")]
    assert second.counters["Step1_UnitPriceUpdated"] == 1
