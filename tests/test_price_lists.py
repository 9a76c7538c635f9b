"""Price list comparison, current prices and agreed prices on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from repricer.model import Scope
from repricer.plans.price_lists import compare_price_lists, current_price_lists, possible_agreed_prices
from repricer.plans.reports import invoiced_at_old_price
from repricer.sources.tables import load_tables
from tests.tables import D, make_tables

SCOPE = Scope(dt.date(2025, 1, 1), "01", "NP", "4,7")


def at(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T00:00:00+00:00")


def order(n, **values):
    return dict(division_id="01", order_type="NP", order_number=n, **values)


@pytest.fixture(scope="module")
def tables(spark):
    issued = dt.date(2025, 2, 1)
    some = dict(qty_ordered=4, qty_delivered=0)
    return make_tables(
        spark,
        order_headers=[order("1", issue_date=issued, customer_code="C1", currency_code="EUR"),
                       order("2", issue_date=issued)],
        order_lines=[
            order("1", line_number=1, product_id="A", qty_invoiced=1, unit_price_excl_tax=10, net_subtotal_excl_tax=40,
                  net_unit_price_excl_tax=10, **some),
            order("1", line_number=2, product_id="B", qty_invoiced=0, unit_price_excl_tax=5, net_subtotal_excl_tax=20,
                  **some),
            order("2", line_number=1, product_id="A", qty_invoiced=2, unit_price_excl_tax=None,
                  net_subtotal_excl_tax=None, **some),
            order("2", line_number=2, product_id="C", qty_invoiced=0, unit_price_excl_tax=7, net_subtotal_excl_tax=28,
                  **some),
        ],
        order_line_discounts=[order("1", line_number=1, discount_id=1, discount_pct=10)],
        products=[dict(product_id=p) for p in "ABC"],
        price_list_items=[
            dict(price_list_id=a, product_id=b, unit_price=c, modified_at=d and at(d))
            for a, b, c, d in [
                ("4", "A", 12, "2025-01-31"), ("4", "A", 12, "2025-03-01"), ("4", "B", 5, None),
                ("7", "B", None, "2025-02-01"), ("7", "B", 6, "2025-01-01"), ("9 ", "A", 10, None),
                ("9", "X", 3, "2025-01-01"), ("9", "C", -1, "2025-01-01"), ("9 ", "C", 8, "2025-01-02"),
                ("9", "C", 9, "2025-01-02"), ("9", "C", 1, None),
            ]
        ],
    )


def test_each_list_is_applied_on_its_own(spark, tables):
    rows = {r[0]: tuple(r)[1:] for r in compare_price_lists(spark, tables, SCOPE).collect()}
    # List 4 gives A 12.00: 48.00 less 10% on the first line, 48.00 on the line without a price.
    assert rows["4"] == (2, 2, 1, D("139.20"), D("51.20"))
    # List 7 holds a null price for B, which comes first and counts as nothing.
    assert rows["7"] == (1, 1, 3, D("68.00"), D("-20.00"))
    assert rows["9 "] == (2, 1, 1, D("132.00"), D("44.00"))
    # The lowest price of C there is -1.00, which applies like any other.
    assert rows["9"] == (1, 1, 3, D("56.00"), D("-32.00"))


def test_without_open_orders_every_list_still_has_its_row(spark, tables):
    empty = tables.with_tables(order_lines=tables.order_lines.limit(0))
    rows = [tuple(r)[1:] for r in compare_price_lists(spark, empty, SCOPE).collect()]
    assert rows == [(0, 0, 0, D("0.00"), D("0.00"))] * 4


def test_billing_at_the_old_price(spark, tables):
    rows = {r["order_number"]: r for r in invoiced_at_old_price(spark, tables, SCOPE).collect()}
    assert set(rows) == {"1", "2"}
    # 12.00 less 10% is 10.80, against 10.00 billed for one piece.
    assert (rows["1"]["new_net_unit_price"], rows["1"]["correction_excl"]) == (D("10.80"), D("0.80"))
    assert (rows["2"]["old_net_unit_price"], rows["2"]["correction_excl"]) == (None, None)


def test_prices_that_stood_when_the_order_was_issued(spark, tables):
    rows = possible_agreed_prices(spark, tables, SCOPE).collect()
    # B's null price was set on the issue date itself, which is not before it.
    assert [(r["order_number"], r["product_id"], r["price_set_at"].date()) for r in rows] == [
        ("1", "A", dt.date(2025, 1, 31))
    ]


def test_current_prices_and_their_rest(spark, tables, scratch):
    rows = {(r[0], r[1]): tuple(r)[2:] for r in current_price_lists(spark, tables, f"{scratch}/lists").collect()}
    assert {k: (v[0], v[2]) for k, v in rows.items()} == {
        ("4", "A"): (D("12"), 0),
        ("4", "B"): (D("5"), 0),
        ("7", "B"): (D("6"), 0),
        ("9", "A"): (D("10"), 0),
        ("9", "C"): (D("8"), 2),
    }
    unusable = spark.read.parquet(f"{scratch}/lists/unusable_price_rows.parquet").collect()
    assert sorted((r["product_id"], r["reason"]) for r in unusable) == [
        ("B", "no price"), ("C", "no price"), ("X", "unknown product")
    ]
    again = tables.with_tables(price_list_items=spark.read.parquet(f"{scratch}/lists/price_list_items.parquet"))
    second = current_price_lists(spark, load_tables(spark, again)).collect()
    assert {(r[0], r[1]): r[2] for r in second} == {k: v[0] for k, v in rows.items()}
    with pytest.raises(Exception, match="(?i)exist"):
        current_price_lists(spark, tables, f"{scratch}/lists")
