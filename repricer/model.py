"""Data model of the repricing job: keys, column types, scope and table bundle.

The job works on eight tables of an ERP-style sales system. Orders are named by
the order key OK = (division_id, order_type, order_number); lines by the line key
LK = OK + line_number. Money, prices, quantities and rates are exact decimals.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

OK: tuple[str, ...] = ("division_id", "order_type", "order_number")
LK: tuple[str, ...] = OK + ("line_number",)

PRICE = T.DecimalType(18, 4)
MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(12, 3)
RATE = T.DecimalType(9, 4)
STRING = T.StringType()
INT = T.IntegerType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()

_OK_COLS = [(c, STRING) for c in OK]
_LK_COLS = _OK_COLS + [("line_number", INT)]

# Fixed column types of the eight input tables, in their natural column order.
SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "order_headers": _OK_COLS
    + [
        ("issue_date", DATE),
        ("customer_code", STRING),
        ("currency_code", STRING),
        ("total_excl_tax", MONEY),
        ("total_incl_tax", MONEY),
        ("order_note", STRING),
        ("modified_at", TIMESTAMP),
    ],
    "order_lines": _LK_COLS
    + [
        ("product_id", STRING),
        ("qty_ordered", QTY),
        ("qty_invoiced", QTY),
        ("qty_delivered", QTY),
        ("unit_price_excl_tax", PRICE),
        ("unit_tax_amount", MONEY),
        ("unit_price_incl_tax", MONEY),
        ("gross_subtotal_excl_tax", MONEY),
        ("gross_subtotal_incl_tax", MONEY),
        ("line_discount_excl_tax", MONEY),
        ("line_discount_incl_tax", MONEY),
        ("net_subtotal_excl_tax", MONEY),
        ("net_subtotal_incl_tax", MONEY),
        ("net_unit_price_excl_tax", MONEY),
        ("line_note", STRING),
        ("modified_at", TIMESTAMP),
    ],
    "order_taxes": _OK_COLS
    + [
        ("tax_id", INT),
        ("tax_rate", RATE),
        ("taxable_amount", MONEY),
        ("tax_amount", MONEY),
    ],
    "order_line_taxes": _LK_COLS
    + [
        ("tax_id", INT),
        ("tax_rate", RATE),
        ("taxable_amount", MONEY),
        ("tax_amount", MONEY),
    ],
    "order_line_discounts": _LK_COLS
    + [
        ("discount_id", INT),
        ("discount_pct", RATE),
        ("discount_amount_excl_tax", MONEY),
        ("discount_amount_incl_tax", MONEY),
    ],
    "order_header_discounts": _OK_COLS
    + [
        ("discount_id", INT),
        ("discount_pct", RATE),
        ("discount_amount_excl_tax", MONEY),
        ("discount_amount_incl_tax", MONEY),
    ],
    "products": [
        ("product_id", STRING),
        ("product_type", STRING),
        ("product_name", STRING),
        ("unit_of_measure", STRING),
    ],
    "price_list_items": [
        ("price_list_id", STRING),
        ("product_id", STRING),
        ("unit_price", PRICE),
        ("modified_at", TIMESTAMP),
    ],
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# The six tables the job rewrites, in the order it writes them.
OUTPUT_TABLES: tuple[str, ...] = (
    "order_lines",
    "order_headers",
    "order_line_discounts",
    "order_header_discounts",
    "order_line_taxes",
    "order_taxes",
)

# Key columns that identify a row (unique tables) or its parent (child tables).
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "order_headers": OK,
    "order_lines": LK,
    "order_taxes": OK,
    "order_line_taxes": LK,
    "order_line_discounts": LK,
    "order_header_discounts": OK,
    "products": ("product_id",),
    "price_list_items": ("price_list_id", "product_id"),
}

# The ten line columns the job recomputes for a target line, in step order.
REPRICED_LINE_COLUMNS: tuple[str, ...] = (
    "unit_price_excl_tax",
    "unit_tax_amount",
    "unit_price_incl_tax",
    "gross_subtotal_excl_tax",
    "gross_subtotal_incl_tax",
    "line_discount_excl_tax",
    "line_discount_incl_tax",
    "net_subtotal_excl_tax",
    "net_subtotal_incl_tax",
    "net_unit_price_excl_tax",
)

# Names of the run summary counters, in the order the summary row lists them.
SUMMARY_COLUMNS: tuple[str, ...] = (
    "TargetLines",
    "AffectedOrders",
    "Step1_UnitPriceUpdated",
    "Step2_UnitTaxRecalc",
    "Step3_UnitPriceInclTax",
    "Step4_GrossSubtotalExcl",
    "Step5_GrossSubtotalIncl",
    "Step6_7_LineDiscounts",
    "Step8_NetSubtotalExcl",
    "Step9_NetSubtotalIncl",
    "Step10_NetUnitPriceExcl",
    "Step11_HeaderTotals",
    "Step12_DiscountSync",
    "Step13_HeaderDiscounts",
    "Step14_LineTaxBase",
    "Step15_LineTaxAmount",
    "Step16_HeaderTaxBase",
    "Step17_HeaderTaxAmount",
)

SUMMARY_SCHEMA = T.StructType([T.StructField(c, T.LongType(), False) for c in SUMMARY_COLUMNS])

NO_TARGETS_MESSAGE = "No pending lines to recalculate."


def _tokens(value: str | Iterable[str] | None) -> tuple[str, ...]:
    """Split a comma-separated parameter list, trimming spaces only.

    Repeated tokens keep their first position, so list order stays meaningful
    for price-list precedence. ``None`` gives an empty list, which matches nothing.
    """
    if value is None:
        return ()
    items = value.split(",") if isinstance(value, str) else list(value)
    out: list[str] = []
    for item in items:
        token = str(item).strip(" ")
        if token not in out:
            out.append(token)
    return tuple(out)


@dataclass(frozen=True)
class Scope:
    """Which orders, lines and price lists a repricing run covers.

    ``start_date`` is exclusive: orders issued strictly after it are in scope.
    ``price_lists`` is ordered; the first list has precedence when several
    chosen lists disagree with the stored price. The three optional filters
    narrow the target lines only; order totals still cover whole orders.
    Codes compare exactly, so case and surrounding spaces in the data count.
    """

    start_date: dt.date | None
    divisions: tuple[str, ...]
    order_types: tuple[str, ...]
    price_lists: tuple[str, ...]
    product_type: str | None = None
    order_number: str | None = None
    product_id: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "divisions", _tokens(self.divisions))
        object.__setattr__(self, "order_types", _tokens(self.order_types))
        object.__setattr__(self, "price_lists", _tokens(self.price_lists))
        if isinstance(self.start_date, str):
            object.__setattr__(self, "start_date", dt.date.fromisoformat(self.start_date))

    def with_(self, **changes) -> Scope:
        return replace(self, **changes)


# The scope of a routine run: orders after mid-2024 in divisions 01 and 02 of
# type NP, repriced from price list 4, then 7.
BASE_SCOPE = Scope(
    start_date=dt.date(2024, 6, 30),
    divisions=("01", "02"),
    order_types=("NP",),
    price_lists=("4", "7"),
)


class Tables:
    """The eight input tables of one repricing run, typed as in ``SCHEMAS``.

    Each table is given as a DataFrame or as a function that makes one; a
    function is called the first time its table is used, so a query that
    reads four tables never lists or inspects the other four.
    """

    def __init__(self, **frames: DataFrame | Callable[[], DataFrame]):
        missing = set(TABLE_NAMES) - set(frames)
        if missing:
            raise ValueError(f"missing tables: {sorted(missing)}")
        self._frames: dict[str, DataFrame | Callable[[], DataFrame]] = dict(frames)
        self._lock = threading.Lock()

    def get(self, name: str) -> DataFrame:
        with self._lock:
            frame = self._frames[name]
            if not isinstance(frame, DataFrame):
                frame = frame()
                self._frames[name] = frame
            return frame

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.get(name)) for name in TABLE_NAMES]

    def with_tables(self, **changes: DataFrame) -> Tables:
        with self._lock:
            frames = dict(self._frames)
        frames.update(changes)
        return Tables(**frames)
