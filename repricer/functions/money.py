"""Exact-decimal arithmetic helpers used by every repricing step.

All money work stays in decimals: a binary double would lose cents. Percent
rates are scaled by multiplying with the decimal literal 0.01, which keeps the
product exact, and every rounded value is cast back to its column type so that
later steps read exactly what the job stores.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from repricer.model import MONEY, PRICE

ZERO = Decimal("0")
MINUS_ONE = Decimal("-1")
ONE_PERCENT = Decimal("0.01")


def z(col: Column) -> Column:
    """Null read as zero."""
    return F.coalesce(col, F.lit(ZERO))


def r2(col: Column) -> Column:
    """Round half away from zero to cents, typed as money.

    Spark's ``round`` on decimals rounds half up in magnitude (2.345 -> 2.35,
    -2.345 -> -2.35), which is the rounding the job needs; ``bround`` is not.
    """
    return F.round(col, 2).cast(MONEY)


def pct(col: Column) -> Column:
    """A percentage (21 means 21%) as an exact decimal fraction."""
    return col * F.lit(ONE_PERCENT)


def price_key(col: Column) -> Column:
    """A price with null read as -1, the sentinel the job compares prices with."""
    return F.coalesce(col.cast(PRICE), F.lit(MINUS_ONE).cast(PRICE))


def prices_differ(a: Column, b: Column) -> Column:
    """True when two prices differ, null and -1 counting as the same price."""
    return price_key(a) != price_key(b)


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, null equal to null and unequal to a value."""
    return ~a.eqNullSafe(b)
