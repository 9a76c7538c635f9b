"""Repricing a target line: the new price carried through its ten amounts.

Each step reads the already rounded results of the steps before it, exactly
as the stored values would be read back, so the rounding order is part of
the result (unit tax is rounded before it is multiplied by the quantity).

The order tax rate is the sum of the order's tax rates; an order without any
order_taxes row keeps the line's stored unit tax. The line discount rate is
the sum of the line's discount rates, zero without rows. Rates add; they do
not compound. All steps fuse into one projection over the target frame.

The rate sums are aggregated per order and per line with partial aggregation
and joined to the targets; they are not pre-filtered by the targets' keys,
which would evaluate the target selection (a scan of the line table) again.
On a shuffle join Spark's runtime Bloom filter prunes the rate side instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repricer.functions.money import pct, r2, z
from repricer.model import LK, OK, PRICE, REPRICED_LINE_COLUMNS

# Summed rates are kept at 4 decimals with room for any realistic sum, which
# keeps every product of a money value and a rate exact in Spark decimals.
SUMMED_RATE = T.DecimalType(12, 4)


def order_tax_rates(order_taxes: DataFrame) -> DataFrame:
    """Per order: summed tax rate and a flag that tax rows exist."""
    return (
        order_taxes.groupBy(*OK)
        .agg(F.sum("tax_rate").cast(SUMMED_RATE).alias("_order_tax_rate"))
        .withColumn("_has_order_tax", F.lit(True))
    )


def line_discount_rates(line_discounts: DataFrame) -> DataFrame:
    """Per line: summed discount rate."""
    return (
        line_discounts.groupBy(*LK)
        .agg(F.sum("discount_pct").cast(SUMMED_RATE).alias("_line_discount_pct"))
    )


def sync_unit_price(new_price: Column) -> Column:
    """Step 1: the list price, unrounded; may be null."""
    return new_price.cast(PRICE)


def unit_tax(price: Column, order_rate: Column, has_order_tax: Column, stored: Column) -> Column:
    """Step 2: r(price * summed order rate / 100); the stored value without order tax rows."""
    return F.when(has_order_tax, r2(z(price) * pct(z(order_rate)))).otherwise(stored)


def unit_price_incl_tax(price: Column, unit_tax_amount: Column) -> Column:
    """Step 3: r(price + unit tax)."""
    return r2(z(price) + z(unit_tax_amount))


def gross_subtotal(unit_price: Column, qty: Column) -> Column:
    """Steps 4 and 5: r(unit price * ordered quantity)."""
    return r2(z(unit_price) * z(qty))


def line_discount(gross: Column, discount_rate: Column) -> Column:
    """Steps 6 and 7: r(gross * summed line discount rate / 100); zero without rows."""
    return r2(z(gross) * pct(z(discount_rate)))


def net_subtotal(gross: Column, discount: Column) -> Column:
    """Steps 8 and 9: r(gross - discount)."""
    return r2(z(gross) - z(discount))


def net_unit_price(price: Column, discount_excl: Column, qty: Column) -> Column:
    """Step 10: r(price - discount / quantity); null when the quantity is 0."""
    return r2(z(price) - F.when(qty != 0, z(discount_excl) / qty))


def reprice_lines(
    targets: DataFrame,
    order_taxes: DataFrame,
    line_discounts: DataFrame,
) -> DataFrame:
    """Targets with the ten repriced columns and step flags.

    ``targets`` holds the stored line columns plus ``new_price`` (as made by
    ``selection.target_lines``). The result keeps LK, ``product_id``,
    ``n_candidates``, ``new_price_list``, the stored values under an ``old_``
    prefix, the repriced values under their own names, and
    ``has_order_tax`` (the order had at least one order_taxes row).
    Each step reads the rounded column of the step before it; Catalyst fuses
    the chain into one projection.
    """
    x = targets.join(order_tax_rates(order_taxes), list(OK), "left").join(
        line_discount_rates(line_discounts), list(LK), "left"
    )
    has_tax = F.col("_has_order_tax").isNotNull()
    qty = F.col("qty_ordered")
    c = F.col
    x = x.withColumn("_s1", sync_unit_price(c("new_price")))
    x = x.withColumn("_s2", unit_tax(c("_s1"), c("_order_tax_rate"), has_tax, c("unit_tax_amount")))
    x = x.withColumn("_s3", unit_price_incl_tax(c("_s1"), c("_s2")))
    x = x.withColumn("_s4", gross_subtotal(c("_s1"), qty))
    x = x.withColumn("_s5", gross_subtotal(c("_s3"), qty))
    x = x.withColumn("_s6", line_discount(c("_s4"), c("_line_discount_pct")))
    x = x.withColumn("_s7", line_discount(c("_s5"), c("_line_discount_pct")))
    x = x.withColumn("_s8", net_subtotal(c("_s4"), c("_s6")))
    x = x.withColumn("_s9", net_subtotal(c("_s5"), c("_s7")))
    x = x.withColumn("_s10", net_unit_price(c("_s1"), c("_s6"), qty))
    steps = ["_s1", "_s2", "_s3", "_s4", "_s5", "_s6", "_s7", "_s8", "_s9", "_s10"]
    return x.select(
        *LK,
        "product_id",
        "qty_ordered",
        "n_candidates",
        "new_price_list",
        *[F.col(col).alias(f"old_{col}") for col in REPRICED_LINE_COLUMNS],
        *[F.col(step).alias(col) for step, col in zip(steps, REPRICED_LINE_COLUMNS)],
        has_tax.alias("has_order_tax"),
    )


def repriced_target_values(repriced: DataFrame) -> DataFrame:
    """The dry-run view: LK, stored price and the ten new values."""
    return repriced.select(
        *LK,
        F.col("old_unit_price_excl_tax").alias("old_price"),
        *REPRICED_LINE_COLUMNS,
    )
