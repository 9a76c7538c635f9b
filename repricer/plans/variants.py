"""Opt-in departures from the routine job, for teams that want them.

* Stable precedence: choose one precedence price per product by list order
  before comparing, so that a rerun finds nothing to change (the routine job
  compares against every chosen row, so disagreeing lists flip a price on
  every run).
* Header discount shares: split an order's header discount across its
  positive discount rows so the rows add up to the whole, in whole cents
  (the routine job writes the whole discount on every row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repricer.functions.money import pct, price_key, r2, z
from repricer.model import BASE_SCOPE, LK, MONEY, OK, Scope
from repricer.operators.joins import bounded_broadcast
from repricer.operators.prefix import running_sum
from repricer.operators.selection import affected_orders, pending_lines, price_candidates
from repricer.operators.updates import order_totals
from repricer.plans.job import repriced_targets
from repricer.sources.tables import load_tables
from repricer.sources.workspace import reuse


def precedence_prices(prices: DataFrame, scope: Scope) -> DataFrame:
    """One price per product: earliest chosen list, then lowest price, null first."""
    best = F.array_min("candidates")
    return price_candidates(prices, scope).select(
        "product_id", best["unit_price"].alias("precedence_price")
    )


def reprice_stable_precedence(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Targets against one precedence price per product; a rerun finds none."""
    t = load_tables(spark, source)
    refs = bounded_broadcast(precedence_prices(t.price_list_items, scope))
    lines = pending_lines(t, scope).join(refs, "product_id")
    stale = price_key(F.col("unit_price_excl_tax")) != price_key(F.col("precedence_price"))
    return lines.filter(stale).select(
        *LK,
        "product_id",
        F.col("unit_price_excl_tax").alias("old_price"),
        F.col("precedence_price").alias("new_price"),
    )


def header_discount_share_allocation(
    spark: SparkSession, source, scope: Scope = BASE_SCOPE
) -> DataFrame:
    """Each positive header discount row of an affected order with its share.

    The order's whole discount W = r(E*S/100) (E, I the new totals, S the sum
    of positive rates, repeats included) is split by cumulative rounding: with
    C the running sum of rates up to and including a row (in discount id
    order), the row gets floor(|W| * C / S) - floor(|W| * (C - rate) / S)
    cents, signed like W. The shares add up to W exactly and each is within
    one cent of its exact share W * rate / S. Repeated rows are identical, so
    which of them gets an odd cent does not change the result.

    Only a running sum is needed, and it is computed without sending an
    order's rows to one task (``operators.prefix``), so an order with very
    many discount rows stays parallel.
    """
    t = load_tables(spark, source)
    repriced = reuse(repriced_targets(t, scope))
    affected = affected_orders(repriced)
    totals = reuse(order_totals(t.order_lines, repriced, affected, scope=scope))
    rows = t.order_header_discounts.filter(F.col("discount_pct") > 0).join(
        bounded_broadcast(totals), list(OK)
    )
    # Rates in ten-thousandths, so every share is a ratio of exact integers.
    units = (F.col("discount_pct") * 10000).cast("decimal(38,0)")
    rates = rows.groupBy(*OK).agg(F.sum(units).alias("_s_units"))
    rows = running_sum(rows, OK, ["discount_id", "discount_pct"], units, "_c_units")
    rows = rows.join(rates, list(OK)).withColumn("_p_units", units)
    s = (F.col("_s_units") / 10000).cast("decimal(12,4)")
    out = rows
    for kind, total in (("excl", "new_total_excl"), ("incl", "new_total_incl")):
        cents = (r2(F.col(total) * pct(z(s))) * 100).cast("decimal(38,0)")
        whole = F.abs(cents)
        upto = F.expr(f"(_w_{kind} * _c_units) div _s_units")
        before = F.expr(f"(_w_{kind} * (_c_units - _p_units)) div _s_units")
        share = (upto - before).cast("decimal(38,0)")
        signed = F.when(cents < 0, -share).otherwise(share)
        out = out.withColumn(f"_w_{kind}", whole).withColumn(
            f"_share_{kind}", (signed / 100).cast(MONEY)
        )
    return out.select(
        *OK,
        "discount_id",
        "discount_pct",
        F.col("_share_excl").alias("discount_amount_excl_tax"),
        F.col("_share_incl").alias("discount_amount_incl_tax"),
    )
