"""Whole runs over open orders by other rules than a common set of price lists.

* ``reprice_by_assigned_list`` prices each order from the one list assigned to it, so
  overlapping lists never compete and a second run finds nothing to do.
* ``recalculate_open_orders`` keeps every unit price and brings the amounts that
  follow from it back in line: taxes, discounts, subtotals and totals.

Both write a complete run folder, as the routine job does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repricer.functions.money import null_safe_differs, prices_differ
from repricer.model import BASE_SCOPE, OK, OUTPUT_TABLES, REPRICED_LINE_COLUMNS, Scope, Tables
from repricer.operators.checks import KeyRepeatError
from repricer.operators.joins import bounded_broadcast, change_side
from repricer.operators.repeats import key_repeat_stats
from repricer.operators.selection import affected_orders, listed_codes, pending_lines
from repricer.operators.updates import (
    repriced_header_discounts,
    repriced_line_discounts,
    repriced_line_taxes,
    repriced_order_taxes,
    row_changed,
)
from repricer.plans.job import run_targets
from repricer.sources import runs
from repricer.sources.tables import load_tables


def lowest_list_prices(prices: DataFrame) -> DataFrame:
    """One row per list and product: its lowest price, a null price counting as the lowest."""
    lowest = F.min(F.struct(F.col("unit_price").isNotNull(), F.col("unit_price").alias("price")))
    return prices.groupBy(F.col("price_list_id").alias("new_price_list"), "product_id").agg(
        lowest["price"].alias("new_price")
    )


def assigned_targets(t: Tables, assigned: DataFrame, scope: Scope) -> DataFrame:
    """Pending lines whose price differs from that of their order's own list."""
    lists = assigned.select(*OK, F.col("price_list_id").alias("new_price_list"))
    lines = pending_lines(t, scope).join(lists, list(OK))
    prices = bounded_broadcast(lowest_list_prices(t.price_list_items))
    return (
        lines.join(prices, ["new_price_list", "product_id"])
        .where(prices_differ(F.col("unit_price_excl_tax"), F.col("new_price")))
        .withColumn("n_candidates", F.lit(1).cast("long"))
    )


def reprice_by_assigned_list(
    spark: SparkSession,
    source,
    assigned: DataFrame,
    scope: Scope = BASE_SCOPE,
    runs_root: str | None = None,
) -> DataFrame:
    """Run the whole job with each order priced from its own list.

    ``assigned`` holds the order key and ``price_list_id``, at most one row an order;
    orders without a list are left alone, and the scope's lists play no part. Returns
    each order that has a target, with its list, targets and new totals.
    """
    repeats = key_repeat_stats(assigned, list(OK)).first()
    if repeats["key_values_repeated"]:
        raise KeyRepeatError(f"{repeats['key_values_repeated']} orders have more than one assigned list")
    t = load_tables(spark, source)
    inputs = (source,) if isinstance(source, str) else ()
    run = run_targets(
        spark, t, lambda tables: assigned_targets(tables, assigned, scope), scope, "assigned lists", runs_root, inputs
    )
    per_order = run.targets(spark).groupBy(*OK, F.col("new_price_list").alias("price_list_id"))
    orders = per_order.agg(F.count(F.lit(1)).alias("n_targets"))
    totals = run.table(spark, "order_headers").select(
        *OK, F.col("total_excl_tax").alias("new_total_excl"), F.col("total_incl_tax").alias("new_total_incl")
    )
    return totals.join(change_side(orders, None), list(OK)).select(
        *OK, "price_list_id", "n_targets", "new_total_excl", "new_total_incl"
    )


def own_price_targets(t: Tables, scope: Scope) -> DataFrame:
    """Every pending in-scope line, with its stored price as the price to apply."""
    return pending_lines(t, scope).select(
        "*",
        F.col("unit_price_excl_tax").alias("new_price"),
        F.lit(None).cast("string").alias("new_price_list"),
        F.lit(1).cast("long").alias("n_candidates"),
    )


def changed_row_counts(t: Tables, repriced: DataFrame, totals: DataFrame) -> DataFrame:
    """Per order: changed lines, discount rows and tax rows, repeated rows counted."""
    n_lines, n_orders = repriced.count(), totals.count()
    moved = reduce(
        lambda a, b: a | b, [null_safe_differs(F.col(c), F.col(f"old_{c}")) for c in REPRICED_LINE_COLUMNS]
    )
    affected = totals.select(*OK)
    tables = [
        ("lines_changed", repriced.withColumn("_changed", moved)),
        ("discount_rows_changed", repriced_line_discounts(t.order_line_discounts, repriced, n_lines)),
        ("discount_rows_changed", repriced_header_discounts(t.order_header_discounts, totals, n_orders)),
        ("tax_rows_changed", repriced_line_taxes(t.order_line_taxes, repriced, affected, n_lines, n_orders)),
        ("tax_rows_changed", repriced_order_taxes(t.order_taxes, totals, n_orders)),
    ]
    rows = [df.where(row_changed(df)).select(*OK, F.lit(name).alias("kind")) for name, df in tables]
    kinds = ("lines_changed", "discount_rows_changed", "tax_rows_changed")
    return (
        reduce(DataFrame.unionByName, rows)
        .groupBy(*OK)
        .agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds])
    )


def recalculate_open_orders(
    spark: SparkSession, source, scope: Scope = BASE_SCOPE, runs_root: str | None = None
) -> DataFrame:
    """Recompute the amounts of open orders from their own prices, in a run of their own.

    Every order with a pending line in scope gets a row, changed or not: its totals
    before and after, and how many lines, discount rows and tax rows changed. A second
    run on the written tables changes nothing.
    """
    t = load_tables(spark, source)
    inputs = (source,) if isinstance(source, str) else ()
    run = run_targets(
        spark, t, lambda tables: own_price_targets(tables, scope), scope, "recalculate", runs_root, inputs
    )
    repriced = run.targets(spark)
    headers = run.table(spark, "order_headers").join(change_side(affected_orders(repriced), None), list(OK), "left_semi")
    totals, _ = runs.materialize(
        spark,
        headers.select(
            *OK, F.col("total_excl_tax").alias("new_total_excl"), F.col("total_incl_tax").alias("new_total_incl")
        ),
        run.path,
        "recalculated",
    )
    stored = t.order_headers.select(
        *OK, F.col("total_excl_tax").alias("old_total_excl"), F.col("total_incl_tax").alias("old_total_incl")
    )
    # Rows of other divisions and order types can't have changed.
    listed = t.with_tables(**{name: t.get(name).where(listed_codes(scope)) for name in OUTPUT_TABLES})
    counts = changed_row_counts(listed, repriced, totals)
    kinds = [c for c in counts.columns if c not in OK]
    return (
        stored.join(change_side(totals, None), list(OK))
        .join(counts, list(OK), "left")
        .select(
            *OK,
            "old_total_excl",
            "old_total_incl",
            "new_total_excl",
            "new_total_incl",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in kinds],
        )
    )
