"""Reports on the open backlog and on what a repricing run would change.

Nothing here writes a run: each report builds the job's selection and line
steps lazily (the targets are materialised once in the checkpoint folder when
several parts of a report read them) and aggregates the result.

Order totals after repricing are computed as stored totals over the order's
lines plus the targets' changes, both partially aggregated before the shuffle
on the order key; no report shuffles the whole line table to re-sum it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repricer.functions.money import pct, price_key, r2, z
from repricer.model import BASE_SCOPE, LK, OK, Scope, Tables
from repricer.operators.joins import bounded_broadcast, change_side, fits_broadcast
from repricer.operators.lines import (
    gross_subtotal,
    line_discount,
    line_discount_rates,
    net_unit_price,
    repriced_target_values,
)
from repricer.operators.selection import (
    price_candidates,
    affected_orders as _affected_orders,
    classified_pending_lines,
    is_pending,
    pending_lines as _pending_lines,
    stale_price_lines as _stale_price_lines,
    target_lines,
)
from repricer.operators.updates import order_totals
from repricer.plans.job import repriced_targets
from repricer.sources.tables import load_tables
from repricer.sources.workspace import reuse, reuse_counted

# The day stale-price ages are measured to.
AGE_REFERENCE_DAY = dt.date(2026, 1, 1)


def stale_price_lines(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Pending lines whose stored price differs from a chosen list, with their new price."""
    return _stale_price_lines(load_tables(spark, source), scope)


def pending_lines(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Open lines in scope with their quantities still to invoice and to deliver."""
    lines = _pending_lines(load_tables(spark, source), scope)
    return lines.select(
        *LK,
        "product_id",
        "qty_ordered",
        (F.col("qty_ordered") - F.col("qty_invoiced")).alias("open_to_invoice"),
        (F.col("qty_ordered") - F.col("qty_delivered")).alias("open_to_deliver"),
        "unit_price_excl_tax",
    )


def affected_orders(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Orders with at least one stale-price pending line: target and total line counts."""
    t = load_tables(spark, source)
    per_order, n_orders = reuse_counted(
        target_lines(t, scope).groupBy(*OK).agg(F.count(F.lit(1)).alias("n_targets"))
    )
    keys = t.order_lines.select(*OK)
    if fits_broadcast(per_order, n_orders):
        keys = keys.join(F.broadcast(per_order.select(*OK)), list(OK), "left_semi")
    # Otherwise every order is counted first, so only per-order counts are shuffled.
    lines = keys.groupBy(*OK).agg(F.count(F.lit(1)).alias("n_lines"))
    return per_order.join(lines, list(OK), "left").select(
        *OK, "n_targets", F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines")
    )


def repriced_target_lines(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Dry run: the new line values the job would write for each target line."""
    return repriced_target_values(repriced_targets(load_tables(spark, source), scope))


def pending_backlog(spark: SparkSession, source) -> DataFrame:
    """Open lines with a header, by division, order type and month of issue (no scope)."""
    t = load_tables(spark, source)
    lines = t.order_lines.filter(is_pending()).select(
        *OK, "qty_ordered", "qty_invoiced", "net_subtotal_excl_tax"
    )
    heads = t.order_headers.select(*OK, F.trunc("issue_date", "month").alias("issue_month"))
    joined = lines.join(heads, list(OK))
    return joined.groupBy("division_id", "order_type", "issue_month").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("division_id", "order_type", "order_number").alias("n_orders"),
        F.sum(F.col("qty_ordered") - F.col("qty_invoiced")).cast("decimal(23,3)").alias("open_to_invoice"),
        F.sum(z(F.col("net_subtotal_excl_tax"))).cast("decimal(28,2)").alias("open_net_excl"),
    )


def _impact(t: Tables, scope: Scope) -> tuple[DataFrame, DataFrame]:
    """(repriced targets, per affected order old and new totals); targets materialised."""
    repriced, n_targets = reuse_counted(repriced_targets(t, scope))
    affected = _affected_orders(repriced)
    totals = order_totals(t.order_lines, repriced, affected, n_targets, scope)
    heads = t.order_headers.select(*OK, "customer_code", "total_excl_tax", "total_incl_tax")
    per_order = totals.join(heads, list(OK)).select(
        *OK,
        "customer_code",
        F.col("total_excl_tax").alias("old_total_excl"),
        F.col("total_incl_tax").alias("old_total_incl"),
        "new_total_excl",
        "new_total_incl",
        (F.col("new_total_excl") - z(F.col("total_excl_tax"))).cast("decimal(19,2)").alias("delta_excl"),
    )
    return repriced, per_order


def repricing_impact_by_order(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Old and new totals of every order the repricing changes."""
    _, per_order = _impact(load_tables(spark, source), scope)
    return per_order.drop("customer_code")


def repricing_impact_by_division(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Affected orders and summed change of their net totals per division and type."""
    _, per_order = _impact(load_tables(spark, source), scope)
    return per_order.groupBy("division_id", "order_type").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("delta_excl").cast("decimal(29,2)").alias("delta_excl"),
    )


def repricing_impact_by_customer(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Affected orders and summed change of their net totals per customer."""
    _, per_order = _impact(load_tables(spark, source), scope)
    return per_order.groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("delta_excl").cast("decimal(29,2)").alias("delta_excl"),
    )


def _ranked_top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank.

    The limit runs as a top-k per partition followed by a merge of at most
    ``n`` rows per partition, so only the ``n`` winners meet in one task.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_orders_by_repricing_impact(
    spark: SparkSession, source, scope: Scope = BASE_SCOPE, n: int = 100
) -> DataFrame:
    """The orders whose net total changes most in absolute terms."""
    _, per_order = _impact(load_tables(spark, source), scope)
    order = [F.abs(F.col("delta_excl")).desc(), F.col("division_id"), F.col("order_type"), F.col("order_number")]
    return _ranked_top(per_order, order, n).select("rank", *OK, "delta_excl")


def top_products_by_stale_lines(
    spark: SparkSession, source, scope: Scope = BASE_SCOPE, n: int = 20
) -> DataFrame:
    """The products with the most stale-price pending lines."""
    t = load_tables(spark, source)
    per_product = target_lines(t, scope).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_targets")
    )
    order = [F.col("n_targets").desc(), F.col("product_id")]
    return _ranked_top(per_product, order, n).select("rank", "product_id", "n_targets")


def pending_value_by_product_type(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Pending in-scope net value by product type, before and after repricing."""
    t = load_tables(spark, source)
    types = bounded_broadcast(t.products.select("product_id", "product_type"))
    lines = classified_pending_lines(t, scope).join(types, "product_id", "left")
    before = lines.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_target")).cast("long").alias("n_targets"),
        F.sum(z(F.col("net_subtotal_excl_tax"))).alias("_before"),
    )
    repriced = repriced_targets(t, scope).join(types, "product_id", "left")
    delta = repriced.groupBy(F.col("product_type").alias("_type")).agg(
        F.sum(z(F.col("net_subtotal_excl_tax")) - z(F.col("old_net_subtotal_excl_tax"))).alias("_delta")
    )
    joined = before.join(delta, before["product_type"].eqNullSafe(delta["_type"]), "left")
    return joined.select(
        "product_type",
        "n_lines",
        "n_targets",
        F.coalesce(F.col("_before"), F.lit(0)).cast("decimal(28,2)").alias("net_before"),
        (z(F.col("_before")) + z(F.col("_delta"))).cast("decimal(28,2)").alias("net_after"),
    )


def price_drift_by_product(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Per product with targets: gross value of its stale lines before and after."""
    t = load_tables(spark, source)
    repriced = repriced_targets(t, scope)
    out = repriced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_targets"),
        F.sum(z(F.col("old_gross_subtotal_excl_tax"))).cast("decimal(28,2)").alias("gross_before"),
        F.sum(z(F.col("gross_subtotal_excl_tax"))).cast("decimal(28,2)").alias("gross_after"),
    )
    return out.withColumn(
        "drift", (F.col("gross_after") - F.col("gross_before")).cast("decimal(29,2)")
    )


def tax_method_divergence(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Per affected order: unit-, line- and order-based tax after repricing, and the gap.

    Each sum is the stored per-order sum plus what the targets change, so the
    line table is only aggregated, never joined: unit-based tax adds each
    target's change of r(unit tax * quantity); line-based tax recomputes every
    row of the order from its stored base and adds the change on target lines'
    rows (new base instead of the stored one); order-based tax recomputes each
    order tax row from the order's new total.
    """
    t = load_tables(spark, source)
    repriced, n_targets = reuse_counted(repriced_targets(t, scope))
    affected = _affected_orders(repriced)
    totals = order_totals(t.order_lines, repriced, affected, n_targets, scope)
    rate = pct(z(F.col("tax_rate")))

    def per_unit(tax: str) -> Column:
        return r2(z(F.col(tax)) * z(F.col("qty_ordered")))

    unit_stored = t.order_lines.groupBy(*OK).agg(F.sum(per_unit("unit_tax_amount")).alias("_u"))
    unit_delta = repriced.groupBy(*OK).agg(
        F.sum(per_unit("unit_tax_amount") - per_unit("old_unit_tax_amount")).alias("_du")
    )
    line_stored = t.order_line_taxes.groupBy(*OK).agg(
        F.sum(r2(z(F.col("taxable_amount")) * rate)).alias("_l")
    )
    bases = change_side(
        repriced.select(*LK, F.col("net_subtotal_excl_tax").alias("_new_base")), n_targets
    )
    line_delta = (
        t.order_line_taxes.join(bases, list(LK))
        .groupBy(*OK)
        .agg(F.sum(r2(z(F.col("_new_base")) * rate) - r2(z(F.col("taxable_amount")) * rate)).alias("_dl"))
    )
    order_based = (
        t.order_taxes.join(change_side(totals, n_targets), list(OK))
        .groupBy(*OK)
        .agg(F.sum(r2(F.col("new_total_excl") * rate)).alias("_o"))
    )
    joined = affected
    for part in (unit_stored, unit_delta, line_stored, line_delta, order_based):
        joined = joined.join(part, list(OK), "left")
    vals = [
        (z(F.col("_u")) + z(F.col("_du"))).cast("decimal(28,2)"),
        (z(F.col("_l")) + z(F.col("_dl"))).cast("decimal(28,2)"),
        z(F.col("_o")).cast("decimal(28,2)"),
    ]
    return joined.select(
        *OK,
        vals[0].alias("unit_based"),
        vals[1].alias("line_based"),
        vals[2].alias("order_based"),
        (F.greatest(*vals) - F.least(*vals)).cast("decimal(28,2)").alias("gap"),
    )


def new_price_source_by_list(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Which chosen list supplies the new price of the targets."""
    t = load_tables(spark, source)
    return (
        target_lines(t, scope)
        .groupBy(F.col("new_price_list").alias("price_list_id"))
        .agg(
            F.count(F.lit(1)).alias("n_targets"),
            F.count_if(F.col("new_price").isNull()).cast("long").alias("null_new_prices"),
        )
    )


def price_list_precedence_report(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Per product, the list that the job's precedence and the stable one price its targets from.

    The job takes the earliest chosen list that differs from the stored price,
    the stable precedence the earliest list that has the product at all.
    ``n_kept`` counts targets that the stable precedence would leave alone.
    """
    t = load_tables(spark, source)
    best = F.array_min("candidates")
    stable = price_candidates(t.price_list_items, scope).select(
        "product_id", best["price_list_id"].alias("stable_list"), best["unit_price"].alias("stable_price")
    )
    kept = price_key(F.col("unit_price_excl_tax")) == price_key(F.col("stable_price"))
    return (
        target_lines(t, scope)
        .join(bounded_broadcast(stable), "product_id")
        .groupBy("product_id", F.col("new_price_list").alias("routine_list"), "stable_list", "stable_price")
        .agg(F.count(F.lit(1)).alias("n_targets"), F.count_if(kept).cast("long").alias("n_kept"))
    )


def stale_price_age(
    spark: SparkSession, source, scope: Scope = BASE_SCOPE, as_of: dt.date = AGE_REFERENCE_DAY
) -> DataFrame:
    """Age of the orders of stale-price lines in 30-day months, with counts."""
    t = load_tables(spark, source)
    targets = target_lines(t, scope).select(*OK)
    heads = t.order_headers.select(*OK, "issue_date")
    age = F.floor(F.datediff(F.lit(as_of), F.col("issue_date")) / 30).cast("int")
    return (
        targets.join(heads, list(OK))
        .withColumn("age_months", age)
        .groupBy("age_months")
        .agg(
            F.count(F.lit(1)).alias("n_targets"),
            F.count_distinct(*OK).alias("n_orders"),
        )
    )


def invoiced_at_old_price(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Targets invoiced in part already, with what that billing lacks at the new net price.

    A run reprices a line's full quantity; the part invoiced before was billed at
    the stored net unit price. ``correction_excl`` is positive if too little was
    billed and null without a stored net unit price. Currencies aren't converted.
    """
    t = load_tables(spark, source)
    targets = target_lines(t, scope).where("qty_invoiced > 0")
    lines = targets.join(line_discount_rates(t.order_line_discounts), list(LK), "left")
    price, qty = F.col("new_price"), F.col("qty_ordered")
    discount = line_discount(gross_subtotal(price, qty), F.col("_line_discount_pct"))
    heads = t.order_headers.select(*OK, "customer_code", "currency_code")
    return (
        lines.withColumn("new_net_unit_price", net_unit_price(price, discount, qty))
        .withColumnRenamed("net_unit_price_excl_tax", "old_net_unit_price")
        .join(heads, list(OK))
        .select(
            *LK,
            "customer_code",
            "currency_code",
            "qty_invoiced",
            "old_net_unit_price",
            "new_net_unit_price",
            F.round(F.col("qty_invoiced") * (F.col("new_net_unit_price") - F.col("old_net_unit_price")), 2)
            .cast("decimal(28,2)")
            .alias("correction_excl"),
        )
    )
