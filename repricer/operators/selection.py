"""Choosing the work: pending lines in scope, stale-price targets, affected orders.

A line is *pending* when both its invoiced and its delivered quantity are below
the ordered quantity (a null fails), its header is in scope and its product is
in the product master. A *target* is a pending line whose stored price differs
from at least one row of a chosen price list, null and -1 counting as the same
price. An *affected* order has at least one target.

Plan shape: lines are filtered on their own columns first (pushed to the scan),
then semi-joined to the scoped header keys (shuffled on the order key; adaptive
execution splits a hot order) and to the product master. The chosen price rows
are grouped per product into a small array, broadcast after a size check, so
a product that holds a large share of all lines never becomes a hot shuffle key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repricer.functions.money import price_key
from repricer.model import LK, OK, Scope, Tables
from repricer.operators.joins import bounded_broadcast, fits_broadcast


def is_pending(lines_prefix: str = "") -> Column:
    """Neither fully invoiced nor fully delivered; a null quantity fails."""
    p = lines_prefix
    ordered = F.col(f"{p}qty_ordered")
    return (F.col(f"{p}qty_invoiced") < ordered) & (F.col(f"{p}qty_delivered") < ordered)


def _in_list(col: Column, values: tuple[str, ...]) -> Column:
    return col.isin(list(values)) if values else F.lit(False)


def listed_codes(scope: Scope) -> Column:
    """The row's division and order type are in the scope's lists."""
    return _in_list(F.col("division_id"), scope.divisions) & _in_list(F.col("order_type"), scope.order_types)


def scoped_headers(headers: DataFrame, scope: Scope) -> DataFrame:
    """Order keys of headers in scope: issued after the start date, listed codes."""
    if scope.start_date is None:
        after = F.lit(False)
    else:
        after = F.col("issue_date") > F.lit(scope.start_date)
    return headers.filter(after & listed_codes(scope)).select(*OK)


def scoped_products(products: DataFrame, scope: Scope) -> DataFrame:
    """Product ids the run may reprice (optionally one product type only)."""
    prods = products
    if scope.product_type is not None:
        prods = prods.filter(F.col("product_type") == F.lit(scope.product_type))
    return prods.select("product_id").filter(F.col("product_id").isNotNull())


def pending_lines(t: Tables, scope: Scope) -> DataFrame:
    """All columns of the pending in-scope lines (the optional filters applied)."""
    cond = is_pending() & listed_codes(scope)
    if scope.order_number is not None:
        cond = cond & (F.col("order_number") == F.lit(scope.order_number))
    if scope.product_id is not None:
        cond = cond & (F.col("product_id") == F.lit(scope.product_id))
    lines = t.order_lines.filter(cond)
    lines = lines.join(scoped_headers(t.order_headers, scope), list(OK), "left_semi")
    products = bounded_broadcast(scoped_products(t.products, scope))
    return lines.join(products, "product_id", "left_semi")


def list_rank(scope: Scope) -> Column:
    """1-based position of a row's price list in the chosen lists."""
    lists = F.array(*[F.lit(x) for x in scope.price_lists])
    return F.array_position(lists, F.col("price_list_id")).cast("int")


def chosen_price_rows(prices: DataFrame, scope: Scope) -> DataFrame:
    """Rows of the chosen lists, with their list rank; list ids compare exactly."""
    if not scope.price_lists:
        return prices.filter(F.lit(False)).withColumn("list_rank", F.lit(0))
    return prices.filter(F.col("price_list_id").isin(list(scope.price_lists))).withColumn(
        "list_rank", list_rank(scope)
    )


def price_candidates(prices: DataFrame, scope: Scope) -> DataFrame:
    """One row per product: the array of its chosen-list rows.

    Array elements sort by list rank, then null price first, then price, so
    the smallest element of any subset is the row the job prefers.
    """
    rows = chosen_price_rows(prices, scope).select(
        "product_id",
        F.struct(
            F.col("list_rank"),
            F.col("unit_price").isNotNull().cast("int").alias("has_price"),
            F.col("unit_price"),
            F.col("price_list_id"),
        ).alias("c"),
    )
    return rows.groupBy("product_id").agg(F.collect_list("c").alias("candidates"))


def candidates_for_join(prices: DataFrame, scope: Scope) -> DataFrame:
    """``price_candidates``, broadcast when the chosen rows are few enough.

    The chosen rows bound the number of grouped candidates, and counting them
    needs no shuffle, unlike counting the grouped result.
    """
    candidates = price_candidates(prices, scope)
    if fits_broadcast(chosen_price_rows(prices, scope).select("product_id"), None):
        return F.broadcast(candidates)
    return candidates


CANDIDATES_TYPE = (
    "array<struct<list_rank:int,has_price:int,unit_price:decimal(18,4),price_list_id:string>>"
)


def _match_prices(pending: DataFrame, prices: DataFrame, scope: Scope, how: str) -> DataFrame:
    """Pending lines with their differing candidate rows (``how``: inner or left)."""
    candidates = candidates_for_join(prices, scope)
    stored = F.col("unit_price_excl_tax")
    cands = F.coalesce(F.col("candidates"), F.array().cast(CANDIDATES_TYPE))
    differing = F.filter(cands, lambda c: price_key(c["unit_price"]) != price_key(stored))
    return pending.join(candidates, "product_id", how).select(
        *pending.columns,
        differing.alias("_differing"),
        F.col("candidates").isNotNull().alias("has_list_price"),
    )


def target_lines(t: Tables, scope: Scope) -> DataFrame:
    """Targets with every stored line column plus the new price.

    Adds ``new_price`` (among differing rows: earliest chosen list, then the
    lowest price, null first), ``new_price_list`` (the list it came from) and
    ``n_candidates`` (differing rows, repeated rows counted).
    """
    return targets_among(pending_lines(t, scope), t.price_list_items, scope)


def targets_among(pending: DataFrame, prices: DataFrame, scope: Scope) -> DataFrame:
    """The targets among already selected pending lines, priced from ``prices``."""
    joined = _match_prices(pending, prices, scope, "inner").filter(F.size("_differing") > 0)
    chosen = F.array_min("_differing")
    return joined.select(
        *[c for c in joined.columns if c not in ("_differing", "has_list_price")],
        chosen["unit_price"].alias("new_price"),
        chosen["price_list_id"].alias("new_price_list"),
        F.size("_differing").cast("long").alias("n_candidates"),
    )


def stale_price_lines(t: Tables, scope: Scope) -> DataFrame:
    """The targets: LK, product, old and new price, number of differing rows."""
    return target_lines(t, scope).select(
        *LK,
        "product_id",
        F.col("unit_price_excl_tax").alias("old_price"),
        "new_price",
        "n_candidates",
    )


def affected_orders(targets: DataFrame) -> DataFrame:
    """Distinct order keys of the targets."""
    return targets.select(*OK).distinct()


def classified_pending_lines(t: Tables, scope: Scope) -> DataFrame:
    """Every pending in-scope line with its target status, in one pass.

    Adds ``new_price`` and ``new_price_list`` (null for non-targets),
    ``n_candidates`` (0 for non-targets), ``is_target`` and
    ``has_list_price`` (the product has a row in a chosen list).
    """
    joined = _match_prices(pending_lines(t, scope), t.price_list_items, scope, "left")
    n = F.size("_differing").cast("long")
    chosen = F.array_min("_differing")
    return joined.select(
        *[c for c in joined.columns if c not in ("_differing", "has_list_price")],
        F.when(n > 0, chosen["unit_price"]).alias("new_price"),
        F.when(n > 0, chosen["price_list_id"]).alias("new_price_list"),
        n.alias("n_candidates"),
        (n > 0).alias("is_target"),
        F.col("has_list_price"),
    )
