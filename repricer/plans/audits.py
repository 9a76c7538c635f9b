"""Data-quality audits of the order tables, as seen by the repricing job.

Each audit answers one question a data team asks before or after a run:
which rows the job will skip, mis-handle or double count, and where stored
amounts already disagree with their own inputs. Every function takes a
session and a source (a folder of Parquet tables, a mapping of DataFrames or
a ``Tables`` bundle) and returns a DataFrame; nothing is written.

All aggregations are grouped on order, line or product keys with partial
aggregation before the shuffle. Anti and semi joins against headers or lines
shuffle on the key; the product master and price lists are broadcast only
after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repricer.functions.money import pct, r2, z
from repricer.model import BASE_SCOPE, LK, OK, TABLE_KEYS, TABLE_NAMES, Scope
from repricer.operators.checks import validate_order_keys as _validate_order_keys
from repricer.operators.joins import bounded_broadcast
from repricer.operators.repeats import repeat_stats
from repricer.operators.selection import (
    chosen_price_rows,
    classified_pending_lines,
    pending_lines,
    target_lines,
)
from repricer.sources.tables import load_tables


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _count_distinct_with_null(col: str) -> Column:
    """Distinct values of a column, null counted as one value."""
    return F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("int"))


def price_list_conflicts(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Products whose chosen lists hold two or more distinct prices.

    Such products make their lines change price again on every rerun. Also
    reports how many pending in-scope lines each one has.
    """
    t = load_tables(spark, source)
    rows = chosen_price_rows(t.price_list_items, scope)
    per_product = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_distinct_with_null("unit_price").cast("long").alias("n_prices"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    ).filter(F.col("n_prices") >= 2)
    pending = pending_lines(t, scope).groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_product.join(pending, "product_id", "left").select(
        "product_id",
        "n_rows",
        "n_prices",
        "min_price",
        "max_price",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("pending_lines"),
    )


def duplicate_price_rows(spark: SparkSession, source) -> DataFrame:
    """(list, product) pairs with more than one price row, across all lists."""
    t = load_tables(spark, source)
    return (
        t.price_list_items.groupBy("price_list_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            _count_distinct_with_null("unit_price").cast("long").alias("n_prices"),
        )
        .filter(F.col("n_rows") > 1)
    )


def unpriced_pending_lines(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Pending in-scope lines skipped because no chosen list prices their product."""
    t = load_tables(spark, source)
    lines = classified_pending_lines(t, scope)
    return lines.filter(~F.col("has_list_price")).select(*LK, "product_id", "unit_price_excl_tax")


def null_price_targets(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Targets the job would reprice to a null price (later read as zero)."""
    t = load_tables(spark, source)
    return (
        target_lines(t, scope)
        .filter(F.col("new_price").isNull())
        .select(*LK, "product_id", F.col("unit_price_excl_tax").alias("old_price"))
    )


def _clean_code(col: Column) -> Column:
    return F.lower(F.trim(col))


def unknown_product_lines(spark: SparkSession, source) -> DataFrame:
    """Lines whose product code is not in the product master, and if cleaning helps.

    ``fixable`` is true when the code, trimmed of spaces and compared without
    case, equals a product id cleaned the same way.
    """
    t = load_tables(spark, source)
    known = t.products.select("product_id").filter(F.col("product_id").isNotNull())
    unknown = t.order_lines.join(bounded_broadcast(known), "product_id", "left_anti")
    cleaned = known.select(_clean_code(F.col("product_id")).alias("_clean")).distinct()
    cleaned = cleaned.withColumn("_fixable", F.lit(True))
    out = unknown.withColumn("_clean", _clean_code(F.col("product_id"))).join(
        bounded_broadcast(cleaned), "_clean", "left"
    )
    return out.select(
        *LK,
        "product_id",
        (F.col("product_id").isNotNull() & F.col("_fixable").isNotNull()).alias("fixable"),
    )


def orphan_order_lines(spark: SparkSession, source) -> DataFrame:
    """Lines without an order header (the job never reprices them)."""
    t = load_tables(spark, source)
    return t.order_lines.join(t.order_headers.select(*OK), list(OK), "left_anti").select(
        *LK, "product_id"
    )


def orphan_child_rows(spark: SparkSession, source) -> DataFrame:
    """Tax and discount rows whose order or line does not exist, per table."""
    t = load_tables(spark, source)
    headers = t.order_headers.select(*OK)
    lines = t.order_lines.select(*LK)
    parts = [
        ("order_taxes", t.order_taxes, headers, OK),
        ("order_header_discounts", t.order_header_discounts, headers, OK),
        ("order_line_taxes", t.order_line_taxes, lines, LK),
        ("order_line_discounts", t.order_line_discounts, lines, LK),
    ]
    frames = [
        child.join(parent, list(keys), "left_anti").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("orphan_rows")
        )
        for name, child, parent, keys in parts
    ]
    return _union_all(frames)


def _repeat_stats(df: DataFrame, name: str) -> DataFrame:
    """Rows equal in every column (null equal to null): groups and extra rows."""
    return repeat_stats(df).select(
        F.lit(name).alias("table_name"), "repeated_groups", "extra_rows"
    )


def duplicate_child_rows(spark: SparkSession, source) -> DataFrame:
    """Exact repeated rows in the tables that have no row identifier."""
    t = load_tables(spark, source)
    names = [
        "order_taxes",
        "order_line_taxes",
        "order_line_discounts",
        "order_header_discounts",
        "price_list_items",
    ]
    return _union_all([_repeat_stats(t.get(n), n) for n in names])


def _equal_or_fail(stored: Column, expected: Column) -> Column:
    """Stored equals expected; a null stored value fails the check."""
    return F.coalesce(stored == expected, F.lit(False))


def line_amount_consistency(spark: SparkSession, source) -> DataFrame:
    """Priced lines whose stored amounts disagree with their own price and quantity."""
    t = load_tables(spark, source)
    price = F.col("unit_price_excl_tax")
    qty = z(F.col("qty_ordered"))
    checks = {
        "incl_ok": _equal_or_fail(F.col("unit_price_incl_tax"), r2(price + z(F.col("unit_tax_amount")))),
        "gross_excl_ok": _equal_or_fail(F.col("gross_subtotal_excl_tax"), r2(price * qty)),
        "gross_incl_ok": _equal_or_fail(
            F.col("gross_subtotal_incl_tax"), r2(z(F.col("unit_price_incl_tax")) * qty)
        ),
        "net_excl_ok": _equal_or_fail(
            F.col("net_subtotal_excl_tax"),
            z(F.col("gross_subtotal_excl_tax")) - z(F.col("line_discount_excl_tax")),
        ),
        "net_incl_ok": _equal_or_fail(
            F.col("net_subtotal_incl_tax"),
            z(F.col("gross_subtotal_incl_tax")) - z(F.col("line_discount_incl_tax")),
        ),
    }
    checked = t.order_lines.filter(price.isNotNull()).select(
        *LK, *[c.alias(n) for n, c in checks.items()]
    )
    any_fail = ~(F.col("incl_ok") & F.col("gross_excl_ok") & F.col("gross_incl_ok")
                 & F.col("net_excl_ok") & F.col("net_incl_ok"))
    return checked.filter(any_fail)


def header_total_consistency(spark: SparkSession, source) -> DataFrame:
    """Headers whose stored totals are null or differ from their lines' net sums."""
    t = load_tables(spark, source)
    sums = t.order_lines.groupBy(*OK).agg(
        F.sum(z(F.col("net_subtotal_excl_tax"))).alias("_excl"),
        F.sum(z(F.col("net_subtotal_incl_tax"))).alias("_incl"),
    )
    joined = t.order_headers.join(sums, list(OK), "left").select(
        *OK,
        "total_excl_tax",
        "total_incl_tax",
        F.coalesce(F.col("_excl"), F.lit(0)).cast("decimal(28,2)").alias("lines_net_excl"),
        F.coalesce(F.col("_incl"), F.lit(0)).cast("decimal(28,2)").alias("lines_net_incl"),
    )
    differs = ~_equal_or_fail(F.col("total_excl_tax"), F.col("lines_net_excl")) | ~_equal_or_fail(
        F.col("total_incl_tax"), F.col("lines_net_incl")
    )
    return joined.filter(differs)


def discount_rows_mismatch(spark: SparkSession, source) -> DataFrame:
    """Lines whose discount rows do not add up to the stored line discount."""
    t = load_tables(spark, source)
    rows = t.order_line_discounts.groupBy(*LK).agg(
        F.sum(z(F.col("discount_amount_excl_tax"))).cast("decimal(28,2)").alias("rows_sum"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    joined = t.order_lines.select(*LK, "line_discount_excl_tax").join(rows, list(LK))
    return joined.filter(F.col("rows_sum") != z(F.col("line_discount_excl_tax"))).select(
        *LK, "line_discount_excl_tax", "rows_sum", "n_rows"
    )


def orders_without_tax_rows(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Affected orders without order tax rows (their lines keep the old unit tax)."""
    t = load_tables(spark, source)
    per_order = target_lines(t, scope).groupBy(*OK).agg(F.count(F.lit(1)).alias("n_targets"))
    return per_order.join(t.order_taxes.select(*OK), list(OK), "left_anti")


def zero_quantity_pending_lines(spark: SparkSession, source) -> DataFrame:
    """Lines ordered in quantity zero that count as pending (negative corrections)."""
    t = load_tables(spark, source)
    cond = (
        (F.col("qty_ordered") == 0) & (F.col("qty_invoiced") < 0) & (F.col("qty_delivered") < 0)
    )
    return t.order_lines.filter(cond).select(*LK, "qty_invoiced", "qty_delivered")


def irregular_rate_rows(spark: SparkSession, source) -> DataFrame:
    """Tax and discount rows with a null, zero or negative rate, per table and class."""
    t = load_tables(spark, source)
    parts = [
        ("order_taxes", "tax_rate"),
        ("order_line_taxes", "tax_rate"),
        ("order_line_discounts", "discount_pct"),
        ("order_header_discounts", "discount_pct"),
    ]
    frames = []
    for name, col in parts:
        rate = F.col(col)
        cls = (
            F.when(rate.isNull(), F.lit("null"))
            .when(rate == 0, F.lit("zero"))
            .when(rate < 0, F.lit("negative"))
        )
        frames.append(
            t.get(name)
            .select(cls.alias("rate_class"))
            .filter(F.col("rate_class").isNotNull())
            .groupBy("rate_class")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), "rate_class", "n_rows")
        )
    return _union_all(frames)


def near_miss_codes(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Lines left out only because a division or type code differs in case or spaces."""
    t = load_tables(spark, source)
    divisions = list(scope.divisions)
    types = [x.upper() for x in scope.order_types]
    near = F.trim(F.col("division_id")).isin(divisions) & F.upper(F.trim(F.col("order_type"))).isin(types)
    exact = F.col("division_id").isin(divisions) & F.col("order_type").isin(list(scope.order_types))
    lines = t.order_lines.filter(near & ~exact).select(*LK)
    return lines.join(t.order_headers.select(*OK), list(OK), "left_semi")


def stale_tax_lines(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Pending lines with a current price whose unit tax no longer fits the order's rates."""
    t = load_tables(spark, source)
    lines = classified_pending_lines(t, scope).filter(~F.col("is_target"))
    rates = t.order_taxes.groupBy(*OK).agg(
        F.sum("tax_rate").cast("decimal(12,4)").alias("_rate")
    )
    joined = lines.join(rates, list(OK))
    expected = r2(z(F.col("unit_price_excl_tax")) * pct(z(F.col("_rate"))))
    out = joined.select(*LK, "unit_tax_amount", expected.alias("expected_unit_tax"))
    return out.filter(z(F.col("unit_tax_amount")) != F.col("expected_unit_tax"))


def price_list_coverage(spark: SparkSession, source) -> DataFrame:
    """Per price list: rows, products priced, known products, missing and placeholder prices."""
    t = load_tables(spark, source)
    known = t.products.select("product_id").distinct().withColumn("_known", F.lit(True))
    n_products = t.products.select("product_id").distinct().count()
    rows = t.price_list_items.join(bounded_broadcast(known), "product_id", "left")
    return rows.groupBy("price_list_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_distinct(F.when(F.col("_known"), F.col("product_id"))).alias("n_known"),
        F.count_if(F.col("unit_price").isNull()).cast("long").alias("null_prices"),
        F.count_if(F.col("unit_price") == -1).cast("long").alias("placeholder_prices"),
    ).withColumn(
        "coverage",
        (F.col("n_known") / F.lit(n_products)).cast("double") if n_products else F.lit(None).cast("double"),
    )


def validate_order_keys(spark: SparkSession, source) -> DataFrame:
    """Repeated keys in headers (OK), lines (LK) and products (product_id)."""
    return _validate_order_keys(load_tables(spark, source))


def load_order_tables(spark: SparkSession, source) -> DataFrame:
    """Row counts, null keys and exact repeated rows of the eight typed tables.

    Null keys are counted in a plain scan; repeated rows with the two-phase
    hash-then-verify count of ``operators.repeats``, which shuffles whole
    rows only when many rows are suspects.
    """
    t = load_tables(spark, source)
    frames = []
    for name in TABLE_NAMES:
        df = t.get(name)
        null_key = F.lit(False)
        for k in TABLE_KEYS[name]:
            null_key = null_key | F.col(k).isNull()
        nulls = df.agg(F.count_if(null_key).cast("long").alias("null_key_rows"))
        stats = repeat_stats(df).select(
            "row_count", (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows")
        )
        row = stats.unionByName(
            nulls.select(
                F.lit(0).cast("long").alias("row_count"),
                F.lit(0).cast("long").alias("repeated_rows"),
                F.col("null_key_rows"),
            ),
            allowMissingColumns=True,
        ).agg(
            F.sum("row_count").cast("long").alias("row_count"),
            F.coalesce(F.sum("null_key_rows"), F.lit(0)).cast("long").alias("null_key_rows"),
            F.sum("repeated_rows").cast("long").alias("repeated_rows"),
        )
        frames.append(row.select(F.lit(name).alias("table_name"), "*"))
    return _union_all(frames)


def order_tax_consistency(spark: SparkSession, source) -> DataFrame:
    """Order tax rows whose stored base or tax disagrees with their order.

    For each order_taxes row with a header (order key matched exactly):
    ``base_ok`` when taxable_amount equals the header's total_excl_tax, and
    ``tax_ok`` when tax_amount equals r(taxable_amount * tax_rate / 100), null
    read as 0; a null stored value fails. These are the values a repricing
    run writes for affected orders, so the audit shows how far the stored
    rows have drifted. One row per failing tax row, repeats kept.
    """
    t = load_tables(spark, source)
    heads = t.order_headers.select(*OK, F.col("total_excl_tax").alias("_order_total"))
    rows = t.order_taxes.join(heads, list(OK))
    expected_tax = r2(z(F.col("taxable_amount")) * pct(z(F.col("tax_rate"))))
    checked = rows.select(
        *OK,
        "tax_id",
        "tax_rate",
        "taxable_amount",
        "tax_amount",
        F.col("_order_total").alias("order_total_excl_tax"),
        _equal_or_fail(F.col("taxable_amount"), F.col("_order_total")).alias("base_ok"),
        _equal_or_fail(F.col("tax_amount"), expected_tax).alias("tax_ok"),
    )
    return checked.filter(~(F.col("base_ok") & F.col("tax_ok")))
