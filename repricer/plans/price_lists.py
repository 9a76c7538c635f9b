"""Price lists before a run: what each would do, which prices are current, which were agreed.

* ``compare_price_lists`` prices the open orders from every list on its own, in one
  pass over the order lines.
* ``current_price_lists`` turns a history of price rows into one price per list and
  product, and sets unusable rows aside with their reason.
* ``possible_agreed_prices`` finds targets whose list price already stood when the
  order was issued, so that their different price may be a deal with the customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repricer.functions.dates import utc_day
from repricer.functions.money import price_key, z
from repricer.model import BASE_SCOPE, LK, OK, PRICE, Scope
from repricer.operators.joins import bounded_broadcast, fits_broadcast
from repricer.operators.lines import gross_subtotal, line_discount, line_discount_rates, net_subtotal
from repricer.operators.selection import chosen_price_rows, pending_lines, target_lines
from repricer.sources.tables import load_tables
from repricer.sources.workspace import reuse, work_folder

ENTRY_TYPE = "struct<price_list_id:string, chosen:struct<has_price:int, unit_price:decimal(18,4)>>"


def prices_by_list(prices: DataFrame) -> DataFrame:
    """One row per product: its lists, each with the distinct prices it holds."""
    price = F.struct(F.col("unit_price").isNotNull().cast("int").alias("has_price"), "unit_price")
    per_list = prices.groupBy("product_id", "price_list_id").agg(F.collect_set(price).alias("prices"))
    grouped = per_list.groupBy("product_id").agg(
        F.collect_list(F.struct("price_list_id", "prices")).alias("lists")
    )
    return F.broadcast(grouped) if fits_broadcast(prices.select("product_id", "unit_price"), None) else grouped


def compare_price_lists(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Per price list: targets, their orders, unpriced lines and the open net value it would give.

    Each pending line meets all lists of its product at once and yields an entry for
    each, plus one for the line itself; entries are summed per order, then per list, so
    the order lines are read once however many lists there are. The scope's own lists
    play no part. A list without targets still gets its row.
    """
    t = load_tables(spark, source)
    stored = F.col("unit_price_excl_tax")

    def offer(entry: Column) -> Column:
        differing = F.filter(entry["prices"], lambda p: price_key(p["unit_price"]) != price_key(stored))
        return F.struct(entry["price_list_id"].alias("price_list_id"), F.array_min(differing).alias("chosen"))

    lines = pending_lines(t, scope).select(
        *LK, "product_id", "qty_ordered", "unit_price_excl_tax", "net_subtotal_excl_tax"
    )
    lines = lines.join(prices_by_list(t.price_list_items), "product_id", "left")
    lines = lines.join(line_discount_rates(t.order_line_discounts), list(LK), "left")
    own = F.array(F.lit(None).cast(ENTRY_TYPE))
    offers = F.coalesce(F.transform("lists", offer), F.array().cast(f"array<{ENTRY_TYPE}>"))
    entries = lines.withColumn("entry", F.explode(F.concat(own, offers)))
    is_target = F.col("entry.chosen").isNotNull()
    gross = gross_subtotal(F.col("entry.chosen.unit_price"), F.col("qty_ordered"))
    new_net = net_subtotal(gross, line_discount(gross, F.col("_line_discount_pct")))
    stored_net = z(F.col("net_subtotal_excl_tax"))
    per_order = (
        entries.select(
            *OK,
            F.col("entry").isNull().alias("is_line"),
            F.col("entry.price_list_id").alias("price_list_id"),
            is_target.alias("is_target"),
            F.when(F.col("entry").isNull(), stored_net).when(is_target, new_net - stored_net).alias("amount"),
        )
        .groupBy("is_line", "price_list_id", *OK)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("is_target").alias("targets"),
            F.sum("amount").cast("decimal(28,2)").alias("amount"),
        )
    )
    sums = reuse(
        per_order.groupBy("is_line", "price_list_id").agg(
            F.sum("lines").alias("lines"),
            F.sum("targets").alias("targets"),
            F.count_if(F.col("targets") > 0).alias("orders"),
            F.sum("amount").cast("decimal(28,2)").alias("amount"),
        )
    )
    pending = sums.where("is_line").select("lines", "amount").first() or (0, 0)
    count = F.lit(pending[0]).cast("bigint")
    value = F.lit(pending[1]).cast("decimal(28,2)")
    lists = t.price_list_items.select("price_list_id").distinct()
    delta = z(F.col("amount")).cast("decimal(29,2)")
    return lists.join(sums.where("not is_line"), "price_list_id", "left").select(
        "price_list_id",
        F.coalesce("targets", F.lit(0)).cast("bigint").alias("n_targets"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("n_orders"),
        (count - F.coalesce("lines", F.lit(0))).alias("n_unpriced"),
        (value + delta).cast("decimal(28,2)").alias("net_excl"),
        delta.alias("delta_excl"),
    )


def split_price_rows(prices: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, unusable rows with their reason); list ids lose spaces at their ends."""
    known = bounded_broadcast(products.select("product_id").withColumn("_known", F.lit(True)))
    priced = price_key(F.col("unit_price")) != F.lit(-1)
    rows = prices.withColumn("price_list_id", F.trim("price_list_id")).join(known, "product_id", "left")
    rows = rows.withColumn(
        "reason",
        F.concat_ws(", ", F.when(~priced, "no price"), F.when(F.col("_known").isNull(), "unknown product")),
    ).drop("_known")
    return rows.where("reason = ''").drop("reason"), rows.where("reason <> ''")


def current_prices(usable: DataFrame) -> DataFrame:
    """Per list and product the latest usable price; without a time earliest, ties go to the lowest."""
    # The largest of (time, negated price): nulls sort first, so rows without a time come last.
    latest = F.max(F.struct("modified_at", (-F.col("unit_price")).alias("negated")))
    grouped = usable.groupBy("price_list_id", "product_id").agg(
        latest.alias("latest"), F.count_distinct("unit_price").alias("n_prices")
    )
    return grouped.select(
        "price_list_id",
        "product_id",
        (-F.col("latest.negated")).cast(PRICE).alias("unit_price"),
        F.col("latest.modified_at").alias("set_at"),
        (F.col("n_prices") - 1).alias("n_replaced"),
    )


def current_price_lists(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Write one current price per list and product, and the unusable rows, into a new folder.

    ``<output>/price_list_items.parquet`` has the columns of the price list table, so a
    repricing run can read it; ``<output>/unusable_price_rows.parquet`` keeps every
    unusable row with its reason, repeats included. An existing folder is refused.
    Returns the current prices with the number of other prices each replaced.
    """
    t = load_tables(spark, source)
    folder = output or work_folder(spark, "price-lists")
    usable, unusable = split_price_rows(t.price_list_items, t.products)
    current = reuse(current_prices(usable))
    unusable.write.mode("errorifexists").parquet(f"{folder}/unusable_price_rows.parquet")
    table = current.drop("n_replaced").withColumnRenamed("set_at", "modified_at")
    table.write.mode("errorifexists").parquet(f"{folder}/price_list_items.parquet")
    return current


def possible_agreed_prices(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Targets with a price of their own whose list price was set before the order's issue date (UTC)."""
    t = load_tables(spark, source)
    set_at = bounded_broadcast(
        chosen_price_rows(t.price_list_items, scope)
        .groupBy("product_id", F.col("price_list_id").alias("new_price_list"), F.col("unit_price").alias("_listed"))
        .agg(F.min("modified_at").alias("price_set_at"))
        .where("price_set_at is not null")
    )
    targets = target_lines(t, scope).where("coalesce(unit_price_excl_tax, -1) <> -1")
    priced = targets.drop("modified_at").join(set_at, ["product_id", "new_price_list"])
    priced = priced.where(F.col("new_price").eqNullSafe(F.col("_listed")))
    heads = t.order_headers.select(*OK, "customer_code", "issue_date")
    return (
        priced.join(heads, list(OK))
        .where(utc_day(F.col("price_set_at")) < F.col("issue_date"))
        .select(
            *LK,
            "product_id",
            "customer_code",
            "issue_date",
            F.col("unit_price_excl_tax").alias("old_price"),
            "new_price",
            "price_set_at",
        )
    )
