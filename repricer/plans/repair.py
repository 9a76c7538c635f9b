"""One spelling for codes that differ only in case or in spaces at their ends.

A division written '01 ' or an order type written 'np' keeps an order out of every run,
since codes compare exactly. ``repair_order_codes`` writes the tables with clean codes
and leaves alone what it can't clean without merging two orders or two lines.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from repricer.functions.money import null_safe_differs
from repricer.model import LK, OK, OUTPUT_TABLES, Tables
from repricer.operators.joins import bounded_broadcast, change_side
from repricer.sources.tables import load_tables
from repricer.sources.workspace import path_exists, reuse, work_folder

CODES = ("division_id", "order_type")


def clean_code(col: str) -> Column:
    """The code without spaces at its ends, a-z in capitals; nothing else changes."""
    return F.translate(F.trim(col), string.ascii_lowercase, string.ascii_uppercase)


def is_unclean() -> Column:
    return reduce(lambda a, b: a | b, [null_safe_differs(F.col(c), clean_code(c)) for c in CODES])


def clean_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return df.select(*[clean_code(c).alias(c) if c in CODES else F.col(c) for c in keys], is_unclean().alias("unclean"))


def held_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Clean order keys that more than one header, or one line number more than once, would get.

    Only orders with an unclean code somewhere can be merged, so only those are counted.
    """
    heads, places = clean_keys(headers, OK), clean_keys(lines, LK)
    touched = change_side(reuse(heads.unionByName(places.select(*heads.columns)).where("unclean").select(*OK).distinct()), None)
    clashes = [
        df.join(touched, list(OK), "left_semi").groupBy(*keys).count().where("count > 1").select(*OK)
        for df, keys in ((heads, OK), (places, LK))
    ]
    return clashes[0].unionByName(clashes[1]).distinct()


def product_spellings(products: DataFrame) -> DataFrame:
    """Per clean product id the one spelling of the product master, where it has only one."""
    return (
        products.groupBy(clean_code("product_id").alias("_clean"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("product_id").alias("_spelling"))
        .where("_n = 1")
        .select("_clean", "_spelling")
    )


def with_known_products(df: DataFrame, spellings: DataFrame) -> DataFrame:
    """Product ids in the product master's spelling."""
    joined = df.withColumn("_clean", clean_code("product_id")).join(spellings, "_clean", "left")
    new = F.coalesce("_spelling", "product_id")
    return joined.withColumn("_changed", F.col("_changed") | null_safe_differs(new, F.col("product_id"))).select(
        *[new.alias(c) if c == "product_id" else F.col(c) for c in df.columns if c != "_changed"], "_changed"
    )


def repaired_tables(t: Tables, held: DataFrame) -> dict[str, DataFrame]:
    """The six order tables and the price lists, rows marked with ``_changed`` and ``_held``."""
    marker = change_side(held.select(*[F.col(c).alias(f"_{c}") for c in OK], F.lit(True).alias("_is_held")), None)
    spellings = bounded_broadcast(product_spellings(t.products))
    out = {}
    for name in OUTPUT_TABLES:
        df = t.get(name)
        same_order = reduce(
            lambda a, b: a & b, [(clean_code(c) if c in CODES else F.col(c)) == F.col(f"_{c}") for c in OK]
        )
        rows = df.join(marker, same_order, "left").withColumn("_held", F.col("_is_held").isNotNull() & is_unclean())
        rows = rows.withColumn("_changed", F.col("_is_held").isNull() & is_unclean())
        codes = [F.when(F.col("_changed"), clean_code(c)).otherwise(F.col(c)).alias(c) if c in CODES else F.col(c) for c in df.columns]
        rows = rows.select(*codes, "_changed", "_held")
        out[name] = with_known_products(rows, spellings) if name == "order_lines" else rows
    prices = t.price_list_items
    listed = clean_code("price_list_id")
    rows = prices.select(
        *[listed.alias(c) if c == "price_list_id" else F.col(c) for c in prices.columns],
        null_safe_differs(F.col("price_list_id"), listed).alias("_changed"),
        F.lit(False).alias("_held"),
    )
    out["price_list_items"] = with_known_products(rows, spellings)
    return out


def write_repaired(df: DataFrame, path: str, name: str) -> tuple[str, int, int, int]:
    """Write a table without its marks; returns its counts, taken in the same pass."""
    seen = Observation(f"repair_{name}")
    rows = df.observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_changed").alias("changed"),
        F.count_if("_held").alias("held"),
    )
    rows.select(*[c for c in df.columns if not c.startswith("_")]).write.mode("errorifexists").parquet(path)
    return name, int(seen.get["rows"]), int(seen.get["changed"]), int(seen.get["held"])


def repair_order_codes(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Write the six order tables and the price lists with clean codes into a new folder.

    Division, order type and price list codes take their clean form, product ids the
    spelling of the one product they match. If two headers, or two lines, would then
    share a key, every row of that order keeps its division and order type; these
    orders are listed in ``<output>/held_orders.parquet``. Each table goes to
    ``<output>/<table>.parquet``; a second run on them changes nothing.

    Returns per table its rows, the rows with a changed code and the held rows whose
    codes aren't clean.
    """
    t = load_tables(spark, source)
    folder = output or work_folder(spark, "repairs")
    if path_exists(spark, folder):
        raise FileExistsError(folder)
    held = reuse(held_orders(t.order_headers, t.order_lines))
    held.write.mode("errorifexists").parquet(f"{folder}/held_orders.parquet")
    counts = [
        write_repaired(df, f"{folder}/{name}.parquet", name) for name, df in repaired_tables(t, held).items()
    ]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint, n_changed bigint, n_held bigint")
