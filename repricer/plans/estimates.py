"""Approximate summaries and audit samples of the repricing targets.

These trade exactness for fixed memory per group, which is what a 100 TB
backlog needs: distinct counts with HyperLogLog++ sketches, quantiles with
Greenwald-Khanna summaries, and a per-row hash sample that is stable under
recomputation (a retried task keeps exactly the same rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repricer.model import BASE_SCOPE, LK, OK, Scope
from repricer.operators.selection import is_pending, stale_price_lines as _stale, target_lines
from repricer.sources.tables import load_tables
from repricer.sources.workspace import reuse

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_distinct_stale_products(
    spark: SparkSession, source, scope: Scope = BASE_SCOPE, rsd: float = 0.01
) -> DataFrame:
    """Per division: estimated distinct products and orders among its targets."""
    t = load_tables(spark, source)
    targets = target_lines(t, scope)
    return targets.groupBy("division_id").agg(
        F.approx_count_distinct("product_id", rsd).alias("approx_products"),
        F.approx_count_distinct(F.xxhash64(*OK), rsd).alias("approx_orders"),
    )


def approx_price_change_quantiles(
    spark: SparkSession, source, scope: Scope = BASE_SCOPE, accuracy: int = 10_000
) -> DataFrame:
    """Quantiles of new price / old price over targets with both prices and old not 0."""
    t = load_tables(spark, source)
    ratio = (F.col("new_price") / F.col("unit_price_excl_tax")).cast("double")
    targets = target_lines(t, scope).filter(
        F.col("new_price").isNotNull()
        & F.col("unit_price_excl_tax").isNotNull()
        & (F.col("unit_price_excl_tax") != 0)
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    summary = targets.agg(F.percentile_approx(ratio, qs, accuracy).alias("_values"))
    return summary.select(
        F.posexplode(qs).alias("_i", "q"), F.col("_values")
    ).select(F.col("q").cast("double"), F.col("_values")[F.col("_i")].cast("double").alias("value"))


def approx_heavy_hitter_products(
    spark: SparkSession, source, share: float = 0.01
) -> DataFrame:
    """Products holding at least ``share`` of all pending lines (any scope).

    Counts per product are partially aggregated on every partition before the
    shuffle, so a product holding a third of all lines costs one row per
    partition; the product count is bounded by the product master. The counts
    are exact, which meets any approximation bound.
    """
    t = load_tables(spark, source)
    pending = t.order_lines.filter(is_pending() & F.col("product_id").isNotNull())
    counts = pending.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    counts = reuse(counts)
    total = counts.agg(F.coalesce(F.sum("approx_lines"), F.lit(0))).first()[0]
    return counts.filter(F.col("approx_lines") >= F.lit(share * float(total)))


def sample_target_lines(
    spark: SparkSession,
    source,
    scope: Scope = BASE_SCOPE,
    fraction: float = 0.01,
    seed: int = 20240630,
) -> DataFrame:
    """Each target kept independently with probability ``fraction``.

    The decision is a hash of the line key and the seed, so it does not
    depend on partitioning or on retries, and another seed draws another
    sample.
    """
    t = load_tables(spark, source)
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(*LK, F.lit(seed)), F.lit(buckets))
    return _stale(t, scope).filter(h < F.lit(int(round(fraction * buckets))))
