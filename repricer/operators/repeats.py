"""Exact counts of repeated rows without shuffling whole rows.

Rows are first grouped on two independent 64- and 32-bit hashes of all their
columns; only 12 bytes per row cross the shuffle, and copies of one row
collapse before it. A hash group of one row is a row that occurs once. Rows
in larger hash groups (true copies, or different rows whose hashes collide)
are then grouped on all their columns, which is exact. When those rows are
few they are picked out with a broadcast semi-join on the hashes, so the
table itself is never shuffled; when they are many, the whole table is
grouped on all columns directly. Inputs Spark estimates under a gigabyte
are grouped on all columns in one pass, which costs fewer jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repricer.operators.joins import fits_broadcast, worth_two_phases
from repricer.sources.workspace import reuse


def _exact(rows: DataFrame, columns: list[str]) -> DataFrame:
    groups = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_groups"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("extra_rows"),
    )


def _direct(df: DataFrame, columns: list[str]) -> DataFrame:
    """The same one-row result by grouping whole rows in one pass."""
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).cast("long").alias("repeated_groups"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("extra_rows"),
    )


def _combine(once: DataFrame, exact: DataFrame, with_singles: bool) -> DataFrame:
    """Add the one-row hash summary and the one-row exact summary column-wise."""
    zero = F.lit(0).cast("long")
    left = once.select(
        F.col("row_count").cast("long").alias("row_count"),
        (F.col("singles") if with_singles else zero).cast("long").alias("distinct_rows"),
        zero.alias("repeated_groups"),
        zero.alias("extra_rows"),
    )
    right = exact.select(
        zero.alias("row_count"),
        F.col("distinct_rows").cast("long"),
        F.col("repeated_groups").cast("long"),
        F.col("extra_rows").cast("long"),
    )
    both = left.unionByName(right)
    return both.agg(*[F.sum(c).cast("long").alias(c) for c in both.columns])


def repeat_stats(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, ``distinct_rows``, ``repeated_groups``, ``extra_rows``.

    Rows are repeats when equal in every column, null equal to null.
    ``repeated_groups`` counts distinct rows occurring more than once and
    ``extra_rows`` is ``row_count - distinct_rows``.
    """
    columns = df.columns
    if not worth_two_phases(df):
        return _direct(df, columns)
    hashed = df.select(F.xxhash64(*columns).alias("_h1"), F.hash(*columns).alias("_h2"), *columns)
    by_hash = reuse(hashed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n")))
    once = by_hash.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"),
        F.count_if(F.col("_n") == 1).alias("singles"),
    )
    shared = by_hash.filter(F.col("_n") > 1).select("_h1", "_h2")
    if fits_broadcast(shared, None):
        suspects = hashed.join(F.broadcast(shared), ["_h1", "_h2"], "left_semi").select(*columns)
        return _combine(once, _exact(suspects, columns), with_singles=True)
    return _combine(once, _exact(df, columns), with_singles=False)


def key_repeat_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: ``key_values_repeated`` and ``rows_in_repeats`` for ``keys``.

    Same two phases as ``repeat_stats``: key hashes first, exact key groups
    only for rows whose key hashes are shared. Small inputs are grouped on
    the keys directly.
    """
    if not worth_two_phases(df.select(*keys)):
        rows = df.select(*keys)
        groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        return groups.agg(
            F.count(F.lit(1)).cast("long").alias("key_values_repeated"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_in_repeats"),
        )
    hashed = df.select(F.xxhash64(*keys).alias("_h1"), F.hash(*keys).alias("_h2"), *keys)
    by_hash = hashed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
    shared = reuse(by_hash.filter(F.col("_n") > 1).select("_h1", "_h2"))
    if fits_broadcast(shared, None):
        rows = hashed.join(F.broadcast(shared), ["_h1", "_h2"], "left_semi")
    else:
        rows = hashed
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return groups.agg(
        F.count(F.lit(1)).cast("long").alias("key_values_repeated"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_in_repeats"),
    )
