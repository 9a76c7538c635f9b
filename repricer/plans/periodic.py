"""Periodic runs that reprice only what changed since the last complete run.

A schedule that runs the job every night finds most orders as they were the
night before. ``reprice_changed_orders`` compares the line tables' change times
with those the last run wrote, reprices the orders that differ, and takes all other
rows over from that run's folder. The new run folder holds six whole tables, equal
to those of a full run, and serves the next periodic run in turn.

This needs headers, taxes, discounts, products and price lists to be as they were at
the last run; after a change to those, make a full run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repricer.model import BASE_SCOPE, OK, OUTPUT_TABLES, Scope
from repricer.operators.checks import ensure_unique_keys
from repricer.operators.joins import change_side
from repricer.operators.selection import target_lines
from repricer.plans.job import Run, run_targets
from repricer.sources import runs
from repricer.sources.tables import load_tables, typed


def line_states(lines: DataFrame) -> DataFrame:
    """One row per order that stands for its line numbers and their change times.

    ``state`` holds the line count and two hashes of 64 bits, which don't depend on
    the lines' order; it is null if a line has no change time. Everything is
    aggregated before the shuffle, so an order with very many lines costs one row a
    partition.
    """
    stamp = F.xxhash64("line_number", "modified_at")
    second = F.xxhash64(F.lit("second"), "line_number", "modified_at")
    return lines.groupBy(*OK).agg(
        F.when(
            F.count("modified_at") == F.count(F.lit(1)),
            F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor(stamp).alias("a"), F.bit_xor(second).alias("b")),
        ).alias("state")
    )


def changed_orders(lines: DataFrame, lines_before: DataFrame) -> DataFrame:
    """Keys of the orders with a line that is new, gone or has another change time, or has none."""
    now = line_states(lines)
    before = line_states(lines_before).withColumnRenamed("state", "state_before")
    return now.join(before, list(OK), "full").where("not coalesce(state = state_before, false)").select(*OK)


def run_changed_orders(
    spark: SparkSession, source, scope: Scope = BASE_SCOPE, runs_root: str | None = None
) -> Run:
    """Reprice the orders changed since the newest complete run of the same scope in ``runs_root``.

    Without such a run every order counts as changed. Folders without a summary are
    ignored; the earlier run's folder and the inputs stay as they are. The summary
    starts with ``ChangedOrders``, and its other counters cover these orders only.
    """
    t = load_tables(spark, source)
    inputs = (source,) if isinstance(source, str) else ()
    ensure_unique_keys(t)
    root = runs_root or runs.default_runs_root(spark)
    last = runs.latest_run(spark, root, runs.run_label("reprice", scope))
    if last is None:
        before = {name: t.get(name).limit(0) for name in OUTPUT_TABLES}
    else:
        before = {name: typed(spark.read.parquet(runs.table_path(last, name)), name) for name in OUTPUT_TABLES}
    changed, stats = runs.materialize_at(
        spark,
        changed_orders(t.order_lines, before["order_lines"]),
        f"{runs.staging_folder(spark)}/changed-orders",
        "changed_orders",
        F.count(F.lit(1)).alias("n"),
    )
    n_changed = int(stats["n"])
    carried = {}
    if last is not None:
        keys = change_side(changed, n_changed)
        carried = {
            name: df.join(keys, list(OK), "left_anti").select(*t.get(name).columns) for name, df in before.items()
        }
        t = t.with_tables(**{name: t.get(name).join(keys, list(OK), "left_semi") for name in OUTPUT_TABLES})
    return run_targets(
        spark,
        t,
        lambda tables: target_lines(tables, scope),
        scope,
        "reprice",
        root,
        inputs + (() if last is None else (last,)),
        keys_checked=True,
        carried=carried,
        lead={"ChangedOrders": n_changed},
    )


def reprice_changed_orders(
    spark: SparkSession, source, scope: Scope = BASE_SCOPE, runs_root: str | None = None
) -> DataFrame:
    """``run_changed_orders``; returns the new run's one-row summary."""
    return run_changed_orders(spark, source, scope, runs_root).summary(spark)
