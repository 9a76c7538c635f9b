"""Taking back a repricing run, except for lines that were invoiced at its prices.

The run's own record of its targets tells what it changed. A target whose invoiced
quantity has grown since then was billed at the new price and keeps it; the others
return to their values from before the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repricer.functions.money import z
from repricer.model import LK, MONEY, OK, Tables
from repricer.operators.checks import ensure_unique_keys
from repricer.operators.joins import change_side
from repricer.operators.updates import repriced_header_discounts, repriced_order_headers, repriced_order_taxes
from repricer.plans.job import strip_flags, write_tables
from repricer.sources import runs
from repricer.sources.workspace import new_folder, reuse

LINE_TABLES = ("order_lines", "order_line_discounts", "order_line_taxes")
CODES = ["division_id", "order_type"]
ORDER_TABLES = ("order_headers", "order_header_discounts", "order_taxes")


def marked_targets(targets: DataFrame, lines: DataFrame, lines_before: DataFrame) -> DataFrame:
    """Keys of the run's targets that still exist, each marked as kept (invoiced since) or not."""
    keys = targets.select(*LK)
    now = lines.join(keys, list(LK)).select(*LK, F.col("qty_invoiced").alias("_now"))
    then = lines_before.join(keys, list(LK)).select(*LK, F.col("qty_invoiced").alias("_then"))
    return now.join(then, list(LK)).select(*LK, F.coalesce(F.col("_now") > F.col("_then"), F.lit(False)).alias("kept"))


def undo_run(
    spark: SparkSession, run_dir: str, before: Tables, store: Tables, runs_root: str | None = None
) -> DataFrame:
    """Write the six tables of ``store`` without the changes of the run in ``run_dir``.

    ``before`` holds the tables that the run read. An affected order without a kept
    target gets all its rows back as before the run. In one with kept and other
    targets, only the others' rows go back, and its totals, header discounts and order
    taxes are made anew from its lines. All else stays as in ``store``. Lines deleted
    since stay deleted unless their whole order goes back.

    The tables go to a new folder, ended by its ``run_info``. Returns one row per
    affected order with its targets taken back and kept, and its totals.
    """
    if not runs.is_complete(spark, run_dir):
        raise ValueError(f"{run_dir} has no summary")
    ensure_unique_keys(store)
    targets = spark.read.parquet(runs.work_path(run_dir, "targets"))
    marks = reuse(marked_targets(targets, store.order_lines, before.order_lines))
    orders = reuse(
        marks.groupBy(*OK).agg(F.count_if(~F.col("kept")).alias("n_taken_back"), F.count_if("kept").alias("n_kept"))
    )
    whole = change_side(orders.where("n_kept = 0").select(*OK), None)
    mixed = change_side(orders.where("n_kept > 0 and n_taken_back > 0").select(*OK), None)
    taken = change_side(marks.where("not kept").join(mixed, list(OK), "left_semi").select(*LK), None)

    # Only rows with the divisions and order types of affected orders can change; the rest needs no shuffle.
    codes = F.broadcast(orders.select(*CODES).distinct())

    def rows_back(name: str) -> DataFrame:
        stored = store.get(name)
        now = stored.join(codes, CODES, "left_semi").select(*stored.columns)
        then = before.get(name).join(codes, CODES, "left_semi").select(*stored.columns)
        rows = now.join(whole, list(OK), "left_anti").unionByName(then.join(whole, list(OK), "left_semi"))
        if name in LINE_TABLES:
            rows = rows.join(taken, list(LK), "left_anti").unionByName(then.join(taken, list(LK), "left_semi"))
        return rows.unionByName(stored.join(codes, CODES, "left_anti"))

    folder = new_folder(runs_root or runs.default_runs_root(spark), "undo")
    write_tables({name: rows_back(name) for name in LINE_TABLES}, folder)
    lines = spark.read.parquet(runs.table_path(folder, "order_lines")).join(mixed, list(OK), "left_semi")
    totals = reuse(
        lines.groupBy(*OK).agg(
            F.sum(z(F.col("net_subtotal_excl_tax"))).cast(MONEY).alias("new_total_excl"),
            F.sum(z(F.col("net_subtotal_incl_tax"))).cast(MONEY).alias("new_total_incl"),
        )
    )
    headers, discounts, taxes = (rows_back(name) for name in ORDER_TABLES)
    write_tables(
        {
            "order_headers": strip_flags(repriced_order_headers(headers, totals)),
            "order_header_discounts": strip_flags(repriced_header_discounts(discounts, totals)),
            "order_taxes": strip_flags(repriced_order_taxes(taxes, totals)),
        },
        folder,
    )
    runs.write_run_info(spark, folder, None, f"undo {run_dir}")
    written = spark.read.parquet(runs.table_path(folder, "order_headers"))
    return written.join(change_side(orders, None), list(OK)).select(
        *OK, "n_taken_back", "n_kept", "total_excl_tax", "total_incl_tax"
    )
