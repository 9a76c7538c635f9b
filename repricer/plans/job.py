"""The whole repricing job: select, reprice, roll up, update children, report.

``reprice_plan`` builds the job as lazy DataFrames (for dry runs and reports).
``run_reprice`` executes it: it checks keys while it selects and reprices the
targets in memory, then writes them into a new run folder (this both cuts
lineage and lets the table updates reuse them), then the six updated tables
and, last of all, the one-row summary. A run folder without its summary is an
incomplete run and is never read back. ``run_targets`` does the same for targets
chosen in another way.

Counters count rows matched, not values changed. They are collected with
``DataFrame.observe`` while each table is written, so no table is scanned twice.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from repricer.model import (
    TABLE_NAMES,
    NO_TARGETS_MESSAGE,
    OUTPUT_TABLES,
    SUMMARY_COLUMNS,
    SUMMARY_SCHEMA,
    Scope,
    Tables,
)
from repricer.operators.checks import ensure_unique_keys
from repricer.operators.joins import fits_broadcast
from repricer.operators.lines import reprice_lines
from repricer.operators.selection import affected_orders, listed_codes, target_lines
from repricer.operators.updates import (
    order_totals,
    repriced_header_discounts,
    repriced_line_discounts,
    repriced_line_taxes,
    repriced_order_headers,
    repriced_order_lines,
    repriced_order_taxes,
    row_changed,
)
from repricer.sources import runs

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepricePlan:
    """Lazy frames of one repricing run.

    ``repriced`` has one row per target with stored (``old_``) and new values.
    ``flagged`` holds the six updated tables with their match-flag columns;
    ``tables`` the same without flags, as the job writes them.
    """

    repriced: DataFrame
    affected: DataFrame
    totals: DataFrame
    flagged: dict[str, DataFrame]

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {name: strip_flags(df) for name, df in self.flagged.items()}

    def changes(self, name: str) -> DataFrame:
        """The rows of one updated table whose values differ from before (null-safe).

        This is the delta a caller merges into storage that supports row
        updates; repeated child rows each appear.
        """
        df = self.flagged[name]
        return strip_flags(df.filter(row_changed(df)))


def strip_flags(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if not c.startswith("_")])


def repriced_targets(t: Tables, scope: Scope) -> DataFrame:
    """Targets with their ten new values (nothing written)."""
    return reprice_lines(target_lines(t, scope), t.order_taxes, t.order_line_discounts)


def build_tables(
    t: Tables,
    repriced: DataFrame,
    affected: DataFrame,
    totals: DataFrame,
    n_targets: int | None = None,
    n_orders: int | None = None,
) -> dict[str, DataFrame]:
    """The six updated tables, each with its match flags."""
    return {
        "order_lines": repriced_order_lines(t.order_lines, repriced, n_targets),
        "order_headers": repriced_order_headers(t.order_headers, totals, n_orders),
        "order_line_discounts": repriced_line_discounts(t.order_line_discounts, repriced, n_targets),
        "order_header_discounts": repriced_header_discounts(t.order_header_discounts, totals, n_orders),
        "order_line_taxes": repriced_line_taxes(t.order_line_taxes, repriced, affected, n_targets, n_orders),
        "order_taxes": repriced_order_taxes(t.order_taxes, totals, n_orders),
    }


def reprice_plan(t: Tables, scope: Scope) -> RepricePlan:
    """The whole job as lazy DataFrames."""
    repriced = repriced_targets(t, scope)
    affected = affected_orders(repriced)
    totals = order_totals(t.order_lines, repriced, affected, scope=scope)
    return RepricePlan(repriced, affected, totals, build_tables(t, repriced, affected, totals))


# Observed counters per written table: (counter name, flag expression).
_TABLE_COUNTERS: dict[str, list[tuple[str, str]]] = {
    "order_lines": [("lines_target", "_target"), ("lines_target_tax", "_target AND _new_has_tax")],
    "order_headers": [("headers_affected", "_affected")],
    "order_line_discounts": [("line_discounts_target", "_target")],
    "order_header_discounts": [("header_discounts_positive", "_affected_positive")],
    "order_line_taxes": [("line_taxes_target", "_target"), ("line_taxes_affected", "_affected")],
    "order_taxes": [("order_taxes_affected", "_affected")],
}


def summary_row(spark: SparkSession, values: Mapping[str, int], lead: Mapping[str, int] = {}) -> DataFrame:
    """One row of counters; ``lead`` holds a run's own counters, which come first."""
    row = spark.createDataFrame([tuple(int(values.get(c, 0)) for c in SUMMARY_COLUMNS)], SUMMARY_SCHEMA)
    return row.select(*[F.lit(n).cast("bigint").alias(c) for c, n in lead.items()], "*")


@dataclass(frozen=True)
class Run:
    """A finished run: its folder, counters and message."""

    path: str
    counters: dict[str, int]
    message: str | None

    def summary(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(runs.summary_path(self.path))

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(runs.table_path(self.path, name))

    def targets(self, spark: SparkSession) -> DataFrame:
        """The run's repriced targets, with stored (``old_``) and new values."""
        return spark.read.parquet(runs.work_path(self.path, "targets"))


def _write_observed(name: str, df: DataFrame, run_dir: str) -> dict[str, int]:
    """Write one updated table, counting its matched rows in the same pass."""
    obs = Observation(f"repricer_{name}_{uuid.uuid4().hex[:8]}")
    metrics = [F.count_if(F.expr(expr)).alias(alias) for alias, expr in _TABLE_COUNTERS[name]]
    runs.write_table(strip_flags(df.observe(obs, *metrics)), run_dir, name)
    return {k: int(v) for k, v in obs.get.items()}


def write_tables(tables: dict[str, DataFrame], run_dir: str) -> None:
    """Write the six tables as concurrent Spark jobs.

    The writes share only already materialised inputs, so running them side
    by side lets the scheduler fill idle cores (and executors) with one
    table's tasks while another table's job is between stages.
    """
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for written in [pool.submit(runs.write_table, df, run_dir, n) for n, df in tables.items()]:
            written.result()


def with_carried(df: DataFrame, carried: DataFrame | None) -> DataFrame:
    """An updated table with the rows it takes over as they are, which match nothing."""
    if carried is None:
        return df
    flags = [F.lit(False).alias(c) for c in df.columns if c.startswith("_")]
    return df.unionByName(carried.select("*", *flags))


def out_of_reach_carried(
    t: Tables, scope: Scope, carried: Mapping[str, DataFrame]
) -> tuple[Tables, dict[str, DataFrame]]:
    """The tables cut to the scope's divisions and order types, and all other rows as rows to carry over.

    No target lies outside these codes, so those rows can't match and need no shuffle.
    """
    listed = F.coalesce(listed_codes(scope), F.lit(False))
    inside = {name: t.get(name).where(listed) for name in OUTPUT_TABLES}
    outside = {name: t.get(name).where(~listed) for name in OUTPUT_TABLES}
    more = {name: df.unionByName(carried[name]) if name in carried else df for name, df in outside.items()}
    return t.with_tables(**inside), more


def run_reprice(
    spark: SparkSession,
    t: Tables,
    scope: Scope,
    runs_root: str | None = None,
    inputs: tuple[str, ...] = (),
    keys_checked: bool = False,
) -> Run:
    """Execute the job into a new run folder and return the finished run.

    ``inputs`` are the caller's source paths; the run refuses to write into
    any of them or below them. ``keys_checked`` tells that the caller has made
    sure of unique keys.
    """
    return run_targets(
        spark, t, lambda tables: target_lines(tables, scope), scope, "reprice", runs_root, inputs, keys_checked
    )


def checked_targets(
    t: Tables, select: Callable[[Tables], DataFrame], scope: Scope, keys_checked: bool
) -> tuple[DataFrame, int, int]:
    """Repriced targets in Spark's cache, their number and that of their price rows.

    The keys are checked beside the selection, which writes nothing.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        check = None if keys_checked else pool.submit(ensure_unique_keys, t)
        rates = (df.where(listed_codes(scope)) for df in (t.order_taxes, t.order_line_discounts))
        repriced = reprice_lines(select(t), *rates).persist()
        stats = repriced.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_candidates"), F.lit(0))).first()
        if check is not None:
            try:
                check.result()
            except Exception:
                repriced.unpersist()
                raise
    return repriced, int(stats[0]), int(stats[1])


def run_targets(
    spark: SparkSession,
    t: Tables,
    select: Callable[[Tables], DataFrame],
    scope: Scope,
    job: str,
    runs_root: str | None = None,
    inputs: tuple[str, ...] = (),
    keys_checked: bool = False,
    carried: Mapping[str, DataFrame] = {},
    lead: Mapping[str, int] = {},
) -> Run:
    """Execute the job for the targets that ``select`` finds in the tables.

    ``select`` returns stored line columns with ``new_price``,
    ``new_price_list`` and ``n_candidates``, as ``target_lines`` does; all
    targets lie in the scope's divisions and order types. ``job`` names the kind
    of run, which is stored with its scope. ``carried`` holds rows that go into
    the written tables as they are, and ``lead`` counters for the summary.

    Nothing is written before every table is known to have its columns and
    unique keys. The three tables that need only the targets are written beside
    the order totals and the three that need them.
    """
    for name in TABLE_NAMES:
        t.get(name)
    selected, n_targets, n_pairs = checked_targets(t, select, scope, keys_checked)
    run_dir = runs.new_run(spark, runs_root, inputs)
    repriced, _ = runs.materialize(spark, selected, run_dir, "targets")
    selected.unpersist()
    label = runs.run_label(job, scope)
    if n_targets == 0:
        log.info("%s (run %s)", NO_TARGETS_MESSAGE, run_dir)
        write_tables({name: with_carried(t.get(name), carried.get(name)) for name in OUTPUT_TABLES}, run_dir)
        runs.write_run_info(spark, run_dir, NO_TARGETS_MESSAGE, label)
        counters = {c: 0 for c in SUMMARY_COLUMNS}
        runs.write_summary(summary_row(spark, counters, lead), run_dir)
        return Run(run_dir, counters, NO_TARGETS_MESSAGE)

    if not fits_broadcast(repriced, n_targets):
        t, carried = out_of_reach_carried(t, scope, carried)
    # Affected orders are at most as many as targets: a bound for the broadcast.
    affected = affected_orders(repriced)
    line_tables = {
        "order_lines": repriced_order_lines(t.order_lines, repriced, n_targets),
        "order_line_discounts": repriced_line_discounts(t.order_line_discounts, repriced, n_targets),
        "order_line_taxes": repriced_line_taxes(t.order_line_taxes, repriced, affected, n_targets, n_targets),
    }

    def written(tables: dict[str, DataFrame]) -> list:
        return [
            pool.submit(_write_observed, n, with_carried(df, carried.get(n)), run_dir) for n, df in tables.items()
        ]

    with ThreadPoolExecutor(max_workers=len(OUTPUT_TABLES) + 2) as pool:
        info = pool.submit(runs.write_run_info, spark, run_dir, None, label)
        writes = written(line_tables)
        totals, tstats = runs.materialize(
            spark,
            order_totals(t.order_lines, repriced, affected, n_targets, scope),
            run_dir,
            "totals",
            F.count(F.lit(1)).alias("n"),
        )
        n_orders = int(tstats["n"])
        writes += written(
            {
                "order_headers": repriced_order_headers(t.order_headers, totals, n_orders),
                "order_header_discounts": repriced_header_discounts(t.order_header_discounts, totals, n_orders),
                "order_taxes": repriced_order_taxes(t.order_taxes, totals, n_orders),
            }
        )
        observed: dict[str, int] = {}
        for f in writes:
            observed.update(f.result())
        info.result()

    counters = {
        "TargetLines": n_pairs,
        "AffectedOrders": n_orders,
        "Step1_UnitPriceUpdated": observed["lines_target"],
        "Step2_UnitTaxRecalc": observed["lines_target_tax"],
        "Step11_HeaderTotals": observed["headers_affected"],
        "Step12_DiscountSync": observed["line_discounts_target"],
        "Step13_HeaderDiscounts": observed["header_discounts_positive"],
        "Step14_LineTaxBase": observed["line_taxes_target"],
        "Step15_LineTaxAmount": observed["line_taxes_affected"],
        "Step16_HeaderTaxBase": observed["order_taxes_affected"],
        "Step17_HeaderTaxAmount": observed["order_taxes_affected"],
    }
    for step in (
        "Step3_UnitPriceInclTax",
        "Step4_GrossSubtotalExcl",
        "Step5_GrossSubtotalIncl",
        "Step6_7_LineDiscounts",
        "Step8_NetSubtotalExcl",
        "Step9_NetSubtotalIncl",
        "Step10_NetUnitPriceExcl",
    ):
        counters[step] = observed["lines_target"]
    runs.write_summary(summary_row(spark, counters, lead), run_dir)
    return Run(run_dir, counters, None)
