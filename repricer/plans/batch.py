"""Executed repricing runs and what callers do with them.

Every function here runs the job for real: it reads the eight tables, checks
keys, and writes a complete run folder (six tables, then the summary) under
the session's shared checkpoint folder, or under ``runs_root`` if given.
They return DataFrames read back from what was written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from repricer.functions.money import null_safe_differs, price_key
from repricer.model import BASE_SCOPE, LK, OUTPUT_TABLES, REPRICED_LINE_COLUMNS, Scope, Tables
from repricer.operators.checks import ensure_unique_keys
from repricer.operators.joins import bounded_broadcast
from repricer.operators.selection import (
    CANDIDATES_TYPE,
    affected_orders,
    candidates_for_join,
    listed_codes,
    pending_lines,
    target_lines,
)
from repricer.operators.updates import order_totals, row_changed
from repricer.plans.job import Run, build_tables, repriced_targets, run_reprice, run_targets, strip_flags
from repricer.sources import runs as run_folders
from repricer.sources import store
from repricer.sources.tables import load_tables, typed
from repricer.sources.workspace import new_folder, reuse, work_folder

# The division codes a per-division run covers.
DIVISIONS = ("01", "02", "03", "04", "05", "06")


def _inputs(source) -> tuple[str, ...]:
    return (source,) if isinstance(source, str) else ()


def run(spark: SparkSession, source, scope: Scope = BASE_SCOPE, runs_root: str | None = None) -> Run:
    """Run the whole job once into a new run folder."""
    return run_reprice(spark, load_tables(spark, source), scope, runs_root, _inputs(source))


def reprice_pending_orders(
    spark: SparkSession, source, scope: Scope = BASE_SCOPE, runs_root: str | None = None
) -> DataFrame:
    """The whole job; returns its one-row summary of rows matched per step."""
    return run(spark, source, scope, runs_root).summary(spark)


def _written_table(name: str):
    def written(spark: SparkSession, source, scope: Scope = BASE_SCOPE, runs_root: str | None = None) -> DataFrame:
        return run(spark, source, scope, runs_root).table(spark, name)

    written.__name__ = f"repriced_{name}"
    written.__doc__ = f"The {name} table as a full run writes it (read back from the run folder)."
    return written


repriced_order_lines = _written_table("order_lines")
repriced_order_headers = _written_table("order_headers")
repriced_order_line_discounts = _written_table("order_line_discounts")
repriced_order_header_discounts = _written_table("order_header_discounts")
repriced_order_line_taxes = _written_table("order_line_taxes")
repriced_order_taxes = _written_table("order_taxes")


def busiest_target_order(t: Tables, scope: Scope) -> str | None:
    """The order number with the most target lines (ties: the smallest number)."""
    row = (
        target_lines(t, scope)
        .groupBy("order_number")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("order_number"))
        .first()
    )
    return None if row is None else row["order_number"]


def busiest_target_product(t: Tables, scope: Scope) -> str | None:
    """The product with the most target lines (ties: the smallest id)."""
    row = (
        target_lines(t, scope)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("product_id"))
        .first()
    )
    return None if row is None else row["product_id"]


def reprice_single_order(
    spark: SparkSession, source, order_number: str | None = None, scope: Scope = BASE_SCOPE
) -> DataFrame:
    """The job for one order number in any listed division and type.

    Without an explicit number, the order number with the most target lines.
    """
    t = load_tables(spark, source)
    n = order_number if order_number is not None else busiest_target_order(t, scope)
    narrowed = scope.with_(order_number=n if n is not None else "")
    return run_reprice(spark, t, narrowed, None, _inputs(source)).summary(spark)


def reprice_single_product(
    spark: SparkSession, source, product_id: str | None = None, scope: Scope = BASE_SCOPE
) -> DataFrame:
    """The job for one product code (by default the one with the most targets)."""
    t = load_tables(spark, source)
    x = product_id if product_id is not None else busiest_target_product(t, scope)
    narrowed = scope.with_(product_id=x if x is not None else "")
    return run_reprice(spark, t, narrowed, None, _inputs(source)).summary(spark)


def reprice_product_type(
    spark: SparkSession, source, product_type: str = "PROMO", scope: Scope = BASE_SCOPE
) -> DataFrame:
    """The job for products of one product type."""
    return reprice_pending_orders(spark, source, scope.with_(product_type=product_type))


def reprice_no_targets(
    spark: SparkSession, source, price_lists: tuple[str, ...] = ("99",), scope: Scope = BASE_SCOPE
) -> DataFrame:
    """The job against a price list with no rows: nothing changes, counters are 0."""
    return reprice_pending_orders(spark, source, scope.with_(price_lists=price_lists))


def rerun_tables(spark: SparkSession, first: Run, t: Tables) -> Tables:
    """The tables a second run reads: the first run's six outputs, same masters."""
    return t.with_tables(**{name: typed(first.table(spark, name), name) for name in OUTPUT_TABLES})


def reprice_rerun(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Run the job twice, the second on the first's output; the second run's summary."""
    t = load_tables(spark, source)
    first = run_reprice(spark, t, scope, None, _inputs(source))
    second = run_reprice(spark, rerun_tables(spark, first, t), scope, None, (first.path,))
    return second.summary(spark)


def reprice_per_division(
    spark: SparkSession, source, divisions: tuple[str, ...] = DIVISIONS, scope: Scope = BASE_SCOPE
) -> DataFrame:
    """One complete run per division; one summary row per division.

    Divisions share no orders, so the runs are independent and are submitted
    side by side; each writes its own run folder. The targets of all divisions
    are selected at once, so products and prices are sent out once, not per run.
    """
    t = load_tables(spark, source)
    ensure_unique_keys(t)
    targets, _ = run_folders.materialize_at(
        spark, target_lines(t, scope.with_(divisions=divisions)), run_folders.staging_folder(spark), "targets"
    )

    def one(d: str) -> DataFrame:
        own = scope.with_(divisions=(d,))
        select = lambda _: targets.where(listed_codes(own))
        r = run_targets(spark, t, select, own, "reprice", None, _inputs(source), keys_checked=True)
        return r.summary(spark).select(F.lit(d).alias("division_id"), "*")

    with ThreadPoolExecutor(max_workers=max(1, len(divisions))) as pool:
        frames = list(pool.map(one, divisions))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reprice_resume(spark: SparkSession, source, runs_root: str, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Restart after a stop: incomplete run folders are left alone, a fresh run is made.

    A folder without a summary is never read, merged or counted; the inputs
    were never written to, so the new run starts from them as they are.
    """
    return run(spark, source, scope, runs_root).summary(spark)


def order_line_changes(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """The order_lines rows a run changes, with their new values (the delta to merge).

    Only targets can change; a target whose ten values come out equal to the
    stored ones is not a change.
    """
    t = load_tables(spark, source)
    repriced = repriced_targets(t, scope)
    differs = F.lit(False)
    for c in REPRICED_LINE_COLUMNS:
        differs = differs | null_safe_differs(F.col(c), F.col(f"old_{c}"))
    changes = repriced.filter(differs).select(*LK, *[F.col(c).alias(f"_new_{c}") for c in REPRICED_LINE_COLUMNS])
    changes = reuse(changes)
    lines = t.order_lines.join(bounded_broadcast(changes), list(LK))
    return lines.select(
        *[F.col(f"_new_{c}").alias(c) if c in REPRICED_LINE_COLUMNS else F.col(c) for c in t.order_lines.columns]
    )


def merge_into_store(spark: SparkSession, store_dir: str, t: Tables, scope: Scope) -> DataFrame:
    """Merge one run's changes into a store; per table rows before, after and changed.

    ``t`` supplies products and price lists; the six order tables are read
    from the store. Only buckets holding an affected order are rewritten. If an
    earlier merge stopped while it was published, this call finishes that one
    and reports on it, and starts no other.
    """
    staging = store.unfinished_merge(spark, store_dir) or stage_merge(spark, store_dir, t, scope)
    store.publish_merge(spark, store_dir, staging)
    rows = []
    for name, before, changed in spark.read.parquet(f"{staging}/{store.RECORD}").collect():
        rows.append((name, before, store.read_store_table(spark, store_dir, name).count(), changed))
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, rows_changed bigint"
    )


def stage_merge(spark: SparkSession, store_dir: str, t: Tables, scope: Scope) -> str:
    """Write a merge's new buckets beside the store, then its record; returns their folder."""
    stored = {name: store.read_store_table(spark, store_dir, name) for name in OUTPUT_TABLES}
    before = {name: df.count() for name, df in stored.items()}
    current = t.with_tables(**{name: typed(df.drop(store.BUCKET), name) for name, df in stored.items()})
    staging = new_folder(f"{store_dir}/{store.STAGING}", "merge")
    repriced, _ = run_folders.materialize(spark, repriced_targets(current, scope), staging, "targets")
    affected, _ = run_folders.materialize(spark, affected_orders(repriced), staging, "affected")
    totals, _ = run_folders.materialize(
        spark, order_totals(current.order_lines, repriced, affected, scope=scope), staging, "totals"
    )
    # At most as many buckets as the store has: a short, bounded list.
    buckets = [r[0] for r in affected.select(store.store_bucket(spark, store_dir)).distinct().collect()]
    touched = {
        name: stored[name].filter(F.col(store.BUCKET).isin(buckets)) for name in OUTPUT_TABLES
    }
    sub = t.with_tables(**touched)
    flagged = build_tables(sub, repriced, affected, totals)
    rows = []
    for name in OUTPUT_TABLES:
        df = flagged[name]
        obs = Observation(f"store_{name}")
        df = df.observe(obs, F.count_if(row_changed(df)).alias("changed"))
        store.write_buckets(strip_flags(df), f"{staging}/{name}")
        rows.append((name, before[name], int(obs.get["changed"])))
    record = spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_changed bigint")
    record.coalesce(1).write.mode("errorifexists").parquet(f"{staging}/{store.RECORD}")
    return staging


def upsert_repriced_rows(spark: SparkSession, source, scope: Scope = BASE_SCOPE) -> DataFrame:
    """Copy the six order tables into a new store, then merge one run's changes into it."""
    t = load_tables(spark, source)
    store_dir = work_folder(spark, "stores")
    store.create_store(spark, {name: t.get(name) for name in OUTPUT_TABLES}, store_dir)
    return merge_into_store(spark, store_dir, t, scope)


def reprice_until_stable(
    spark: SparkSession, source, scope: Scope = BASE_SCOPE, max_runs: int = 10
) -> DataFrame:
    """Repeat the run until nothing changes or prices cycle; how each line behaved.

    Only the unit price of pending in-scope lines decides later runs' targets,
    so the loop carries a narrow (line, product, price) table, written to the
    checkpoint folder after every run. Stops after the first run without a
    target, after run k when every price equals that after run k-2, or after
    ``max_runs`` runs.
    """
    t = load_tables(spark, source)
    candidates = candidates_for_join(t.price_list_items, scope)
    state = pending_lines(t, scope).select(
        *LK,
        "product_id",
        F.col("unit_price_excl_tax").alias("price"),
        F.col("unit_price_excl_tax").alias("price_prev"),
        F.lit(0).alias("runs_as_target"),
        F.lit(False).alias("target_last"),
    )
    state = reuse(state.join(candidates, "product_id", "left"))
    for k in range(1, max_runs + 1):
        cands = F.coalesce(F.col("candidates"), F.array().cast(CANDIDATES_TYPE))
        # Differing rows get their own projection: inside a lambda, a name that
        # the same select list redefines (``price``) would bind to the new value.
        marked = state.withColumn(
            "_differing",
            F.filter(cands, lambda c: price_key(c["unit_price"]) != price_key(F.col("price"))),
        )
        is_target = F.size("_differing") > 0
        step = marked.select(
            *LK,
            "product_id",
            "candidates",
            F.when(is_target, F.array_min("_differing")["unit_price"]).otherwise(F.col("price")).alias("price"),
            F.col("price").alias("price_prev"),
            F.col("price_prev").alias("_price_prev2"),
            (F.col("runs_as_target") + is_target.cast("int")).alias("runs_as_target"),
            is_target.alias("target_last"),
        )
        step = reuse(step)
        stats = step.agg(
            F.count_if(F.col("target_last")).alias("n_targets"),
            F.count_if(null_safe_differs(F.col("price"), F.col("_price_prev2"))).alias("n_moved"),
        ).first()
        state = step.drop("_price_prev2")
        if stats["n_targets"] == 0 or (k >= 2 and stats["n_moved"] == 0):
            break
    return state.filter(F.col("runs_as_target") > 0).select(
        *LK,
        F.col("runs_as_target").cast("int"),
        F.col("price").alias("final_price"),
        F.col("target_last").alias("oscillates"),
    )

