"""Continuous versions of the repricing work, on Structured Streaming.

* ``stream_stale_line_detection``: order lines stream in; stale-price targets
  are flagged as they arrive (stream-static joins, no state, file sink).
* ``stream_price_change_triggers``: price rows stream in; each micro-batch
  reports, for the products it touched, how many lines now need repricing.
* ``stream_pending_value_daily``: daily pending value per division from the
  line feed; late rows of any age are counted.
* ``stream_price_row_dedup``: exact repeated price rows dropped from the feed.
* ``incremental_reprice_checkpointed``: each micro-batch of lines is repriced
  and written to an output table.

Each takes ``checkpoint`` and ``output`` folders; calling it again with the
same folders resumes after a stop without losing or repeating a row. Without
them a fresh pair is made under the session's checkpoint folder. Each
returns the final result read back from what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repricer.functions.dates import utc_day
from repricer.functions.money import z
from repricer.model import BASE_SCOPE, LK, OK, Scope
from repricer.operators.joins import bounded_broadcast
from repricer.operators.lines import reprice_lines, repriced_target_values
from repricer.operators.selection import (
    chosen_price_rows,
    is_pending,
    pending_lines,
    target_lines,
    targets_among,
)
from repricer.sources.tables import load_tables
from repricer.sources.workspace import reuse
from repricer.streaming.feeds import (
    BATCH_COLUMN,
    StreamPaths,
    read_batches,
    run_batches,
    run_to_file_sink,
    table_stream,
    write_batch,
)


def stream_stale_line_detection(
    spark: SparkSession,
    source: str,
    scope: Scope = BASE_SCOPE,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Targets among streaming order lines, each emitted once, with modified_at."""
    t = load_tables(spark, source)
    lines = table_stream(spark, source, "order_lines", max_files_per_trigger)
    targets = target_lines(t.with_tables(order_lines=lines), scope).select(
        *LK,
        "product_id",
        F.col("unit_price_excl_tax").alias("old_price"),
        "new_price",
        "n_candidates",
        "modified_at",
    )
    paths = StreamPaths(spark, "stale_lines", checkpoint, output)
    run_to_file_sink(targets, paths, "stale_line_detection")
    return spark.read.parquet(paths.output)


def stream_price_change_triggers(
    spark: SparkSession,
    source: str,
    scope: Scope = BASE_SCOPE,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per product touched by the price feed: its targets now, and its last change.

    Each micro-batch appends its chosen-list rows to a table of rows seen so
    far, then recounts the targets of the products it touched against all
    their rows seen so far. The result keeps, per product, its report from
    the last batch that touched it.
    """
    t = load_tables(spark, source)
    paths = StreamPaths(spark, "price_triggers", checkpoint, output)
    seen_dir = f"{paths.output}/seen"
    report_dir = f"{paths.output}/report"
    pending = reuse(pending_lines(t, scope))
    prices = table_stream(spark, source, "price_list_items", max_files_per_trigger)
    chosen = chosen_price_rows(prices, scope).drop("list_rank")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, seen_dir, batch_id)
        touched = batch.select("product_id").distinct()
        seen = spark.read.parquet(seen_dir).filter(F.col(BATCH_COLUMN) <= batch_id).drop(BATCH_COLUMN)
        seen = seen.join(bounded_broadcast(touched), "product_id", "left_semi")
        lines = pending.join(bounded_broadcast(touched), "product_id", "left_semi")
        n_targets = targets_among(lines, seen, scope).groupBy("product_id").agg(
            F.count(F.lit(1)).alias("n_targets")
        )
        last = seen.groupBy("product_id").agg(F.max("modified_at").alias("last_change"))
        report = last.join(n_targets, "product_id", "left").select(
            "product_id",
            F.coalesce(F.col("n_targets"), F.lit(0)).cast("long").alias("n_targets"),
            "last_change",
        )
        write_batch(report, report_dir, batch_id)

    run_batches(chosen, paths, "price_change_triggers", handle)
    reports = read_batches(
        spark,
        report_dir,
        f"product_id string, n_targets bigint, last_change timestamp, {BATCH_COLUMN} int",
    )
    latest = Window.partitionBy("product_id").orderBy(F.col(BATCH_COLUMN).desc())
    return (
        reports.withColumn("_rn", F.row_number().over(latest))
        .filter((F.col("_rn") == 1) & (F.col("n_targets") > 0))
        .select("product_id", "n_targets", "last_change")
    )


def stream_pending_value_daily(
    spark: SparkSession,
    source: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pending lines and net value per UTC day of modified_at and division.

    Each micro-batch is pre-aggregated to one row per (day, division) it
    touches and written under its batch id; the totals are the sums over
    those partials. No state is held and no row is dropped for lateness, so
    a row that arrives days after its day is still counted in that day.
    """
    paths = StreamPaths(spark, "pending_daily", checkpoint, output)
    lines = table_stream(spark, source, "order_lines", max_files_per_trigger)
    pending = lines.filter(is_pending()).select(
        utc_day(F.col("modified_at")).alias("day"), "division_id", "net_subtotal_excl_tax"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("day", "division_id").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(z(F.col("net_subtotal_excl_tax"))).cast("decimal(28,2)").alias("open_net_excl"),
        )
        write_batch(partial, paths.output, batch_id)

    run_batches(pending, paths, "pending_value_daily", handle)
    partials = read_batches(
        spark,
        paths.output,
        f"day date, division_id string, n_lines bigint, open_net_excl decimal(28,2), {BATCH_COLUMN} int",
    )
    return partials.groupBy("day", "division_id").agg(
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("open_net_excl").cast("decimal(28,2)").alias("open_net_excl"),
    )


def stream_price_row_dedup(
    spark: SparkSession,
    source: str,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each distinct price row once, however late its repeats arrive.

    The state holds one entry per distinct row; price lists are master data,
    so it is bounded by the size of the price master, not by the feed.
    """
    paths = StreamPaths(spark, "price_dedup", checkpoint, output)
    prices = table_stream(spark, source, "price_list_items", max_files_per_trigger)
    distinct = prices.select("price_list_id", "product_id", "unit_price", "modified_at").dropDuplicates()
    run_to_file_sink(distinct, paths, "price_row_dedup")
    return spark.read.parquet(paths.output)


def incremental_reprice_checkpointed(
    spark: SparkSession,
    source: str,
    scope: Scope = BASE_SCOPE,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Reprice the target lines of each arriving batch of order lines.

    A target's new values depend only on its own line, order and product, so
    each micro-batch is repriced against the fixed tables and written to the
    output table under its batch id.
    """
    t = load_tables(spark, source)
    paths = StreamPaths(spark, "incremental_reprice", checkpoint, output)
    lines = table_stream(spark, source, "order_lines", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A batch holds few targets: restrict the rate tables to their orders
        # (a broadcast semi-join) instead of aggregating them whole each time.
        targets = reuse(target_lines(t.with_tables(order_lines=batch), scope))
        orders = bounded_broadcast(targets.select(*OK).distinct())
        repriced = reprice_lines(
            targets,
            t.order_taxes.join(orders, list(OK), "left_semi"),
            t.order_line_discounts.join(orders, list(OK), "left_semi"),
        )
        write_batch(repriced_target_values(repriced), paths.output, batch_id)

    run_batches(lines, paths, "incremental_reprice", handle)
    out = read_batches(
        spark,
        paths.output,
        "division_id string, order_type string, order_number string, line_number int, "
        "old_price decimal(18,4), unit_price_excl_tax decimal(18,4), unit_tax_amount decimal(18,2), "
        "unit_price_incl_tax decimal(18,2), gross_subtotal_excl_tax decimal(18,2), "
        "gross_subtotal_incl_tax decimal(18,2), line_discount_excl_tax decimal(18,2), "
        "line_discount_incl_tax decimal(18,2), net_subtotal_excl_tax decimal(18,2), "
        f"net_subtotal_incl_tax decimal(18,2), net_unit_price_excl_tax decimal(18,2), {BATCH_COLUMN} int",
    )
    return out.drop(BATCH_COLUMN)
