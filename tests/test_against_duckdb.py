"""Each query against its DuckDB statement, as multisets of rows.

The statements in ``repricer.plans.duckdb_sql`` state each result step by
step in plain SQL; DuckDB runs them over the same Parquet tables. Runs on the
sf0.01 tables and on the small tables with nulls and repeated rows.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb
import pytest

from repricer.model import TABLE_NAMES
from repricer.plans import audits, batch, open_orders, price_lists, reports, variants
from repricer.plans import duckdb_sql as sql
from repricer.streaming import jobs

CASES = {
    "stale_price_lines": (reports.stale_price_lines, sql.STALE_PRICE_LINES_SQL),
    "pending_lines": (reports.pending_lines, sql.PENDING_LINES_SQL),
    "affected_orders": (reports.affected_orders, sql.AFFECTED_ORDERS_SQL),
    "repriced_target_lines": (reports.repriced_target_lines, sql.REPRICED_TARGET_LINES_SQL),
    "null_price_targets": (audits.null_price_targets, sql.NULL_PRICE_TARGETS_SQL),
    "unpriced_pending_lines": (audits.unpriced_pending_lines, sql.UNPRICED_PENDING_LINES_SQL),
    "price_list_conflicts": (audits.price_list_conflicts, sql.PRICE_LIST_CONFLICTS_SQL),
    "duplicate_price_rows": (audits.duplicate_price_rows, sql.DUPLICATE_PRICE_ROWS_SQL),
    "unknown_product_lines": (audits.unknown_product_lines, sql.UNKNOWN_PRODUCT_LINES_SQL),
    "orphan_order_lines": (audits.orphan_order_lines, sql.ORPHAN_ORDER_LINES_SQL),
    "orphan_child_rows": (audits.orphan_child_rows, sql.ORPHAN_CHILD_ROWS_SQL),
    "duplicate_child_rows": (audits.duplicate_child_rows, sql.DUPLICATE_CHILD_ROWS_SQL),
    "line_amount_consistency": (audits.line_amount_consistency, sql.LINE_AMOUNT_CONSISTENCY_SQL),
    "header_total_consistency": (audits.header_total_consistency, sql.HEADER_TOTAL_CONSISTENCY_SQL),
    "discount_rows_mismatch": (audits.discount_rows_mismatch, sql.DISCOUNT_ROWS_MISMATCH_SQL),
    "orders_without_tax_rows": (audits.orders_without_tax_rows, sql.ORDERS_WITHOUT_TAX_ROWS_SQL),
    "zero_quantity_pending_lines": (audits.zero_quantity_pending_lines, sql.ZERO_QUANTITY_PENDING_LINES_SQL),
    "irregular_rate_rows": (audits.irregular_rate_rows, sql.IRREGULAR_RATE_ROWS_SQL),
    "near_miss_codes": (audits.near_miss_codes, sql.NEAR_MISS_CODES_SQL),
    "stale_tax_lines": (audits.stale_tax_lines, sql.STALE_TAX_LINES_SQL),
    "price_list_coverage": (audits.price_list_coverage, sql.PRICE_LIST_COVERAGE_SQL),
    "validate_order_keys": (audits.validate_order_keys, sql.VALIDATE_ORDER_KEYS_SQL),
    "pending_backlog": (reports.pending_backlog, sql.PENDING_BACKLOG_SQL),
    "pending_value_by_product_type": (reports.pending_value_by_product_type, sql.PENDING_VALUE_BY_PRODUCT_TYPE_SQL),
    "price_drift_by_product": (reports.price_drift_by_product, sql.PRICE_DRIFT_BY_PRODUCT_SQL),
    "repricing_impact_by_order": (reports.repricing_impact_by_order, sql.REPRICING_IMPACT_BY_ORDER_SQL),
    "repricing_impact_by_division": (reports.repricing_impact_by_division, sql.REPRICING_IMPACT_BY_DIVISION_SQL),
    "repricing_impact_by_customer": (reports.repricing_impact_by_customer, sql.REPRICING_IMPACT_BY_CUSTOMER_SQL),
    "top_orders_by_repricing_impact": (reports.top_orders_by_repricing_impact, sql.TOP_ORDERS_BY_REPRICING_IMPACT_SQL),
    "top_products_by_stale_lines": (reports.top_products_by_stale_lines, sql.TOP_PRODUCTS_BY_STALE_LINES_SQL),
    "tax_method_divergence": (reports.tax_method_divergence, sql.TAX_METHOD_DIVERGENCE_SQL),
    "new_price_source_by_list": (reports.new_price_source_by_list, sql.NEW_PRICE_SOURCE_BY_LIST_SQL),
    "stale_price_age": (reports.stale_price_age, sql.STALE_PRICE_AGE_SQL),
    "reprice_stable_precedence": (variants.reprice_stable_precedence, sql.REPRICE_STABLE_PRECEDENCE_SQL),
    "order_line_changes": (batch.order_line_changes, sql.ORDER_LINE_CHANGES_SQL),
    "order_tax_consistency": (audits.order_tax_consistency, sql.ORDER_TAX_CONSISTENCY_SQL),
    "load_order_tables": (audits.load_order_tables, sql.LOAD_ORDER_TABLES_SQL),
    "reprice_product_type": (batch.reprice_product_type, sql.REPRICE_PRODUCT_TYPE_SQL),
    "reprice_no_targets": (batch.reprice_no_targets, sql.REPRICE_NO_TARGETS_SQL),
    "reprice_single_order": (batch.reprice_single_order, sql.REPRICE_SINGLE_ORDER_SQL),
    "reprice_single_product": (batch.reprice_single_product, sql.REPRICE_SINGLE_PRODUCT_SQL),
    "reprice_per_division": (batch.reprice_per_division, sql.REPRICE_PER_DIVISION_SQL),
    "reprice_rerun": (batch.reprice_rerun, sql.REPRICE_RERUN_SQL),
    "upsert_repriced_rows": (batch.upsert_repriced_rows, sql.UPSERT_REPRICED_ROWS_SQL),
    "stream_stale_line_detection": (jobs.stream_stale_line_detection, sql.STREAM_STALE_LINE_DETECTION_SQL),
    "incremental_reprice_checkpointed": (jobs.incremental_reprice_checkpointed, sql.REPRICED_TARGET_LINES_SQL),
    "stream_price_row_dedup": (jobs.stream_price_row_dedup, sql.DISTINCT_PRICE_ROWS_SQL),
    "stream_pending_value_daily": (jobs.stream_pending_value_daily, sql.PENDING_VALUE_DAILY_SQL),
    "invoiced_at_old_price": (reports.invoiced_at_old_price, sql.INVOICED_AT_OLD_PRICE_SQL),
    "possible_agreed_prices": (price_lists.possible_agreed_prices, sql.POSSIBLE_AGREED_PRICES_SQL),
    "compare_price_lists": (price_lists.compare_price_lists, sql.COMPARE_PRICE_LISTS_SQL),
    "current_price_lists": (price_lists.current_price_lists, sql.CURRENT_PRICE_LISTS_SQL),
    "recalculate_open_orders": (open_orders.recalculate_open_orders, sql.RECALCULATE_OPEN_ORDERS_SQL),
    "stream_price_change_triggers": (jobs.stream_price_change_triggers, sql.PRICE_CHANGE_TRIGGERS_SQL),
}

RUN_TABLES = {
    "order_lines": sql.REPRICED_ORDER_LINES_SQL,
    "order_headers": sql.REPRICED_ORDER_HEADERS_SQL,
    "order_line_discounts": sql.REPRICED_ORDER_LINE_DISCOUNTS_SQL,
    "order_header_discounts": sql.REPRICED_ORDER_HEADER_DISCOUNTS_SQL,
    "order_line_taxes": sql.REPRICED_ORDER_LINE_TAXES_SQL,
    "order_taxes": sql.REPRICED_ORDER_TAXES_SQL,
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def multiset(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def duck(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for n in TABLE_NAMES:
        con.sql(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{folder}/{n}.parquet')")
    return con


def assert_same(spark_df, con, statement):
    got = multiset(tuple(r) for r in spark_df.collect())
    want = multiset(con.sql(statement).fetchall())
    only_spark = list((got - want).items())[:3]
    only_duck = list((want - got).items())[:3]
    assert got == want, f"spark-only {only_spark} duckdb-only {only_duck}"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, folder, name):
    fn, statement = CASES[name]
    assert_same(fn(spark, folder), duck(folder), statement)


def test_full_run_matches_duckdb(spark, folder):
    run = batch.run(spark, folder)
    con = duck(folder)
    for name, statement in RUN_TABLES.items():
        assert_same(run.table(spark, name), con, statement)
    assert_same(run.summary(spark), con, sql.REPRICE_SUMMARY_SQL)


def test_full_run_without_broadcasts_matches_duckdb(spark, data_root):
    """The plan used when change sets outgrow the broadcast bound, as at full scale."""
    folder = str(data_root / "sf0.01")
    saved = {k: spark.conf.get(k, None) for k in ("repricer.broadcast.maxRows", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("repricer.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        run = batch.run(spark, folder)
        con = duck(folder)
        for name, statement in RUN_TABLES.items():
            assert_same(run.table(spark, name), con, statement)
        assert_same(run.summary(spark), con, sql.REPRICE_SUMMARY_SQL)
        for name in ("repricing_impact_by_order", "tax_method_divergence", "unknown_product_lines", "affected_orders"):
            fn, statement = CASES[name]
            assert_same(fn(spark, folder), con, statement)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
