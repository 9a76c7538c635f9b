"""Streaming jobs: split feeds, a stop after the first files, then a restart.

The test lands a table's rows as several files, runs a job over the first
files, lands the rest and runs it again on the same checkpoint and output.
The final result must equal the batch query on the whole table, each row
exactly once.
"""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from repricer.model import TABLE_NAMES
from repricer.plans import duckdb_sql as sql
from repricer.plans.reports import repriced_target_lines, stale_price_lines
from repricer.sources.tables import MissingColumnError
from repricer.streaming import jobs
from repricer.streaming.feeds import table_stream
from tests.test_against_duckdb import duck, multiset


def land(source: str, dest: str, table: str, parts: int, first: int | None = None) -> list:
    """Split a table into ``parts`` files; land the first ``first`` of them now."""
    data = pq.read_table(f"{source}/{table}.parquet")
    os.makedirs(f"{dest}/{table}.parquet", exist_ok=True)
    size = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = data.slice(i * size, size)
        files.append((f"{dest}/{table}.parquet/part-{i:03d}.parquet", chunk))
    for path, chunk in files[: parts if first is None else first]:
        pq.write_table(chunk, path)
    return files[(parts if first is None else first):]


def land_rest(rest: list) -> None:
    for path, chunk in rest:
        pq.write_table(chunk, path)


@pytest.fixture()
def feed(sf0001, scratch):
    """A source folder whose order_lines and price_list_items arrive in parts."""
    dest = f"{scratch}/feed"
    os.makedirs(dest)
    for name in TABLE_NAMES:
        if name not in ("order_lines", "price_list_items"):
            shutil.copy(f"{sf0001}/{name}.parquet", f"{dest}/{name}.parquet")
    return dest


def _same(a, b):
    assert multiset(tuple(r) for r in a.collect()) == multiset(tuple(r) for r in b.collect())


def test_stale_line_detection_survives_restart(spark, sf0001, feed, scratch):
    rest = land(sf0001, feed, "order_lines", 4, first=2)
    land(sf0001, feed, "price_list_items", 1)
    ck, out = f"{scratch}/ck", f"{scratch}/out"
    jobs.stream_stale_line_detection(spark, feed, checkpoint=ck, output=out, max_files_per_trigger=1)
    land_rest(rest)
    got = jobs.stream_stale_line_detection(spark, feed, checkpoint=ck, output=out, max_files_per_trigger=1)
    want = stale_price_lines(spark, sf0001)
    _same(got.drop("modified_at"), want)


def test_incremental_reprice_survives_restart(spark, sf0001, feed, scratch):
    rest = land(sf0001, feed, "order_lines", 3, first=1)
    land(sf0001, feed, "price_list_items", 1)
    ck, out = f"{scratch}/ck", f"{scratch}/out"
    jobs.incremental_reprice_checkpointed(spark, feed, checkpoint=ck, output=out, max_files_per_trigger=1)
    land_rest(rest)
    got = jobs.incremental_reprice_checkpointed(spark, feed, checkpoint=ck, output=out, max_files_per_trigger=1)
    _same(got, repriced_target_lines(spark, sf0001))


def test_pending_value_daily_counts_every_row_once(spark, sf0001, feed, scratch):
    rest = land(sf0001, feed, "order_lines", 5, first=3)
    ck, out = f"{scratch}/ck", f"{scratch}/out"
    jobs.stream_pending_value_daily(spark, feed, checkpoint=ck, output=out, max_files_per_trigger=2)
    land_rest(rest)
    got = jobs.stream_pending_value_daily(spark, feed, checkpoint=ck, output=out, max_files_per_trigger=2)
    want = duck(sf0001).sql(sql.PENDING_VALUE_DAILY_SQL).fetchall()
    assert multiset(tuple(r) for r in got.collect()) == multiset(want)


def test_price_dedup_keeps_each_row_once(spark, sf0001, feed, scratch):
    rest = land(sf0001, feed, "price_list_items", 3, first=1)
    # The same rows land again later, as a repeated delivery would.
    data = pq.read_table(f"{sf0001}/price_list_items.parquet")
    rest.append((f"{feed}/price_list_items.parquet/part-900.parquet", data.slice(0, 20)))
    ck, out = f"{scratch}/ck", f"{scratch}/out"
    jobs.stream_price_row_dedup(spark, feed, checkpoint=ck, output=out, max_files_per_trigger=1)
    land_rest(rest)
    got = jobs.stream_price_row_dedup(spark, feed, checkpoint=ck, output=out, max_files_per_trigger=1)
    want = duck(sf0001).sql(sql.DISTINCT_PRICE_ROWS_SQL).fetchall()
    assert multiset(tuple(r) for r in got.collect()) == multiset(want)


def test_price_change_triggers_match_full_tables(spark, sf0001, feed, scratch):
    land(sf0001, feed, "order_lines", 1)
    rest = land(sf0001, feed, "price_list_items", 4, first=2)
    ck, out = f"{scratch}/ck", f"{scratch}/out"
    jobs.stream_price_change_triggers(spark, feed, checkpoint=ck, output=out, max_files_per_trigger=1)
    land_rest(rest)
    got = jobs.stream_price_change_triggers(spark, feed, checkpoint=ck, output=out, max_files_per_trigger=1)
    want = duck(sf0001).sql(sql.PRICE_CHANGE_TRIGGERS_SQL).fetchall()
    assert multiset(tuple(r) for r in got.collect()) == multiset(want)


def test_feed_without_a_needed_column_is_refused(spark, sf001, scratch):
    prices = spark.read.parquet(f"{sf001}/price_list_items.parquet").drop("unit_price")
    prices.write.parquet(f"{scratch}/price_list_items.parquet")
    with pytest.raises(MissingColumnError, match="unit_price"):
        table_stream(spark, scratch, "price_list_items")
