"""Join helpers: broadcasting only what is proven small.

A side is broadcast only after counting that it holds at most a bounded
number of rows (``repricer.broadcast.maxRows``, 2 million by default) and of
bytes (rows times the width of their columns, 128 MB). Past either bound the
plain DataFrame is returned and Spark shuffles both sides by a sort-merge
join, which can spill, with adaptive execution splitting skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_ROWS_CONF = "repricer.broadcast.maxRows"
MAX_BROADCAST_BYTES = 128 << 20


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def row_bytes(df: DataFrame) -> int:
    """Spark's default width of a row of these columns."""
    return int(df._jdf.schema().defaultSize())


def fits_broadcast(df: DataFrame, n_rows: int | None, max_rows: int | None = None) -> bool:
    """Whether ``df`` (of ``n_rows`` rows, counted here if not known) may be broadcast.

    Counting sends one number per task to the driver, whatever the size.
    """
    limit = broadcast_limit(df) if max_rows is None else max_rows
    limit = min(limit, MAX_BROADCAST_BYTES // row_bytes(df))
    return (df.count() if n_rows is None else n_rows) <= limit


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast if it is counted to be small enough."""
    return F.broadcast(df) if fits_broadcast(df, None, max_rows) else df


def change_side(df: DataFrame, n_rows: int | None) -> DataFrame:
    """A key-unique change set prepared for a join with a large table."""
    return F.broadcast(df) if fits_broadcast(df, n_rows) else df


# Inputs smaller than this (Spark's own estimate) are grouped directly.
TWO_PHASE_MIN_BYTES = 1 << 30


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate of a plan's output (from file sizes and projections)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def worth_two_phases(df: DataFrame) -> bool:
    """Whether a hash-first pass pays for its extra jobs on this input."""
    return estimated_bytes(df) >= TWO_PHASE_MIN_BYTES
