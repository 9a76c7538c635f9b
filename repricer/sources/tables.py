"""Reading the eight order tables with their fixed column types.

Each table is read from ``<source>/<name>.parquet`` (a file or a folder of
files) and cast to the types of ``repricer.model.SCHEMAS``: money, prices,
quantities and rates become exact decimals even when a source stored them as
doubles. Columns the schema does not know pass through unchanged after the
known ones, so a real system's extra columns survive a repricing run.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repricer.model import SCHEMAS, TABLE_NAMES, Tables

# Columns that no step of the job reads.
DESCRIPTIVE = frozenset(
    ("customer_code", "currency_code", "order_note", "line_note", "modified_at", "product_name", "unit_of_measure",
     "tax_id", "discount_id")
)


class MissingColumnError(ValueError):
    """A source table lacks a column that the job reads."""


def typed(df: DataFrame, table: str) -> DataFrame:
    """Cast the known columns of ``table`` to their fixed types, keep extras.

    A source without a column that the job reads is refused: nulls in its
    place would wipe prices or totals. Descriptive columns may be missing.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [name for name, _ in SCHEMAS[table] if name not in types and name not in DESCRIPTIVE]
    if missing:
        raise MissingColumnError(f"{table} lacks {', '.join(missing)}")
    known = [
        (F.col(name) if types[name] == dtype else F.col(name).cast(dtype)).alias(name)
        for name, dtype in SCHEMAS[table]
        if name in types
    ]
    names = {n for n, _ in SCHEMAS[table]}
    extras = [F.col(c) for c in types if c not in names]
    return df.select(*known, *extras)


def table_path(source: str, table: str) -> str:
    """Where a table lives under a source folder."""
    return os.path.join(source, f"{table}.parquet")


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return typed(spark.read.parquet(table_path(source, table)), table)


def load_tables(spark: SparkSession, source: str | Mapping[str, DataFrame] | Tables) -> Tables:
    """Load and type the eight tables from a folder or from caller DataFrames.

    An existing ``Tables`` bundle is returned as it is.
    """
    if isinstance(source, Tables):
        return source
    if isinstance(source, Mapping):
        frames = {name: typed(source[name], name) for name in TABLE_NAMES}
    else:
        frames = {name: partial(read_table, spark, source, name) for name in TABLE_NAMES}
    return Tables(**frames)
