"""Building small typed order tables from Python rows for tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from repricer.model import SCHEMAS, TABLE_NAMES, Tables


def schema_of(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in SCHEMAS[table]])


def _convert(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return Decimal(str(value))
    return value


def frame(spark: SparkSession, table: str, rows: list[dict]):
    schema = schema_of(table)
    data = [tuple(_convert(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def make_tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """A bundle of the eight tables; tables not given are empty."""
    return Tables(**{name: frame(spark, name, rows.get(name, [])) for name in TABLE_NAMES})


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))
