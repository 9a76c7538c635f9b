"""Comparing two complete runs row by row, as when one job is to replace another.

Rows are compared through two 64-bit hashes of all their columns and the places of
their nulls; only hashes and counts are shuffled, and only those of rows that don't match
are kept. Whole rows are read again only for these. The tables are compared side by side.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from repricer.model import OK, OUTPUT_TABLES
from repricer.operators.joins import change_side
from repricer.sources import runs
from repricer.sources.workspace import reuse, work_folder

ROW = ["_h1", "_h2"]


class IncompleteRunError(ValueError):
    """A run folder without its summary can't be compared."""


def hashed(df: DataFrame) -> DataFrame:
    """Rows with two hashes; hashing skips nulls, so their places are hashed too."""
    nulls = F.array(*[F.col(c).isNull() for c in df.columns])
    return df.select(
        "*", F.xxhash64(nulls, *df.columns).alias("_h1"), F.xxhash64(F.lit("second"), nulls, *df.columns).alias("_h2")
    )


def row_balance(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per distinct row of either side: how often each side holds it."""
    sides = [
        hashed(df).select(*ROW, F.lit(in_a).alias("_a"), F.lit(1 - in_a).alias("_b")) for df, in_a in ((a, 1), (b, 0))
    ]
    return sides[0].unionByName(sides[1]).groupBy(*ROW).agg(F.sum("_a").alias("n_a"), F.sum("_b").alias("n_b"))


def unpaired(df: DataFrame, surplus: DataFrame, n_rows: int | None = None) -> DataFrame:
    """The rows of one side that the other lacks, each as often as it lacks them.

    ``n_rows`` is the number of rows of ``surplus``, counted here if not known.
    """
    left_over = hashed(df).join(change_side(surplus, n_rows), ROW).dropDuplicates(ROW)
    return left_over.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_surplus").cast("int")))).select(
        *df.columns
    )


def compare_tables(a: DataFrame, b: DataFrame, path: str) -> tuple[int, ...]:
    """Rows of ``a`` and of ``b``, equal rows, rows left over on each side and the orders they belong to.

    The unpaired rows are written to ``path``.
    """
    obs = Observation(f"compare_{uuid.uuid4().hex[:8]}")
    total = lambda n: F.coalesce(F.sum(n), F.lit(0))
    balance = row_balance(a, b).observe(
        obs,
        total("n_a").alias("a"),
        total("n_b").alias("b"),
        total(F.least("n_a", "n_b")).alias("equal"),
        F.count_if(F.col("n_a") > F.col("n_b")).alias("more_a"),
        F.count_if(F.col("n_b") > F.col("n_a")).alias("more_b"),
    )
    odd = reuse(balance.where("n_a <> n_b"))
    counts = {name: int(n) for name, n in obs.get.items()}
    sides = [
        unpaired(df, odd.select(*ROW, surplus.alias("_surplus")).where("_surplus > 0"), counts[f"more_{run}"]).select(
            F.lit(run).alias("run"), "*"
        )
        for run, df, surplus in (("a", a, F.col("n_a") - F.col("n_b")), ("b", b, F.col("n_b") - F.col("n_a")))
    ]
    written = sides[0].unionByName(sides[1])
    written.write.mode("errorifexists").parquet(path)
    differing = a.sparkSession.read.schema(written.schema).parquet(path).select(*OK).distinct().count()
    n_a, n_b, equal = counts["a"], counts["b"], counts["equal"]
    return n_a, n_b, equal, n_a - equal, n_b - equal, differing


def compare_run_folders(spark: SparkSession, run_a: str, run_b: str, output: str | None = None) -> DataFrame:
    """One row per table: rows of each run, equal rows, rows left over and the orders they belong to.

    The unpaired rows are written to ``<output>/<table>`` with the run they come from
    ("a" or "b"). Values must be equal exactly, null equal to null, and every repeated
    row counts; columns are matched by name.
    """
    for run in (run_a, run_b):
        if not runs.is_complete(spark, run):
            raise IncompleteRunError(f"{run} has no summary")
    folder = output or work_folder(spark, "comparisons")

    def compared(name: str) -> tuple:
        a = spark.read.parquet(runs.table_path(run_a, name))
        b = spark.read.parquet(runs.table_path(run_b, name)).select(*a.columns)
        return name, *compare_tables(a, b, f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=len(OUTPUT_TABLES)) as pool:
        rows = list(pool.map(compared, OUTPUT_TABLES))
    return spark.createDataFrame(
        rows,
        "table_name string, rows_a bigint, rows_b bigint, rows_equal bigint, only_a bigint, only_b bigint, "
        "orders_differing bigint",
    )
