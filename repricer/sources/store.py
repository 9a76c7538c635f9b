"""Stored copies of the six order tables that a repricing run can merge into.

Plain Parquet has no row-level update, so a store partitions each table by an
order bucket: a slot for the division (a hash of division_id) times a slot
for the order (a hash of the order key). A merge rewrites only the buckets
that hold an affected order, through dynamic partition overwrite; every other
bucket's files are left as they are, and a run scoped to some divisions never
touches the buckets of the others. The rewritten buckets of all six tables are first
staged, then the merge is recorded, then the tables take the staged buckets: a
merge that stops before its record has changed nothing, and one that stops
later is finished from its staged buckets. The store records its bucket layout,
so a merge computes buckets exactly as the store was made.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repricer.model import OK, OUTPUT_TABLES
from repricer.sources.workspace import list_folders, path_exists

BUCKET = "order_bucket"
LAYOUT = "_layout"
STAGING = "_staging"
RECORD = "record"
DONE = "done"
DEFAULT_DIVISION_SLOTS = 8
DEFAULT_BUCKETS = 8


def order_bucket(n_buckets: int, division_slots: int = DEFAULT_DIVISION_SLOTS) -> Column:
    """Division slot times ``n_buckets`` plus the order's slot within it."""
    division = F.pmod(F.xxhash64("division_id"), F.lit(division_slots))
    order = F.pmod(F.xxhash64(*OK), F.lit(n_buckets))
    return (division * n_buckets + order).cast("int")


def create_store(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    store_dir: str,
    n_buckets: int = DEFAULT_BUCKETS,
    division_slots: int = DEFAULT_DIVISION_SLOTS,
) -> None:
    """Write the six order tables into a new store, partitioned by order bucket."""
    layout = spark.createDataFrame(
        [(n_buckets, division_slots)], "n_buckets int, division_slots int"
    )
    layout.coalesce(1).write.mode("errorifexists").parquet(f"{store_dir}/{LAYOUT}")
    for name in OUTPUT_TABLES:
        df = tables[name].withColumn(BUCKET, order_bucket(n_buckets, division_slots))
        write_buckets(df, f"{store_dir}/{name}")


def write_buckets(df: DataFrame, path: str) -> None:
    """Write a new folder by bucket; rows are gathered by bucket first and large buckets split, for few, even files."""
    df.hint("rebalance", BUCKET).write.partitionBy(BUCKET).mode("errorifexists").parquet(path)


def store_bucket(spark: SparkSession, store_dir: str) -> Column:
    """The bucket expression a store was made with."""
    row = spark.read.parquet(f"{store_dir}/{LAYOUT}").first()
    return order_bucket(row["n_buckets"], row["division_slots"])


def read_store_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """A stored table with its bucket column (use it to prune partitions)."""
    return spark.read.parquet(f"{store_dir}/{name}")


def unfinished_merge(spark: SparkSession, store_dir: str) -> str | None:
    """The staging folder of a merge that was recorded but not published to all tables."""
    for folder in list_folders(spark, f"{store_dir}/{STAGING}"):
        if path_exists(spark, f"{folder}/{RECORD}/_SUCCESS") and not path_exists(spark, f"{folder}/{DONE}/_SUCCESS"):
            return folder
    return None


def replace_buckets(spark: SparkSession, store_dir: str, name: str, staging_dir: str) -> None:
    """Put one table's staged buckets in the place of the stored ones; repeating this changes nothing."""
    schema = read_store_table(spark, store_dir, name).schema
    (
        spark.read.schema(schema)
        .parquet(f"{staging_dir}/{name}")
        .write.partitionBy(BUCKET)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(f"{store_dir}/{name}")
    )


def publish_merge(spark: SparkSession, store_dir: str, staging_dir: str) -> None:
    """Bring a recorded merge into all six tables, then mark it as done."""
    for name in OUTPUT_TABLES:
        replace_buckets(spark, store_dir, name, staging_dir)
    spark.range(1).coalesce(1).write.mode("append").parquet(f"{staging_dir}/{DONE}")
