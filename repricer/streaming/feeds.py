"""Streaming sources and exactly-once sinks for the order tables.

A table feed is a folder (or a single file) of Parquet files that grows as
rows land. Each stream reads it with the table's fixed schema and keeps its
progress in a checkpoint folder, so a stopped query restarts where it left
off. Sinks are either Spark's file sink (exactly once through its commit
log) or ``foreachBatch`` writers that publish each micro-batch into a folder
named by the batch id exactly once, skipping a batch replayed after a
restart, so no row is lost or repeated and nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from repricer.model import SCHEMAS
from repricer.sources.tables import table_path, typed
from repricer.sources.workspace import hadoop_fs, new_folder, work_folder

BATCH_COLUMN = "batch_id"


def table_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in SCHEMAS[table]])


def table_stream(
    spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over a table's landing path, typed like the batch table.

    The fixed schema would read a missing column as nulls, so files that lack one the
    job needs are refused first, as in a batch.
    """
    path = table_path(source, table)
    reader = spark.readStream.schema(table_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath) and not fs.getFileStatus(jpath).isDirectory():
        # A single landed file: stream it through a one-file pattern.
        stream = reader.option("basePath", source).parquet(path[:-1] + "[" + path[-1] + "]")
    else:
        stream = reader.parquet(path)
    landed = spark.read.schema(table_schema(table)).parquet(path).inputFiles() if fs.exists(jpath) else []
    if landed:
        typed(spark.read.parquet(landed[0]), table)
    return typed(stream, table)


class StreamPaths:
    """Checkpoint and output folders of one streaming job (fresh unless given)."""

    def __init__(self, spark: SparkSession, kind: str, checkpoint: str | None, output: str | None):
        base = None if checkpoint and output else work_folder(spark, "streams")
        self.checkpoint = checkpoint or f"{base}/{kind}/checkpoint"
        self.output = output or f"{base}/{kind}/output"


def run_to_file_sink(stream: DataFrame, paths: StreamPaths, name: str) -> None:
    """Append a stateless or deduplicating stream into a Parquet file sink."""
    query = (
        stream.writeStream.format("parquet")
        .queryName(name)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(paths.output)
    )
    query.awaitTermination()


def run_batches(
    stream: DataFrame, paths: StreamPaths, name: str, handle: Callable[[DataFrame, int], None]
) -> None:
    """Run ``handle(batch, batch_id)`` for each micro-batch until the feed is drained."""
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch's rows exactly once, deleting nothing.

    The rows go to a fresh attempt folder (hidden from readers by its leading
    underscore) and are then renamed into ``batch_id=<id>``, so that folder
    only ever appears whole. A batch replayed after a restart finds its folder
    already there and writes nothing; a crashed attempt leaves only a hidden
    folder behind.
    """
    spark = df.sparkSession
    final = f"{output}/{BATCH_COLUMN}={batch_id}"
    fs, final_path = hadoop_fs(spark, final)
    if fs.exists(final_path):
        return
    attempt = new_folder(f"{output}/_attempts", f"{BATCH_COLUMN}-{batch_id}")
    df.write.mode("errorifexists").parquet(attempt)
    _, attempt_path = hadoop_fs(spark, attempt)
    if not fs.rename(attempt_path, final_path) and not fs.exists(final_path):
        raise OSError(f"could not publish batch {batch_id} to {final}")


def read_batches(spark: SparkSession, output: str, schema: T.StructType | str) -> DataFrame:
    """All batches written so far (empty, with ``schema``, if none)."""
    fs, jpath = hadoop_fs(spark, output)
    if not fs.exists(jpath):
        empty = spark.createDataFrame([], schema)
        return empty
    return spark.read.parquet(output)
