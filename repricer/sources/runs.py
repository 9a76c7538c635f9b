"""Run folders: the sink of the repricing job.

A run writes into a new folder of its own, never over an input:

    <run>/_work/<name>      intermediate tables (targets, affected orders, totals)
    <run>/<table>           the six updated tables
    <run>/run_info          the run's message, kind and scope
    <run>/summary           the one-row summary, written last

A run is complete only when its summary has been committed; a folder
without one is an incomplete run, which readers ignore and a restart never
merges or counts. Every write refuses an existing destination.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from repricer.model import Scope
from repricer.sources.workspace import (
    checkpoint_root,
    list_folders,
    new_folder,
    path_exists,
    qualified,
)

SUMMARY = "summary"
RUN_INFO = "run_info"
WORK = "_work"
INFO_SCHEMA = "message string, label string"


def default_runs_root(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/repricer/runs"


def lies_within(spark: SparkSession, path: str, parent: str) -> bool:
    """Whether ``path`` is ``parent`` or below it, however the two are written."""
    p, q = qualified(spark, path), qualified(spark, parent)
    return p == q or p.startswith(q.rstrip("/") + "/")


def new_run(spark: SparkSession, runs_root: str | None, inputs: tuple[str, ...] = ()) -> str:
    """A fresh run folder; refuses one that lies in or over an input."""
    root = runs_root or default_runs_root(spark)
    path = new_folder(root, "run")
    for src in inputs:
        if lies_within(spark, path, src) or lies_within(spark, src, path):
            raise ValueError(f"run folder {path} would overlap input {src}")
    if path_exists(spark, path):
        raise FileExistsError(path)
    return path


def table_path(run_dir: str, name: str) -> str:
    return f"{run_dir}/{name}"


def work_path(run_dir: str, name: str) -> str:
    return f"{run_dir}/{WORK}/{name}"


def summary_path(run_dir: str) -> str:
    return f"{run_dir}/{SUMMARY}"


def write_table(df: DataFrame, run_dir: str, name: str) -> None:
    df.write.mode("errorifexists").parquet(table_path(run_dir, name))


def materialize(
    spark: SparkSession, df: DataFrame, run_dir: str, name: str, *metrics: Column
) -> tuple[DataFrame, dict]:
    """Write an intermediate table into the run folder and read it back.

    This cuts the lineage (a lost executor recomputes from the written
    table, not from the inputs) and lets several later steps share it.
    ``metrics`` (aggregate columns) are observed during the write and
    returned with the re-read frame, so they cost no extra pass.
    """
    return materialize_at(spark, df, work_path(run_dir, name), name, *metrics)


def staging_folder(spark: SparkSession) -> str:
    """A fresh folder for intermediate tables made before a run folder exists."""
    return new_folder(f"{checkpoint_root(spark)}/repricer/staging", "stage")


def materialize_at(
    spark: SparkSession, df: DataFrame, path: str, name: str, *metrics: Column
) -> tuple[DataFrame, dict]:
    """``materialize`` into an explicit path."""
    obs = Observation(f"materialize_{name}_{uuid.uuid4().hex[:8]}") if metrics else None
    if obs is not None:
        df = df.observe(obs, *metrics)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), (dict(obs.get) if obs is not None else {})


def run_label(job: str, scope: Scope) -> str:
    """The kind of a run and its scope in one line, equal for runs that apply the same rules."""
    return f"{job} {scope}"


def write_run_info(spark: SparkSession, run_dir: str, message: str | None, label: str) -> None:
    """The run's message (no pending lines, or none) and label; part of the run, not its commit."""
    info = spark.createDataFrame([(message, label)], INFO_SCHEMA)
    info.coalesce(1).write.mode("errorifexists").parquet(f"{run_dir}/{RUN_INFO}")


def write_summary(summary: DataFrame, run_dir: str) -> None:
    """Write the one-row summary: the run's commit point, always last."""
    summary.coalesce(1).write.mode("errorifexists").parquet(summary_path(run_dir))


def is_complete(spark: SparkSession, run_dir: str) -> bool:
    return path_exists(spark, f"{summary_path(run_dir)}/_SUCCESS")


def run_folders(spark: SparkSession, runs_root: str) -> list[str]:
    return [p for p in list_folders(spark, runs_root) if p.rstrip("/").split("/")[-1].startswith("run-")]


def complete_runs(spark: SparkSession, runs_root: str) -> list[str]:
    return [p for p in run_folders(spark, runs_root) if is_complete(spark, p)]


def latest_run(spark: SparkSession, runs_root: str, label: str) -> str | None:
    """The newest complete run that was made by the same rules, if any."""
    for run_dir in reversed(complete_runs(spark, runs_root)):
        info = spark.read.schema(INFO_SCHEMA).parquet(f"{run_dir}/{RUN_INFO}").first()
        if info is not None and info["label"] == label:
            return run_dir
    return None


def incomplete_runs(spark: SparkSession, runs_root: str) -> list[str]:
    return [p for p in run_folders(spark, runs_root) if not is_complete(spark, p)]


def run_message(spark: SparkSession, run_dir: str) -> str | None:
    row = spark.read.parquet(f"{run_dir}/{RUN_INFO}").first()
    return None if row is None else row["message"]
