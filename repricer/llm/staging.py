"""Tables written between steps.

A step whose result several later steps read is written once as Parquet under
the session's shared checkpoint folder and read back. That cuts the lineage,
so a lost executor costs only its own tasks, and gives Spark exact sizes: it
broadcasts a side of a join only where the written files are small, and
shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from repricer.sources.workspace import work_folder


def staged(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back."""
    path = work_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
