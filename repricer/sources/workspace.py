"""Where the job writes: a shared folder named by the cluster.

Run folders, intermediate tables that cut lineage, streaming checkpoints and
stored table copies all live under the folder the cluster names in
``spark.checkpoint.dir``, so that any executor can read them and they survive
the loss of one. Only when a local session has no such setting (a developer
machine or a test) does this module pick a fresh private folder and register
it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if a local one lacks it."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job outputs"
            )
        root = tempfile.mkdtemp(prefix="repricer-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(parent: str, prefix: str) -> str:
    """A fresh, unused folder name under ``parent``, unique per call; later ones sort last."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    return f"{parent.rstrip('/')}/{prefix}-{stamp}-{uuid.uuid4().hex[:10]}"


def work_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one unit of work of the given kind (runs, streams...)."""
    return new_folder(f"{checkpoint_root(spark)}/repricer/{kind}", kind.rstrip("s"))


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system and Path object for ``path``, via the JVM."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Child folders of ``path`` (empty if it does not exist)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(
        str(status.getPath().toString()) for status in fs.listStatus(jpath) if status.isDirectory()
    )


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system's scheme, without repeated slashes or dots."""
    fs, jpath = hadoop_fs(spark, path)
    return str(fs.makeQualified(jpath).toString())


def reuse(df: DataFrame) -> DataFrame:
    """Materialise a frame that several later steps read, cutting its lineage.

    The rows go to the session's shared checkpoint folder (reliable, unlike a
    local checkpoint), so a lost executor does not force a recompute from the
    inputs and the frame is computed once however often it is read.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def reuse_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``reuse``, also returning the row count observed while materialising."""
    checkpoint_root(df.sparkSession)
    obs = Observation(f"reuse_{uuid.uuid4().hex[:8]}")
    out = df.observe(obs, F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    return out, int(obs.get["n"])
