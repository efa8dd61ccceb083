"""Session-level helpers: shared work folders and lineage cuts.

Broadcast policy: explicit ``broadcast`` hints are placed only on frames whose
size is bounded by construction (one-row aggregates, the ten folds, the 20
score bins, at most 1001 distinct rounded scores).  Every other join side is
left to Spark's own size check: the planner broadcasts a side whose estimated
size is below ``spark.sql.autoBroadcastJoinThreshold`` and adaptive query
execution re-plans a sort-merge join as a broadcast join once a finished
shuffle stage proves a side small; beyond the threshold the shuffle join stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Clusters name a shared checkpoint folder in that setting.  When it is
    unset, a folder in the session's warehouse takes its place, which all
    executors share too.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir')}/work"
        spark.sparkContext.setCheckpointDir(path)
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the shared folder for one job run."""
    return f"{shared_dir(spark)}/spendlens/{name}/{uuid.uuid4().hex}"


def _hadoop(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    files, at = _hadoop(spark, path)
    return bool(files.exists(at))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; none if it isn't there."""
    files, at = _hadoop(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(at)] if files.exists(at) else []


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end."""
    return exists(spark, f"{path}/_SUCCESS")


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the shared folder and read it back.

    Later steps start from stored, columnar, splittable data: nothing upstream
    is recomputed, and losing an executor costs only the step it was running.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
