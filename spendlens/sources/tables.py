"""Readers for input tables, and for results that jobs stored: typed, and only once complete."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.runtime import children, finished


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; projections and filters applied later reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger")


def read_model_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_config")


def read_category_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_caps")


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")


def read_txn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_events")


def read_whatif_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "whatif_requests")


def publish(df: DataFrame, folder: str) -> None:
    """Store ``df`` as the newest version of the table in ``folder``; readers see it once it is complete."""
    df.write.mode("errorifexists").parquet(f"{folder}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def read_published(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The newest complete version of a stored table, with the columns and types of ``schema``.

    A table that was never stored counts as empty, and a missing column as null.
    """
    versions = [v for v in sorted(children(spark, folder)) if v.startswith("version=") and finished(spark, f"{folder}/{v}")]
    wanted = StructType.fromDDL(schema)
    if not versions:
        return spark.createDataFrame([], wanted)
    found = spark.read.parquet(f"{folder}/{versions[-1]}")
    value = lambda field: F.col(field.name) if field.name in found.columns else F.lit(None)
    return found.select(*[value(field).cast(field.dataType).alias(field.name) for field in wanted])
