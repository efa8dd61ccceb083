"""Jobs over raw CSV uploads: header mapping, validated ingest, rejects, load reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.plans.common import clean, stored
from spendlens.runtime import cut_lineage, run_dir
from spendlens.sources import csv_files, tables
from spendlens.sources import uploads as up
from spendlens.streaming import upload_stream as us


def header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    m = up.header_mapping(tables.read_upload_lines(spark, data_dir))
    return m.select("upload_id", "customer_col", "category_col", "amount_col", "date_col", "error")


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store kept rows by upload, rejected lines with their reason, and a load report; return the kept rows."""
    folder, lines = run_dir(spark, "ingested"), tables.read_upload_lines(spark, data_dir)
    mapping = cut_lineage(up.header_mapping(lines), "header_mapping")
    rows = up.ingest_uploads(lines, mapping)
    rows.repartition("upload_id").write.partitionBy("upload_id").parquet(f"{folder}/rows")
    up.upload_rejects(lines, mapping).write.parquet(f"{folder}/rejects")
    up.load_report(lines, mapping).write.parquet(f"{folder}/load_report")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows").select(*rows.columns)


@stored
def upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.upload_rejects(tables.read_upload_lines(spark, data_dir))


@stored
def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.load_report(tables.read_upload_lines(spark, data_dir))


def union_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ledger rows plus ingested upload rows, tagged by source."""
    led = clean(spark, data_dir).select(
        F.lit("ledger").alias("source"),
        F.lit(None).cast("long").alias("upload_id"),
        "customer_id",
        "category",
        "amount",
        "txn_date",
    )
    ups = up.ingest_uploads(tables.read_upload_lines(spark, data_dir)).select(
        F.lit("upload").alias("source"), "upload_id", "customer_id", "category", "amount", "txn_date"
    )
    return led.unionByName(ups)


def known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload customers that also appear in the clean ledger (semi-join), with their row counts."""
    rows = up.ingest_uploads(tables.read_upload_lines(spark, data_dir))
    per = rows.groupBy("upload_id", "customer_id").agg(F.count(F.lit(1)).alias("n_rows"))
    ledger_customers = clean(spark, data_dir).select("customer_id")
    return per.join(ledger_customers, "customer_id", "left_semi").select("upload_id", "customer_id", "n_rows")


def ledger_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger as the wide CSV export, read it back by path, return its canonical rows.

    Exercises the CSV sink, the schema-time header mapping and the CSV reader;
    the result equals the clean ledger (amount, date and text unchanged).
    """
    path = csv_files.write_export(tables.read_ledger(spark, data_dir), run_dir(spark, "ledger_csv"))
    return csv_files.read_csv_ledger(spark, path).select("customer_id", "category", "amount", "txn_date")


def csv_import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as CSV, import it by its path alone, and report what was read, kept and dropped."""
    folder = run_dir(spark, "csv_import")
    csv_files.write_wide(tables.read_ledger(spark, data_dir), f"{folder}/export")
    return csv_files.import_ledger(spark, f"{folder}/export", f"{folder}/imported")


def stream_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process upload lines as a stream and return each customer's rolling spend after the last one."""
    root, path = run_dir(spark, "upload_stream"), tables.table_path(data_dir, "upload_lines")
    source = spark.readStream.schema(tables.read_upload_lines(spark, data_dir).schema).parquet(path + "*")
    us.follow(source, root).awaitTermination()
    return us.rolling_spend(us.kept_rows(spark, root))
