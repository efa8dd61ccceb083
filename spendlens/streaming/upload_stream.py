"""Uploaded files processed while their lines still arrive.

Lines of a file may come in any order and in many micro-batches, its header last.
Every batch stores its lines, then reads the records that have become readable: new
lines whose header is known, and waiting lines whose header has just come.  So each
record is validated once, in the batch that has both.  Spark replays a batch under its
old number after a failure, and readers take one finished attempt of each, so nothing
is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.columns import money_sum
from spendlens.sources import uploads as up
from spendlens.streaming.events import new_attempt, read_batches

LINES = "upload_id bigint, line_no int, line string"
KEPT = "upload_id bigint, line_no int, customer_id string, category string, amount double, txn_ts timestamp_ntz, txn_date date"
REJECTS = "upload_id bigint, line_no int, reason string, line string"
SPANS = (7, 30, 365)


def _stored(spark: SparkSession, root: str, kind: str, schema: str, upto: int | None = None) -> DataFrame:
    return read_batches(spark, root, kind, f"{schema}, batch_id int", upto=upto)


def follow(source: DataFrame, root: str, **trigger) -> StreamingQuery:
    """Validate the lines of ``source`` as they arrive and keep the results under ``root``.

    The query stops when it has read what is there, unless ``trigger`` says otherwise;
    the next one goes on after it.
    """

    def add(batch: DataFrame, number: int) -> None:
        spark, attempt = batch.sparkSession, new_attempt(number)
        batch.select(F.col("upload_id"), F.col("line_no").cast("int"), "line").write.parquet(f"{root}/lines/{attempt}")
        known = _stored(spark, root, "lines", LINES, number)
        headers = known.where("line_no = 0")
        came = headers.select("upload_id", F.col("batch_id").alias("header_batch"))
        ready = known.join(came, "upload_id").where(F.greatest("batch_id", "header_batch") == number)
        records = up.classify_records(ready.select("upload_id", "line_no", "line"), up.header_mapping(headers)).persist()
        try:
            kept = records.where("reason is null").withColumn("txn_date", F.to_date("txn_ts"))
            kept.select("upload_id", "line_no", "customer_id", "category", "amount", "txn_ts", "txn_date").write.parquet(f"{root}/kept/{attempt}")
            records.where("reason is not null").select("upload_id", "line_no", "reason", "line").write.parquet(f"{root}/rejects/{attempt}")
        finally:
            records.unpersist()

    stream = source.writeStream.foreachBatch(add).option("checkpointLocation", f"{root}/checkpoint")
    return stream.trigger(**(trigger or {"availableNow": True})).start()


def kept_rows(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "kept", KEPT).drop("batch_id")


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "rejects", REJECTS).drop("batch_id")


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per upload whose header has come: lines read, kept and rejected by reason."""
    return up.load_report(_stored(spark, root, "lines", LINES).drop("batch_id"))


def rolling_spend(rows: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Per upload, customer and category: spend of the last days up to the upload's latest date."""
    days = rows.groupBy("upload_id", "customer_id", "category", "txn_date").agg(money_sum("amount").alias("amount"), F.count("*").alias("n"))
    days = days.join(days.groupBy("upload_id").agg(F.max("txn_date").alias("as_of")), "upload_id")
    spent = lambda n: money_sum(F.when(F.datediff("as_of", "txn_date") < n, F.col("amount")).otherwise(0.0)).alias(f"spend_{n}d")
    return days.groupBy("upload_id", "customer_id", "category", "as_of").agg(F.sum("n").alias("n_rows"), *map(spent, spans))
