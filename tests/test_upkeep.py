"""Results that follow a stream equal a computation over everything, however the stream is cut."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from spendlens.operators import aggregates as agg
from spendlens.sources import uploads as up
from spendlens.streaming import upload_stream
from tests.helpers import assert_same_rows

EVENT = "record_id long, partition_no int, offset_no long, arrival_ts timestamp_ntz, payload string"


def _payload(customer, category, amount, date):
    return json.dumps({"customer_id": customer, "category": category, "total_spent": amount, "transaction_date": date})


# made-up events: late, repeated, padded, and two that are rejected
PAYLOADS = [
    _payload("a", "Fuel", 5, "2024-12-30"), _payload("a", "Fuel", 5, "2024-12-30"), _payload(" a ", "Fuel", 2.5, "2024-11-10"),
    _payload("c", "Fuel", 90, "2025-01-10"), _payload("c", "Fuel", "x", "2025-01-10"), _payload(" ", "Fuel", 3, "2025-01-10"),
]


def test_upload_lines_wait_for_their_header(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/upload_lines.parquet")
    source, root = str(tmp_path / "lines"), str(tmp_path / "out")
    part = F.when(F.col("line_no") == 0, 2).otherwise(F.col("line_no") % 2)  # headers come last
    for number in range(3):
        lines.where(part == number).coalesce(1).write.parquet(f"{source}/part={number}")
        upload_stream.follow(spark.readStream.schema(lines.schema).parquet(f"{source}/part=*/*.parquet"), root).awaitTermination()
    for stored, expected in (
        (upload_stream.kept_rows(spark, root), up.ingest_uploads(lines)),
        (upload_stream.rejected_lines(spark, root), up.upload_rejects(lines)),
        (upload_stream.load_report(spark, root), up.load_report(lines)),
    ):
        assert stored.count() > 0
        assert_same_rows(stored.select(expected.columns).collect(), expected.collect(), expected.columns)


def test_rolling_spend_ends_at_the_uploads_latest_date(spark):
    rows = [(1, "a", "Fuel", 1.0, dt.date(2024, 1, 1)), (1, "a", "Fuel", 2.0, dt.date(2024, 1, 25)), (1, "b", "Fuel", 4.0, dt.date(2024, 1, 31)), (2, "a", "Fuel", 8.0, dt.date(2020, 1, 1))]
    table = spark.createDataFrame(rows, "upload_id long, customer_id string, category string, amount double, txn_date date")
    found = {tuple(r)[:2]: tuple(r)[3:] for r in upload_stream.rolling_spend(table).collect()}
    assert found[1, "a"] == (dt.date(2024, 1, 31), 2, 2.0, 2.0, 3.0)
    assert found[1, "b"][2:] == (4.0, 4.0, 4.0) and found[2, "a"][0] == dt.date(2020, 1, 1)
