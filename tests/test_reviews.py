"""Uploads on their own, imports by path, stored results and the fold dates."""

import datetime as dt

import numpy as np
import pytest

from spendlens.operators import backtest, coldstart
from spendlens.plans import review_jobs
from spendlens.sources import csv_files, tables
from spendlens.sources.ledger import clean_ledger, ledger_load_report
from tests.helpers import assert_same_rows

UPLOAD = "upload_id long, customer_id string, category string, amount double, txn_date date"


def _upload(number, n_days, start=dt.date(2024, 1, 1), customers=("a", "b")):
    """Made-up upload: each customer buys something every third day."""
    return [(number, c, ("Fuel", "Groceries")[d % 2], 5.0 + (d * 7 + i) % 11, start + dt.timedelta(days=d)) for i, c in enumerate(customers) for d in range(0, n_days, 3)]


def test_folds_ignore_scheduled_payments(spark):
    rows = spark.createDataFrame([(dt.date(2025, 1, 13),), (dt.date(2025, 3, 24),)], "txn_date date")
    folds = [tuple(r) for r in backtest.folds(rows).orderBy("fold").collect()]
    assert folds[0] == (0, dt.date(2024, 11, 29), dt.date(2024, 11, 30), dt.date(2024, 12, 29))
    assert folds[9] == (9, dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 29))


def test_upload_forecasts_belong_to_one_upload_and_span(spark, small_dir):
    config = tables.read_model_config(spark, small_dir)
    make = lambda rows: coldstart.upload_forecasts(spark.createDataFrame(rows, UPLOAD), config)
    short, long = _upload(1, 28), _upload(2, 200, customers=("a", "x\x1fy"))
    together = make(short + long).collect()
    assert_same_rows([r for r in together if r.upload_id == 2], make(long).collect(), together[0].__fields__)
    by_span = {}
    for r in together:
        if r.upload_id == 1:
            by_span.setdefault(r.window_days, set()).add(tuple(r)[2:])
    assert by_span.keys() == {0, 30, 90, 365} and len({frozenset(rows) for rows in by_span.values()}) == 1
    assert {r.customer_id for r in together} == {"a", "b", "x\x1fy"}
    fuel = {r.window_days: r.forecasted_spend for r in together if (r.upload_id, r.customer_id, r.category, r.horizon_days) == (2, "a", "Fuel", 30)}
    assert fuel[30] != fuel[0]


def test_upload_alerts_need_history(spark):
    before = _upload(1, 300)
    spree = [(1, "a", "Fuel", 900.0, dt.date(2024, 11, 5))]
    new = [(2, "c", "Fuel", 900.0, dt.date(2024, 11, 5))]
    caps = spark.createDataFrame([(1, "a", "Fuel", 50.0), (2, "c", "Fuel", 50.0)], "upload_id long, customer_id string, category string, recommended_budget_cap double")
    alerts = coldstart.upload_alerts(spark.createDataFrame(before + spree + new, UPLOAD), caps).collect()
    assert [(r.upload_id, r.customer_id, r.severity, r.triggers) for r in alerts] == [(1, "a", "high", ["z_score", "pace_overage"])]  # under 10 pairs: no forest
    assert alerts[0].window_spend == alerts[0].projected_spend


def test_import_keeps_records_that_span_lines(spark, tmp_path, odd_dir):
    raw = tables.read_ledger(spark, odd_dir)
    csv_files.write_wide(raw, str(tmp_path / "csv"))
    report = csv_files.import_ledger(spark, str(tmp_path / "csv"), str(tmp_path / "out")).first()
    assert tuple(report)[:-1] == tuple(ledger_load_report(raw).first())
    assert report.column_mapping["total_spent"] == "Total Spent"
    rows = csv_files.imported_rows(spark, str(tmp_path / "out"))
    assert_same_rows(rows.collect(), clean_ledger(raw).select(rows.columns).collect(), rows.columns)
    # made-up file: other order and names, a note over two lines
    (tmp_path / "a.csv").write_text('note,POSTED date, Amt ,user id,Type\n"two\nlines, ""quoted""",2024-01-02,3.5,007,Fuel\n,,x,,\n')
    report = csv_files.import_ledger(spark, str(tmp_path / "a.csv"), str(tmp_path / "b")).first()
    assert (report.n_rows_in, report.n_rows_out, report.n_bad_key) == (2, 1, 1)
    assert csv_files.imported_rows(spark, str(tmp_path / "b")).first().customer_id == "007"
    (tmp_path / "c.csv").write_text("user,type,date\na,b,2024-01-01\n")
    with pytest.raises(csv_files.SchemaMappingError, match="total_spent"):
        csv_files.import_ledger(spark, str(tmp_path / "c.csv"), str(tmp_path / "d"))


def test_published_tables_are_read_once_complete(spark, tmp_path):
    folder = str(tmp_path / "table")
    read = lambda: [tuple(r) for r in tables.read_published(spark, folder, "a long, b string").collect()]
    assert read() == []
    tables.publish(spark.createDataFrame([(1,)], "a int"), folder)
    assert read() == [(1, None)]
    tables.publish(spark.createDataFrame([("x", 2)], "b string, a int"), folder)
    (tmp_path / "table" / "version=99999999999999999999-broken").mkdir()
    assert read() == [(2, "x")]


def test_questions_keep_their_row_without_answers(spark, tmp_path):
    asked = spark.createDataFrame([(1, "a", "Fuel"), (2, "a", "Fuel"), (3, "z", "fuel")], "request_id long, customer_id string, category string")
    summary = spark.createDataFrame([("a", "Fuel", 10.0, 5.0, 2)], review_jobs.ANSWERS["summary"])
    tables.publish(summary, str(tmp_path / "summary"))
    rows = {r.request_id: r for r in review_jobs.answers(asked, str(tmp_path)).collect()}
    assert len(rows) == 3 and tuple(rows[1])[1:] == tuple(rows[2])[1:]
    assert (rows[1].total_spend, rows[1].n_alerts, rows[3].total_spend, rows[3].score) == (10.0, 0, None, None)
