"""Upload ingestion checked against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendlens.runtime import run_dir
from spendlens.sources import csv_files
from spendlens.sources import uploads as up

ALIASES = [up.CUSTOMER_ALIASES, up.CATEGORY_ALIASES, up.AMOUNT_ALIASES, up.DATE_ALIASES]
NAMES = ["customer_id", "category", "total_spent", "transaction_date"]


def _fields(line):
    return next(csv.reader([line])) if line != "" else [""]


def _map(header):
    names = [re.sub("[^a-z0-9]", "", h.lower()) for h in _fields(header)]
    pos = []
    for aliases in ALIASES:
        p = None
        for a in aliases:
            if a in names:
                p = names.index(a)
                break
        pos.append(p)
    missing = [n for n, p in zip(NAMES, pos) if p is None]
    return len(names), pos, (f"missing column: {missing[0]}" if missing else None)


def _date(text):
    for shape, fmt in [
        (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
        (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y"),
        (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
    ]:
        if re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def _expected(pdf):
    kept, rejected = {}, {}
    for uid, g in pdf.groupby("upload_id"):
        g = g.sort_values("line_no")
        n, pos, err = _map(g[g.line_no == 0].line.iloc[0])
        if err:
            continue
        for ln, line in zip(g.line_no, g.line):
            if ln == 0 or line.strip() == "":
                continue
            f = _fields(line)
            key = (uid, ln)
            if len(f) != n:
                rejected[key] = "malformed"
                continue
            c, k, a, d = (f[p].strip(" ") for p in pos)
            if c == "" or k == "":
                rejected[key] = "bad_key"
            elif not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", a):
                rejected[key] = "bad_amount"
            elif _date(d) is None:
                rejected[key] = "bad_date"
            elif float(a) <= 0:
                rejected[key] = "non_positive"
            else:
                kept[key] = (c, k, float(a), _date(d))
    return kept, rejected


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_ingest_matches_plain_python(spark, data_root, folder):
    path = f"{data_root}/{folder}/upload_lines.parquet"
    pdf = pd.read_parquet(path)
    kept, rejected = _expected(pdf)
    lines = spark.read.parquet(path)
    got = {(r.upload_id, r.line_no): (r.customer_id, r.category, r.amount, r.txn_ts) for r in up.ingest_uploads(lines).collect()}
    assert got == kept
    got_rej = {(r.upload_id, r.line_no): r.reason for r in up.upload_rejects(lines).collect()}
    assert got_rej == rejected
    rep = up.load_report(lines).collect()
    for r in rep:
        if r.mapping_error is None:
            assert r.n_rows_in == r.n_rows_out + r.n_malformed + r.n_bad_key + r.n_bad_amount + r.n_bad_date + r.n_non_positive


def test_header_mapping_rules(spark):
    # made-up headers for the test
    rows = [
        (1, 0, "User ID,Merchant Category,Transaction Amount,Posted Date"),
        (2, 0, "﻿Customer,Type,Category,Amt,Date"),
        (3, 0, "Account,Category,Memo,Date"),
        (4, 0, 'Date,"Total, Spent",Customer_ID,category'),
    ]
    df = spark.createDataFrame(rows, "upload_id long, line_no int, line string")
    m = {r.upload_id: r for r in up.header_mapping(df).collect()}
    assert (m[1].customer_col, m[1].category_col, m[1].amount_col, m[1].date_col, m[1].error) == (0, 1, 2, 3, None)
    assert m[2].category_col == 2  # 'category' outranks 'type'
    assert m[3].error == "missing column: total_spent"
    assert (m[4].amount_col, m[4].customer_col) == (1, 2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_csv_round_trip_equals_clean_ledger(spark, data_root, folder):
    from spendlens.plans.upload_jobs import ledger_csv_round_trip
    from spendlens.sources.ledger import clean_ledger

    data_dir = f"{data_root}/{folder}"
    got = sorted(tuple(r) for r in ledger_csv_round_trip(spark, data_dir).collect())
    raw = spark.read.parquet(f"{data_dir}/ledger.parquet")
    want = sorted(tuple(r) for r in clean_ledger(raw).select("customer_id", "category", "amount", "txn_date").collect())
    assert got == want


def test_csv_reader_keeps_text_and_reports_missing_columns(spark, tmp_path):
    from spendlens.sources import csv_files

    # made-up file for the test: leading-zero ids and a quoted amount with a comma
    p = tmp_path / "a.csv"
    p.write_text('Posted Date,User ID,Amt,Type\n2024-01-02,007,12.50,Fuel\n01/03/2024,007,"1,200.00",Fuel\n2024-01-04,,3,Fuel\n')
    rows = [tuple(r) for r in csv_files.read_csv_ledger(spark, str(p)).select("customer_id", "category", "amount").collect()]
    assert rows == [("007", "Fuel", 12.5)]
    q = tmp_path / "b.csv"
    q.write_text("Date,User,Memo\n2024-01-02,a,b\n")
    with pytest.raises(csv_files.SchemaMappingError, match="missing column: category"):
        csv_files.read_csv_ledger(spark, str(q))


def test_export_is_cut_into_files_that_tasks_share(spark, monkeypatch):
    """Made-up rows, with a line break inside a field."""
    monkeypatch.setattr(csv_files, "FILE_ROWS", 10)
    names = [name for _, name in csv_files.EXPORT_HEADERS]
    rows = spark.range(35).coalesce(1).select(
        *[F.concat(F.lit(f"{name}\n"), "id").alias(name) for name in names if name not in ("total_spent", "transaction_date")],
        F.lit(2.5).alias("total_spent"), F.lit("2024-05-06").cast("timestamp_ntz").alias("transaction_date"),
    )
    folder = run_dir(spark, "export_test")
    csv_files.write_wide(rows, f"{folder}/export")
    assert len(spark.read.text(f"{folder}/export").inputFiles()) == 4
    report = csv_files.import_ledger(spark, f"{folder}/export", f"{folder}/imported").first()
    assert (report.n_rows_in, report.n_rows_out) == (35, 35)
