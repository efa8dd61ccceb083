"""End-to-end batch build: every table is written, counts agree, point lookups read one customer."""

from __future__ import annotations

from spendlens.plans import pipeline
from spendlens.plans.common import clean


def test_analysis_run_writes_all_tables_and_lookup_works(spark, small_dir):
    summary = {r.table: r for r in pipeline.analysis_run(spark, small_dir).collect()}
    expected = {
        "clean_ledger", "ledger_days", "baseline_summary", "seasonal_forecasts", "forecasts", "cf_features",
        "reference_feature_matrix", "cf_neighbors", "budget_caps", "alerts", "alert_document",
        "reference_health_raw", "health_scores", "peer_benchmarks", "peer_records", "customer_view",
    }
    assert expected <= set(summary)
    n_clean = clean(spark, small_dir).count()
    assert summary["clean_ledger"].n_rows == n_clean
    assert summary["alert_document"].n_rows == 1
    assert summary["customer_view"].n_rows == summary["health_scores"].n_rows
    assert summary["budget_caps"].n_rows == summary["peer_benchmarks"].n_rows
    view_path = summary["customer_view"].path
    some = spark.read.parquet(view_path).select("customer_id").orderBy("customer_id").first().customer_id
    one = pipeline.lookup_customer(spark, view_path, some).collect()
    assert [r.customer_id for r in one] == [some]
    assert one[0].summary and one[0].health is not None


def test_analyze_uploads_reports_every_upload(spark, small_dir):
    summary = {r.table: r for r in pipeline.analyze_uploads(spark, small_dir).collect()}
    assert {"header_mapping", "upload_rows", "load_report", "budget_caps", "health_scores", "peer_benchmarks"} <= set(summary)
    assert summary["load_report"].n_rows == summary["header_mapping"].n_rows
