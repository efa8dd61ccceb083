"""Jobs that publish a table write it to the shared folder and return what was written."""

from __future__ import annotations

import logging

import pytest

from spendlens.plans import forecast_jobs, insight_jobs, ledger_jobs, model_jobs, pipeline, similarity_jobs, upload_jobs
from spendlens.runtime import shared_dir


@pytest.mark.parametrize(
    "job",
    [
        ledger_jobs.normalize_ledger,
        forecast_jobs.serve_baseline,
        similarity_jobs.budget_caps,
        upload_jobs.load_report,
        model_jobs.backtest_select,
        model_jobs.serve_forecast,
        insight_jobs.health_scores,
        insight_jobs.peer_nested,
        pipeline.customer_view_job,
    ],
    ids=lambda job: job.__name__,
)
def test_table_is_written(spark, small_dir, job):
    out = job(spark, small_dir)
    files = out.inputFiles()
    folder = f"{shared_dir(spark).removeprefix('file:')}/spendlens/{job.__name__}/"
    assert files and all(folder in f for f in files)
    assert out.count() > 0


def test_pace_projection_reads_only_its_window(spark, small_dir):
    shown = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # plans name all filters
    try:
        plan = insight_jobs.pace_projection(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", shown)
    filters = plan[plan.index("PushedFilters") :]
    assert "GreaterThanOrEqual(transaction_date" in filters and "LessThan(transaction_date" in filters
