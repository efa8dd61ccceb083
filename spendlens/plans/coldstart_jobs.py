"""Jobs over uploaded files: on their own, or against the ledger's customers as reference population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import coldstart as cs
from spendlens.plans.common import AS_OF, config, days, stored
from spendlens.runtime import cut_lineage, run_dir
from spendlens.sources import tables
from spendlens.sources.uploads import ingest_uploads


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(ingest_uploads(tables.read_upload_lines(spark, data_dir)), "upload_rows")


def _reference(spark: SparkSession, data_dir: str) -> cs.Reference:
    """The ledger's population, stored so that later uploads can be compared with it too."""
    folder = run_dir(spark, "reference")
    cs.Reference.of(days(spark, data_dir), config(spark, data_dir), AS_OF).write(folder)
    return cs.Reference.read(spark, folder)


def cf_neighbors_coldstart(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.neighbors_coldstart(_reference(spark, data_dir), _uploads(spark, data_dir), config(spark, data_dir))


def budget_caps_coldstart(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.budget_caps_coldstart(_reference(spark, data_dir), _uploads(spark, data_dir), config(spark, data_dir))


def health_scores_coldstart(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.health_scores_coldstart(_reference(spark, data_dir), _uploads(spark, data_dir), config(spark, data_dir))


def category_percentile_coldstart(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.category_percentile_coldstart(_reference(spark, data_dir), _uploads(spark, data_dir))


@stored
def upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the app shows for each customer of an upload, compared with the stored reference population."""
    return cs.upload_report(_reference(spark, data_dir), _uploads(spark, data_dir), config(spark, data_dir))


def upload_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts from each upload's last 30, 90 and 365 days and from all of them."""
    return cs.upload_forecasts(_uploads(spark, data_dir), config(spark, data_dir))


@stored
def upload_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overspending in each upload's latest days."""
    uploads = _uploads(spark, data_dir)
    caps = cut_lineage(cs.budget_caps_coldstart(_reference(spark, data_dir), uploads, config(spark, data_dir)), "caps")
    return cs.upload_alerts(uploads, caps)
