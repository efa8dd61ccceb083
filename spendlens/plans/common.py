"""Inputs shared by the named jobs, and the run parameters they default to."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators.aggregates import pair_day
from spendlens.operators.backtest import AS_OF as AS_OF
from spendlens.runtime import cut_lineage
from spendlens.sources import tables
from spendlens.sources.ledger import clean_ledger

# Current-window length and target period of the anomaly jobs: a 13-day window
# projected to 31 days.
WINDOW_DAYS = 13
TARGET_DAYS = 31


def stored(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Let ``job`` write its result as a table of its name in the shared folder and return that table."""

    @functools.wraps(job)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return cut_lineage(job(spark, data_dir), job.__name__)

    return run


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean canonical ledger read from ``data_dir``."""
    return clean_ledger(tables.read_ledger(spark, data_dir))


def days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ledger at (customer, category, day) grain with amount and n_txn.

    One scan of the ledger, materialised once into the shared checkpoint folder;
    jobs with many branches read this compact table instead of rescanning the
    facts for each branch.
    """
    return cut_lineage(pair_day(clean(spark, data_dir)), "ledger_days")


def config(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_model_config(spark, data_dir)


# DuckDB form of the clean ledger, shared by the reference SQL of the jobs.
# Amounts are exact decimals so sums do not depend on summation order.
CLEAN_LEDGER_CTE = """
clean AS (
  SELECT trim(customer_id) AS customer_id, trim(category) AS category,
         CAST(total_spent AS DECIMAL(28, 8)) AS amount, CAST(transaction_date AS TIMESTAMP) AS txn_ts,
         CAST(transaction_date AS DATE) AS txn_date
  FROM ledger
  WHERE trim(customer_id) <> '' AND trim(category) <> ''
    AND total_spent IS NOT NULL AND NOT isnan(total_spent)
    AND transaction_date IS NOT NULL AND total_spent > 0
)"""


def with_clean(sql: str) -> str:
    """Prefix ``sql`` (which may start with further CTEs after a comma) with the clean-ledger CTE."""
    return "WITH " + CLEAN_LEDGER_CTE + sql
