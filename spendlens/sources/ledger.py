"""Clean the wide transaction ledger into canonical rows.

Canonical columns: customer_id, category (trimmed, case kept), amount (double),
txn_ts (timestamp) and txn_date (its calendar date).  A row is dropped, and
counted under the first failing check, when

1. bad_key: customer_id or category is null or empty after trimming,
2. bad_amount: total_spent is null or NaN,
3. bad_date: transaction_date is null,
4. non_positive: total_spent <= 0.

Exact repeats are kept: the ledger has no transaction id, so two equal rows
are two purchases as far as the jobs can tell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import stripped

CANONICAL_COLUMNS = ["customer_id", "category", "amount", "txn_ts", "txn_date"]


def _trimmed(name: str) -> Column:
    return stripped(F.col(name))


def _drop_reason(customer: Column, category: Column, amount: Column, ts: Column) -> Column:
    bad_key = customer.isNull() | (customer == "") | category.isNull() | (category == "")
    bad_amount = amount.isNull() | F.isnan(amount)
    return (
        F.when(bad_key, F.lit("bad_key"))
        .when(bad_amount, F.lit("bad_amount"))
        .when(ts.isNull(), F.lit("bad_date"))
        .when(amount <= 0, F.lit("non_positive"))
    )


def classified(raw: DataFrame) -> DataFrame:
    """All rows in canonical form, with the first failing check as ``drop_reason`` (null: kept)."""
    customer = _trimmed("customer_id")
    category = _trimmed("category")
    amount = F.col("total_spent").cast("double")
    ts = F.col("transaction_date").cast("timestamp_ntz")
    return raw.select(
        customer.alias("customer_id"),
        category.alias("category"),
        amount.alias("amount"),
        ts.alias("txn_ts"),
        _drop_reason(customer, category, amount, ts).alias("drop_reason"),
    )


def clean_ledger(raw: DataFrame) -> DataFrame:
    """Canonical rows of the ledger that pass every check (same multiplicity).

    The checks are written as a plain conjunction on the source columns so the
    null and sign tests reach the Parquet reader as pushed filters.
    """
    amount = F.col("total_spent").cast("double")
    keep = (
        F.col("customer_id").isNotNull()
        & F.col("category").isNotNull()
        & F.col("total_spent").isNotNull()
        & F.col("transaction_date").isNotNull()
        & (F.col("total_spent") > 0)
        & ~F.isnan(amount)
        & (_trimmed("customer_id") != "")
        & (_trimmed("category") != "")
    )
    return (
        raw.where(keep)
        .select(
            _trimmed("customer_id").alias("customer_id"),
            _trimmed("category").alias("category"),
            amount.alias("amount"),
            F.col("transaction_date").cast("timestamp_ntz").alias("txn_ts"),
        )
        .select(
            "customer_id",
            "category",
            "amount",
            "txn_ts",
            F.to_date("txn_ts").alias("txn_date"),
        )
    )


def ledger_load_report(raw: DataFrame) -> DataFrame:
    """One row: rows read, kept and dropped per reason (each drop counted once)."""
    return count_reasons(classified(raw))


def count_reasons(rows: DataFrame) -> DataFrame:
    """The load report of rows that are classified already."""
    r = F.col("drop_reason")
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows_in"),
        F.count_if(r.isNull()).alias("n_rows_out"),
        F.count_if(r == "bad_key").alias("n_bad_key"),
        F.count_if(r == "bad_amount").alias("n_bad_amount"),
        F.count_if(r == "bad_date").alias("n_bad_date"),
        F.count_if(r == "non_positive").alias("n_non_positive"),
    )
