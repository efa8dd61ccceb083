"""Shared aggregates over the clean ledger.

Fact rows are always reduced first to (customer, category, day) or
(customer, category, month) with map-side partial aggregation, so a hot
account spreads over many day keys before any shuffle and later windows see
at most one row per pair and calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import ESSENTIAL_CATEGORIES, day_index, month_index, month_start, money_sum, money_window_sum

PAIR = ["customer_id", "category"]


def dated_between(df: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """Rows with lo <= txn_date <= hi (either bound optional).

    When the frame still carries the source timestamp (txn_ts) the bounds are
    also stated on it, so they reach the Parquet scan as pushed filters (and
    prune date partitions of a partitioned ledger).
    """
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("txn_date") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("txn_date") <= F.lit(hi))
    if "txn_ts" in df.columns:
        if lo is not None:
            cond = cond & (F.col("txn_ts") >= F.lit(dt.datetime.combine(lo, dt.time())).cast("timestamp_ntz"))
        if hi is not None:
            nxt = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())
            cond = cond & (F.col("txn_ts") < F.lit(nxt).cast("timestamp_ntz"))
    return df.where(cond)


def txn_count(df: DataFrame) -> F.Column:
    """Transactions behind the rows: sum of n_txn on day-grain input, else one per row."""
    return F.sum("n_txn") if "n_txn" in df.columns else F.count(F.lit(1))


def pair_day(txns: DataFrame) -> DataFrame:
    """(customer_id, category, txn_date) -> amount, n_txn.

    Input that already carries n_txn is taken to be at this grain and is
    passed through, so operators accept the clean rows or the day grain alike.
    """
    if "n_txn" in txns.columns:
        return txns.select(*PAIR, "txn_date", "amount", "n_txn")
    return txns.groupBy(*PAIR, "txn_date").agg(money_sum("amount").alias("amount"), F.count(F.lit(1)).alias("n_txn"))


def category_day(txns: DataFrame) -> DataFrame:
    """(category, txn_date) -> amount, n_txn."""
    return txns.groupBy("category", "txn_date").agg(money_sum("amount").alias("amount"), txn_count(txns).alias("n_txn"))


def months_from_days(days: DataFrame, keys: list[str] = PAIR) -> DataFrame:
    """Active monthly sums from per-day sums (same result as monthly_spend on the rows)."""
    return days.groupBy(*keys, month_start(F.col("txn_date")).alias("month")).agg(
        money_sum("amount").alias("monthly_spend"), F.sum("n_txn").alias("n_txn")
    )


def monthly_spend(txns: DataFrame) -> DataFrame:
    """Spend per pair and calendar month, active months only."""
    return txns.groupBy(*PAIR, month_start(F.col("txn_date")).alias("month")).agg(
        money_sum("amount").alias("monthly_spend"), txn_count(txns).alias("n_txn")
    )


def category_totals(txns: DataFrame) -> DataFrame:
    return txns.groupBy(*PAIR).agg(money_sum("amount").alias("total_spend"))


def max_30d_spend(days: DataFrame, keys: list[str] = PAIR) -> DataFrame:
    """Largest 30-calendar-day sum per key, from per-day sums.

    Every amount is positive, so the best window always ends on a spend day and
    the rolling sum over spend days is enough (no zero-filled calendar).
    """
    w = Window.partitionBy(*keys).orderBy("day_no").rangeBetween(-29, 0)
    return (
        days.withColumn("day_no", day_index(F.col("txn_date")))
        .withColumn("roll30", money_window_sum("amount", w))
        .groupBy(*keys)
        .agg(F.max("roll30").alias("max_30d_spend"))
    )


def baseline_summary(txns: DataFrame) -> DataFrame:
    """Per pair: total, average transaction, count and largest 30-day spend."""
    w = Window.partitionBy(*PAIR).orderBy("day_no").rangeBetween(-29, 0)
    return (
        pair_day(txns)
        .withColumn("day_no", day_index(F.col("txn_date")))
        .withColumn("roll30", money_window_sum("amount", w))
        .groupBy(*PAIR)
        .agg(
            money_sum("amount").alias("total_spend"),
            F.sum("n_txn").alias("num_transactions"),
            F.max("roll30").alias("max_30d_spend"),
        )
        .select(
            *PAIR,
            "total_spend",
            (F.col("total_spend") / F.col("num_transactions")).alias("avg_per_transaction"),
            "num_transactions",
            "max_30d_spend",
        )
    )


def history_months(txns: DataFrame, as_of: dt.date | None = None, window_days: int = 0) -> DataFrame:
    """Active monthly sums of rows dated before the current window [as_of - (w-1), as_of], or of all rows."""
    if as_of is None:
        return monthly_spend(txns)
    start = as_of - dt.timedelta(days=window_days - 1)
    return monthly_spend(dated_between(txns, hi=start - dt.timedelta(days=1)))


def hist_stats(txns: DataFrame, as_of: dt.date | None = None, window_days: int = 0) -> DataFrame:
    """Mean, sample std (0.3 x mean for one month), median, count and CV of history months."""
    m = history_months(txns, as_of, window_days)
    out = m.groupBy(*PAIR).agg(
        F.avg("monthly_spend").alias("hist_mean"),
        F.stddev_samp("monthly_spend").alias("std"),
        F.median("monthly_spend").alias("hist_median"),
        F.count(F.lit(1)).alias("n_months"),
    )
    std = F.when(F.col("n_months") == 1, F.col("hist_mean") * 0.3).otherwise(F.col("std"))
    return out.select(
        *PAIR,
        "hist_mean",
        std.alias("hist_std"),
        "hist_median",
        "n_months",
        (std / F.col("hist_mean")).alias("hist_cv"),
    )


def spend_trend(txns: DataFrame, as_of: dt.date | None = None, window_days: int = 0) -> DataFrame:
    """Least-squares slope of history monthly sums against their 0-based active-month index."""
    m = history_months(txns, as_of, window_days)
    w = Window.partitionBy(*PAIR).orderBy("month")
    return (
        m.withColumn("idx", (F.row_number().over(w) - 1).cast("double"))
        .groupBy(*PAIR)
        .agg(
            F.regr_slope("monthly_spend", "idx").alias("slope"),
            F.count(F.lit(1)).alias("n_months"),
        )
        .select(
            *PAIR,
            F.when(F.col("n_months") < 2, F.lit(0.0)).otherwise(F.coalesce("slope", F.lit(0.0))).alias("trend"),
            "n_months",
        )
    )


def pair_profile(txns: DataFrame) -> DataFrame:
    """Per pair: count, mean and sample std of amounts; annual count = n / 2 (needs row-level input)."""
    out = txns.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.avg("amount").alias("mean_amount"),
        F.stddev_samp("amount").alias("std"),
    )
    return out.select(
        *PAIR,
        "n_txn",
        "mean_amount",
        F.when(F.col("n_txn") == 1, F.col("mean_amount") * 0.3).otherwise(F.col("std")).alias("std_amount"),
        (F.col("n_txn") / 2.0).alias("annual_count"),
    )


def spend_summary(baseline: DataFrame) -> DataFrame:
    """Per customer from baseline_summary: total, unweighted mean of category averages, weighted mean, count."""
    return baseline.groupBy("customer_id").agg(
        money_sum("total_spend").alias("total_spend"),
        F.avg("avg_per_transaction").alias("avg_per_transaction"),
        (money_sum("total_spend") / F.sum("num_transactions")).alias("weighted_avg"),
        F.sum("num_transactions").alias("num_transactions"),
    )


def portfolio_cv(txns: DataFrame) -> DataFrame:
    """Coefficient of variation of all-customer monthly totals (active months)."""
    months = txns.groupBy(month_start(F.col("txn_date")).alias("month")).agg(money_sum("amount").alias("total"))
    return months.agg(
        F.count(F.lit(1)).alias("n_months"),
        F.avg("total").alias("mean_monthly"),
        F.stddev_samp("total").alias("std_monthly"),
    ).select(
        "n_months",
        "mean_monthly",
        "std_monthly",
        F.when(F.col("n_months") >= 2, F.col("std_monthly") / F.col("mean_monthly")).alias("cv"),
    )


def date_span(txns: DataFrame) -> DataFrame:
    """Earliest and latest date, span in days and the anomaly window min(30, max(span + 1, 1))."""
    return txns.agg(F.min("txn_date").alias("min_date"), F.max("txn_date").alias("max_date")).select(
        "min_date",
        "max_date",
        F.datediff("max_date", "min_date").alias("span_days"),
        F.least(F.lit(30), F.greatest(F.datediff("max_date", "min_date") + 1, F.lit(1))).alias("window_days"),
    )


def counts_by_year(txns: DataFrame) -> DataFrame:
    return txns.groupBy(F.year("txn_date").alias("year")).agg(
        txn_count(txns).alias("n_txn"),
        money_sum("amount").alias("total_spend"),
        F.countDistinct("customer_id").alias("n_customers"),
    )


def counts_by_category(txns: DataFrame) -> DataFrame:
    return txns.groupBy("category").agg(
        txn_count(txns).alias("n_txn"),
        money_sum("amount").alias("total_spend"),
        F.countDistinct("customer_id").alias("n_customers"),
    )


def distinct_customers(txns: DataFrame) -> DataFrame:
    return txns.groupBy("customer_id").agg(txn_count(txns).alias("n_transactions"))


def distinct_categories(txns: DataFrame) -> DataFrame:
    return txns.groupBy("category").agg(F.countDistinct("customer_id").alias("n_customers"))


def distinct_customers_approx(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers (relative std error ``rsd``)."""
    return txns.agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def latest_date(txns: DataFrame) -> DataFrame:
    """One-row frame holding the latest txn_date (joined back as a one-row broadcast)."""
    return txns.agg(F.max("txn_date").alias("max_date"))


def trailing_window(txns: DataFrame, n_days: int) -> DataFrame:
    """Rows with txn_date >= latest date - (n_days - 1)."""
    mx = latest_date(txns)
    return (
        txns.crossJoin(F.broadcast(mx))
        .where(F.col("txn_date") >= F.date_sub("max_date", n_days - 1))
        .select("customer_id", "category", "amount", "txn_date")
    )


def essentials_spend(txns: DataFrame, as_of: dt.date, essentials=ESSENTIAL_CATEGORIES) -> DataFrame:
    """Per customer, essential-category spend, total spend and their ratio (rows up to as_of)."""
    t = dated_between(txns, hi=as_of)
    ess = F.when(F.col("category").isin(*essentials), F.col("amount")).otherwise(F.lit(0.0))
    return (
        t.groupBy("customer_id")
        .agg(money_sum(ess).alias("essentials_spend"), money_sum("amount").alias("total_spend"))
        .withColumn("essentials_ratio", F.col("essentials_spend") / F.col("total_spend"))
    )


def top_categories(totals: DataFrame, k: int = 3) -> DataFrame:
    """Per customer, the k largest categories by total (ties by category ascending)."""
    w = Window.partitionBy("customer_id").orderBy(F.desc("total_spend"), F.asc("category"))
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("customer_id", "rank", "category", "total_spend")
    )


def rolling_sums(days: DataFrame, as_of: dt.date, spans=(7, 30, 365), amount_col: str = "amount") -> DataFrame:
    """Per pair, spend dated on or after as_of - (N - 1) for each N (no upper bound)."""
    aggs = [
        money_sum(
            F.when(F.col("txn_date") >= F.lit(as_of - dt.timedelta(days=n - 1)), F.col(amount_col)).otherwise(
                F.lit(0.0)
            )
        ).alias(f"spend_{n}d")
        for n in spans
    ]
    return days.groupBy(*PAIR).agg(*aggs)


def winsorize_by_category(txns: DataFrame, caps: DataFrame) -> DataFrame:
    """Cap each amount at its category's amount_cap (exact category match); flag capped rows."""
    c = caps.select("category", "amount_cap")
    j = txns.join(c, "category", "left")
    capped = F.coalesce(F.col("amount") > F.col("amount_cap"), F.lit(False))
    return j.select(
        "customer_id",
        "category",
        F.when(capped, F.col("amount_cap")).otherwise(F.col("amount")).alias("amount"),
        "txn_date",
        capped.alias("capped"),
    )
