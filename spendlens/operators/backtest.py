"""Walk-forward backtest: folds, fold actuals, decayed-average error, grid searches.

Fact rows are reduced to (category, day) first; every fold-level computation
then works on at most categories x folds x calendar days rows, independent of
how many transactions the ledger holds.  Grid searches explode a parameter
grid against per-(category, fold) arrays of monthly sums and evaluate the
EWMA with higher-order array functions, so a whole grid is one Spark job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import money_sum
from spendlens.operators.aggregates import category_day

# Date of the ledger export.  Later rows are scheduled payments, not spend so far.
AS_OF = dt.date(2025, 1, 13)
N_FOLDS = 10
HOLDOUT_DAYS = 30


def _cutoff_for(month_start: Column, back: Column | int) -> Column:
    """Day before the last day of the month ``back`` months before ``month_start``."""
    b = back if isinstance(back, Column) else F.lit(back)
    return F.date_sub(F.last_day(F.add_months(month_start, -b)), 1)


def folds(txns: DataFrame, n_folds: int = N_FOLDS, holdout_days: int = HOLDOUT_DAYS, as_of: dt.date = AS_OF) -> DataFrame:
    """Ten monthly-stepped 30-day holdout windows ending before the latest date up to ``as_of``.

    c0 = day before the last day of the month of (max - 30 days); if its window
    would pass the latest date, step back one month.  Fold i steps back i months.
    """
    mx = txns.where(F.col("txn_date") <= F.lit(as_of)).agg(F.max("txn_date").alias("mx"))
    c0 = F.date_sub(F.last_day(F.date_sub("mx", holdout_days)), 1)
    c0 = F.when(F.date_add(c0, holdout_days) > F.col("mx"), _cutoff_for(F.trunc(c0, "MM"), 1)).otherwise(c0)
    return (
        mx.select(F.trunc(c0, "MM").alias("m0"), F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("fold"))
        .select(F.col("fold").cast("int").alias("fold"), _cutoff_for(F.col("m0"), F.col("fold")).alias("cutoff"))
        .select(
            "fold",
            "cutoff",
            F.date_add("cutoff", 1).alias("actual_start"),
            F.date_add("cutoff", holdout_days).alias("actual_end"),
        )
    )


def _cat_day_folds(txns: DataFrame, fold_df: DataFrame | None = None) -> DataFrame:
    f = fold_df if fold_df is not None else folds(txns)
    return category_day(txns).crossJoin(F.broadcast(f))


def fold_actuals(txns: DataFrame, fold_df: DataFrame | None = None) -> DataFrame:
    """Per category and fold: training rows up to the cutoff and holdout-window spend."""
    cd = _cat_day_folds(txns, fold_df)
    in_train = F.col("txn_date") <= F.col("cutoff")
    in_hold = F.col("txn_date").between(F.col("actual_start"), F.col("actual_end"))
    return cd.groupBy("category", "fold").agg(
        F.sum(F.when(in_train, F.col("n_txn")).otherwise(F.lit(0))).cast("long").alias("train_txns"),
        money_sum(F.when(in_hold, F.col("amount")).otherwise(F.lit(0.0))).alias("actual"),
    )


def fold_training_months(txns: DataFrame, fold_df: DataFrame | None = None) -> DataFrame:
    """Per (category, fold): array of (months-ago, monthly sum) of training rows, train count, actual.

    months-ago counts from the latest active training month.
    """
    cd = _cat_day_folds(txns, fold_df)
    act = fold_actuals(txns, fold_df)
    mi = F.year("txn_date") * 12 + F.month("txn_date")
    months = (
        cd.where(F.col("txn_date") <= F.col("cutoff"))
        .groupBy("category", "fold", mi.alias("mi"))
        .agg(money_sum("amount").alias("x"))
        .groupBy("category", "fold")
        .agg(F.max("mi").alias("mx"), F.collect_list(F.struct("mi", "x")).alias("ms"))
        .select(
            "category",
            "fold",
            F.transform("ms", lambda e: F.struct((F.col("mx") - e["mi"]).alias("m"), e["x"].alias("x"))).alias(
                "months"
            ),
        )
    )
    return act.join(months, ["category", "fold"], "left").select(
        "category",
        "fold",
        "train_txns",
        "actual",
        F.coalesce("months", F.array().cast("array<struct<m:int,x:double>>")).alias("months"),
    )


def ewma_of(months: Column, decay: Column) -> Column:
    """Decayed mean over an array of (m, x); 0 for an empty array."""
    acc = F.aggregate(
        months,
        F.struct(F.lit(0.0).alias("num"), F.lit(0.0).alias("den")),
        lambda a, e: F.struct(
            (a["num"] + F.exp(-decay * e["m"]) * e["x"]).alias("num"),
            (a["den"] + F.exp(-decay * e["m"])).alias("den"),
        ),
    )
    return F.when(acc["den"] > 0, acc["num"] / acc["den"]).otherwise(F.lit(0.0))


def wape_agg(pred: Column, actual: Column) -> Column:
    """100 * sum|pred - actual| / max(sum actual, 1)."""
    return 100.0 * F.sum(F.abs(pred - actual)) / F.greatest(F.sum(actual), F.lit(1.0))


def residual_frac_agg(pred: Column, actual: Column) -> Column:
    """Population std over folds of (pred - actual) / max(actual, 1)."""
    return F.stddev_pop((pred - actual) / F.greatest(actual, F.lit(1.0)))


def backtest_wape(txns: DataFrame, config: DataFrame) -> DataFrame:
    """Per configured category: WAPE and residual spread of the category EWMA at its decay."""
    tm = configured_fold_months(txns, config)
    pred = ewma_of(F.col("months"), F.col("decay"))
    return (
        tm.withColumn("pred", pred)
        .groupBy("category", "decay")
        .agg(
            wape_agg(F.col("pred"), F.col("actual")).alias("wape"),
            residual_frac_agg(F.col("pred"), F.col("actual")).alias("residual_frac"),
        )
        .select("category", "decay", "wape", "residual_frac")
    )


def configured_fold_months(txns: DataFrame, config: DataFrame) -> DataFrame:
    """fold_training_months for every configured category and fold (empty training when absent)."""
    f = folds(txns)
    cfg = config.select("category", "decay")
    tm = fold_training_months(txns, f)
    grid = cfg.crossJoin(F.broadcast(f.select("fold")))
    return grid.join(tm, ["category", "fold"], "left").select(
        "category",
        "decay",
        "fold",
        F.coalesce("train_txns", F.lit(0).cast("long")).alias("train_txns"),
        F.coalesce("actual", F.lit(0.0)).alias("actual"),
        F.coalesce("months", F.array().cast("array<struct<m:int,x:double>>")).alias("months"),
    )


def decay_search(txns: DataFrame, lo: float = 0.02, hi: float = 0.6, step: float = 0.001) -> DataFrame:
    """Per category, the grid decay in [lo, hi] minimising the backtest WAPE (ties: smaller decay)."""
    return decay_search_on(fold_training_months(txns), lo, hi, step)


def decay_search_on(tm: DataFrame, lo: float = 0.02, hi: float = 0.6, step: float = 0.001) -> DataFrame:
    """decay_search over precomputed per-(category, fold) training months.

    The grid (a fixed, small frame) is broadcast against one row per
    (category, fold, month); the weighted sums then run as ordinary
    code-generated aggregations.
    """
    n = int(round((hi - lo) / step))
    grid = tm.sparkSession.range(n + 1).select(F.round(F.lit(lo) + F.col("id") * F.lit(step), 6).alias("decay"))
    months = tm.select("category", "fold", "actual", F.explode_outer("months").alias("e"))
    rows = months.crossJoin(F.broadcast(grid))
    w = F.exp(-F.col("decay") * F.col("e.m"))
    per_fold = rows.groupBy("category", "fold", "decay").agg(
        F.sum(w * F.col("e.x")).alias("num"), F.sum(w).alias("den"), F.max("actual").alias("actual")
    )
    pred = F.when(F.col("den") > 0, F.col("num") / F.col("den")).otherwise(F.lit(0.0))
    scores = per_fold.withColumn("pred", pred).groupBy("category", "decay").agg(
        wape_agg(F.col("pred"), F.col("actual")).alias("wape")
    )
    best = scores.groupBy("category").agg(F.min(F.struct("wape", "decay")).alias("b"))
    return best.select("category", F.col("b.decay").alias("decay"), F.col("b.wape").alias("wape"))


def shrink_scores(tm_with_decay: DataFrame, k_lo: int = 1, k_hi: int = 500) -> DataFrame:
    """WAPE of s*e1 + (1-s)*e2, s = n/(n+k), for every integer k in [k_lo, k_hi], per category."""
    e = tm_with_decay.withColumn("e1", ewma_of(F.col("months"), F.col("decay"))).withColumn(
        "e2", ewma_of(F.col("months"), F.col("decay") / 2)
    )
    g = e.select("category", "fold", "train_txns", "actual", "e1", "e2", F.explode(F.sequence(F.lit(k_lo), F.lit(k_hi))).alias("k"))
    s = F.col("train_txns") / (F.col("train_txns") + F.col("k"))
    pred = s * F.col("e1") + (1 - s) * F.col("e2")
    return g.withColumn("pred", pred).groupBy("category", "k").agg(wape_agg(F.col("pred"), F.col("actual")).alias("wape"))


def shrink_search(txns: DataFrame, config: DataFrame) -> DataFrame:
    """Per configured category (its stored decay): integer k in [1, 500] with the lowest WAPE."""
    tm = configured_fold_months(txns, config)
    best = shrink_scores(tm).groupBy("category").agg(F.min(F.struct("wape", "k")).alias("b"))
    return best.select("category", F.col("b.k").cast("double").alias("shrink_k"), F.col("b.wape").alias("wape"))
