"""Model selection and model serving jobs (seasonal candidates, backtest, configured serving)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import forecast as fc
from spendlens.operators import model_selection as ms
from spendlens.operators import seasonal as ss
from spendlens.plans.common import config, days, stored


def seasonal_select(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.seasonal_select(days(spark, data_dir))


def seasonal_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.seasonal_serve(days(spark, data_dir), config(spark, data_dir))


@stored
def serve_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = days(spark, data_dir)
    cfg = config(spark, data_dir)
    return fc.serve_forecast(txns, cfg, ss.seasonal_serve(txns, cfg))


@stored
def backtest_select(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.backtest_select(days(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served 30-day forecasts made at the latest fold cutoff against the realised holdout spend.

    The ledger is cut at fold 0's cutoff, every configured pair is served with
    its category's model from the rows up to the cutoff, and the forecasts are
    compared per category with the pair spend in the 30-day holdout window
    (pairs with spend but no forecast count with forecast 0).
    """
    from pyspark.sql import functions as F

    from spendlens.functions.columns import money_sum
    from spendlens.operators import backtest as bt

    txns = days(spark, data_dir)
    cfg = config(spark, data_dir)
    f0 = F.broadcast(bt.folds(txns).where(F.col("fold") == 0))
    cut = txns.crossJoin(f0)
    train = cut.where(F.col("txn_date") <= F.col("cutoff")).select(*txns.columns)
    hold = (
        cut.where(F.col("txn_date").between(F.col("actual_start"), F.col("actual_end")))
        .groupBy("customer_id", "category")
        .agg(money_sum("amount").alias("actual"))
    )
    served = (
        fc.serve_forecast(train, cfg, ss.seasonal_serve(train, cfg))
        .where(F.col("horizon_days") == 30)
        .select("customer_id", "category", "model_used", F.col("forecasted_spend").alias("pred"))
    )
    j = served.join(hold.join(cfg.select("category"), "category"), ["customer_id", "category"], "full_outer")
    j = j.join(cfg.select("category", F.col("model").alias("model_cfg")), "category")
    p, a = F.coalesce("pred", F.lit(0.0)), F.coalesce("actual", F.lit(0.0))
    return j.groupBy("category").agg(
        F.first("model_cfg").alias("model_used"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum(p).alias("forecast_total"),
        F.sum(a).alias("actual_total"),
        (100.0 * F.sum(F.abs(p - a)) / F.greatest(F.sum(a), F.lit(1.0))).alias("wape"),
    )
