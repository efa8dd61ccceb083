"""Full walk-forward model selection per category, all categories in one job.

Per category: tune the decay on the fold grid, tune the shrinkage with that
decay, score baseline, hierarchical, the seasonal candidate chosen per fold
and an inverse-error ensemble over the same ten folds, and pick the lowest
WAPE (first of baseline, hierarchical, sarimax, ensemble on ties).  The output
has the shape of the stored forecast configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators import backtest as bt
from spendlens.operators import seasonal as ss

MODELS = ["baseline", "hierarchical", "sarimax", "ensemble"]


def backtest_select(txns: DataFrame) -> DataFrame:
    f = bt.folds(txns)
    tm = bt.fold_training_months(txns, f)
    decay = bt.decay_search_on(tm).select("category", "decay")
    tmd = tm.join(decay, "category")
    shrink = (
        bt.shrink_scores(tmd)
        .groupBy("category")
        .agg(F.min(F.struct("wape", "k")).alias("b"))
        .select("category", F.col("b.k").cast("double").alias("shrink_k"))
    )
    seas = ss.seasonal_select(txns, f).select("category", "fold", "model_name", "forecast_30d")
    rows = (
        tmd.join(shrink, "category")
        .join(seas, ["category", "fold"], "left")
        .withColumn("p_baseline", bt.ewma_of(F.col("months"), F.col("decay")))
        .withColumn("pooled", bt.ewma_of(F.col("months"), F.col("decay") / 2))
        .withColumn("s", F.col("train_txns") / (F.col("train_txns") + F.col("shrink_k")))
        .withColumn("p_hierarchical", F.col("s") * F.col("p_baseline") + (1 - F.col("s")) * F.col("pooled"))
        .withColumn("p_sarimax", F.coalesce("forecast_30d", F.lit(0.0)))
        .withColumn("model_name", F.coalesce("model_name", F.lit(ss.NAIVE)))
    )
    comp = rows.groupBy("category").agg(
        *[bt.wape_agg(F.col(f"p_{m}"), F.col("actual")).alias(f"wape_{m}") for m in MODELS[:3]]
    )
    inv = {m: 1.0 / F.greatest(F.col(f"wape_{m}"), F.lit(1.0)) for m in MODELS[:3]}
    tot = inv["baseline"] + inv["hierarchical"] + inv["sarimax"]
    weights = comp.select(
        "category", *[(inv[m] / tot).alias(f"w_{m}") for m in MODELS[:3]], *[f"wape_{m}" for m in MODELS[:3]]
    )
    rows = rows.join(weights, "category").withColumn(
        "p_ensemble",
        F.col("w_baseline") * F.col("p_baseline")
        + F.col("w_hierarchical") * F.col("p_hierarchical")
        + F.col("w_sarimax") * F.col("p_sarimax"),
    )
    per_cat = rows.groupBy("category").agg(
        bt.wape_agg(F.col("p_ensemble"), F.col("actual")).alias("wape_ensemble"),
        *[bt.residual_frac_agg(F.col(f"p_{m}"), F.col("actual")).alias(f"r_{m}") for m in MODELS],
        F.count(F.lit(1)).alias("n_folds"),
    )
    mode = (
        rows.groupBy("category", "model_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("r", F.row_number().over(Window.partitionBy("category").orderBy(F.desc("n"), "model_name")))
        .where(F.col("r") == 1)
        .select("category", F.col("model_name").alias("sarimax_cfg_name"))
    )
    j = weights.join(per_cat, "category").join(decay, "category").join(shrink, "category").join(mode, "category")
    best = F.least(*[F.col(f"wape_{m}") for m in MODELS])
    winner = F.coalesce(*[F.when(F.col(f"wape_{m}") == best, F.lit(m)) for m in MODELS])
    j = j.withColumn("model", winner)
    resid = F.coalesce(*[F.when(F.col("model") == m, F.col(f"r_{m}")) for m in MODELS])
    resid = F.when(F.col("n_folds") <= 1, F.lit(0.3)).otherwise(resid)
    weights_map = F.when(
        F.col("model") == "ensemble",
        F.create_map(
            F.lit("baseline"), F.col("w_baseline"),
            F.lit("hierarchical"), F.col("w_hierarchical"),
            F.lit("sarimax"), F.col("w_sarimax"),
        ),
    )
    return j.select(
        "category",
        "model",
        "decay",
        "shrink_k",
        "sarimax_cfg_name",
        resid.alias("residual_std_frac"),
        "wape_baseline",
        "wape_hierarchical",
        "wape_sarimax",
        "wape_ensemble",
        weights_map.alias("ensemble_weights"),
        F.col("n_folds").cast("int").alias("n_folds"),
    )
