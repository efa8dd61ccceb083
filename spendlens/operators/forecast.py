"""Decayed-average forecasts, velocity, spend share and forecast serving.

All serving is plain column arithmetic over small aggregates: pair-month sums
give the pair EWMA, pair-day sums give velocity and counts, category-month
sums give the category EWMA; the stored per-category configuration is a tiny
broadcast side.  No Python runs per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import Z_80, clip, day_index, month_index, month_start, money_sum, money_window_sum
from spendlens.operators.aggregates import PAIR, monthly_spend, months_from_days, pair_day

HORIZONS = (7, 30, 365)


def ewma(monthly: DataFrame, keys: list[str], decay: Column | float, value: str = "monthly_spend") -> DataFrame:
    """Exponentially decayed mean of active-month values per key.

    Weight of a month = exp(-decay * m) with m the whole months between it and
    the key's latest active month (gaps count in m; only active months are
    averaged).  ``decay`` may be a column already on ``monthly``.
    """
    d = decay if isinstance(decay, Column) else F.lit(float(decay))
    w = Window.partitionBy(*keys)
    mi = month_index(F.col("month"))
    weighted = monthly.withColumn("m_ago", F.max(mi).over(w) - mi).withColumn("w", F.exp(-d * F.col("m_ago")))
    return weighted.groupBy(*keys).agg(
        (F.sum(F.col("w") * F.col(value)) / F.sum("w")).alias("ewma")
    )


def ewma_forecast(txns: DataFrame, decay: float = 0.1, horizons=HORIZONS) -> DataFrame:
    """Per pair and horizon: decayed monthly average x horizon / 30."""
    e = ewma(monthly_spend(txns), PAIR, decay)
    h = F.explode(F.array(*[F.lit(x) for x in horizons])).alias("horizon_days")
    return e.select(*PAIR, h, "ewma").select(
        *PAIR, "horizon_days", (F.col("ewma") * F.col("horizon_days") / 30.0).alias("forecast")
    )


def _recent_and_prior(age: Column) -> tuple[Column, Column]:
    """Spend of the last 90 days and of the same days a year earlier, by age in days."""
    within = lambda lo, hi: money_sum(F.when(age.between(lo, hi), F.col("amount")).otherwise(F.lit(0.0)))
    return within(0, 89), within(365, 454)


def _velocity(recent: Column, prior: Column) -> Column:
    return F.when(prior <= 0, F.lit(1.0)).otherwise(clip(recent / prior, 0.5, 2.0))


def velocity_from_days(days: DataFrame, keys: list[str], as_of: Column) -> DataFrame:
    """recent = spend with 0 <= as_of - date <= 89; prior = 365..454; velocity clipped to [0.5, 2]."""
    recent, prior = _recent_and_prior(F.datediff(as_of, F.col("txn_date")))
    return days.groupBy(*keys).agg(recent.alias("recent"), prior.alias("prior")).withColumn(
        "velocity", _velocity(F.col("recent"), F.col("prior"))
    )


def velocity_pair_asof(txns: DataFrame) -> DataFrame:
    """Velocity per pair with as_of = the pair's own latest date."""
    days = pair_day(txns).withColumn("as_of", F.max("txn_date").over(Window.partitionBy(*PAIR)))
    v = velocity_from_days(days, PAIR + ["as_of"], F.col("as_of"))
    return v.select(*PAIR, "as_of", "recent", "prior", "velocity")


def velocity_global_asof(txns: DataFrame) -> DataFrame:
    """Velocity per pair with as_of = the latest date of the whole ledger."""
    days = pair_day(txns)
    mx = days.agg(F.max("txn_date").alias("as_of"))
    v = velocity_from_days(days.crossJoin(F.broadcast(mx)), PAIR, F.col("as_of"))
    return v.select(*PAIR, "recent", "prior", "velocity")


def spend_share(txns: DataFrame) -> DataFrame:
    """Pair total over category total."""
    pt = txns.groupBy(*PAIR).agg(money_sum("amount").alias("pair_total"))
    ct = pt.groupBy("category").agg(money_sum("pair_total").alias("category_total"))
    return pt.join(ct, "category").select(
        *PAIR, "pair_total", "category_total", (F.col("pair_total") / F.col("category_total")).alias("share")
    )


def category_ewma(txns: DataFrame, config: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Per configured category and horizon: EWMA at decay and decay/2 (x h/30) and category total."""
    cfg = config.select("category", "decay")
    cm = months_from_days(pair_day(txns), ["category"]).join(cfg, "category")
    e1 = ewma(cm, ["category"], F.col("decay")).withColumnRenamed("ewma", "e1")
    e2 = ewma(cm, ["category"], F.col("decay") / 2).withColumnRenamed("ewma", "e2")
    tot = cm.groupBy("category").agg(money_sum("monthly_spend").alias("cat_total"))
    h = F.explode(F.array(*[F.lit(x) for x in horizons])).alias("horizon_days")
    base = (
        cfg.select("category")
        .join(e1, "category", "left")
        .join(e2, "category", "left")
        .join(tot, "category", "left")
    )
    return base.select("category", h, "e1", "e2", "cat_total").select(
        "category",
        "horizon_days",
        (F.coalesce("e1", F.lit(0.0)) * F.col("horizon_days") / 30.0).alias("cat_ewma"),
        (F.coalesce("e2", F.lit(0.0)) * F.col("horizon_days") / 30.0).alias("pooled_ewma"),
        F.coalesce("cat_total", F.lit(0.0)).alias("cat_total"),
    )


def pair_history(days: DataFrame) -> DataFrame:
    """One row per pair from per-day sums, which are dealt to tasks by pair once.

    Output columns: customer_id, category, pair_total, n_txn, max_30d_spend, velocity
    (own as_of) and months, the active ones as (m_ago, monthly_spend).  If ``days``
    carry a date ``as_of``, velocity_as_of is the velocity up to it.
    """
    rolling = Window.partitionBy(*PAIR).orderBy("day_no").rangeBetween(-29, 0)
    rows = (
        days.withColumn("latest", F.max("txn_date").over(Window.partitionBy(*PAIR)))
        .withColumn("day_no", day_index(F.col("txn_date")))
        .withColumn("roll30", money_window_sum("amount", rolling))
    )
    ends = {"velocity": "latest"} | ({"velocity_as_of": "as_of"} if "as_of" in days.columns else {})
    spent = {}
    for name, end in ends.items():
        spent[f"{name}_recent"], spent[f"{name}_prior"] = _recent_and_prior(F.datediff(end, "txn_date"))
    months = rows.groupBy(*PAIR, "latest", month_start(F.col("txn_date")).alias("month")).agg(
        money_sum("amount").alias("monthly_spend"),
        F.sum("n_txn").alias("n_txn"),
        F.max("roll30").alias("max_30d_spend"),
        *[amount.alias(name) for name, amount in spent.items()],
    )
    m_ago = (month_index(F.col("latest")) - month_index(F.col("month"))).alias("m_ago")
    pairs = months.groupBy(*PAIR).agg(
        money_sum("monthly_spend").alias("pair_total"),
        F.sum("n_txn").alias("n_txn"),
        F.max("max_30d_spend").alias("max_30d_spend"),
        F.sort_array(F.collect_list(F.struct(m_ago, "monthly_spend"))).alias("months"),
        *[money_sum(name).alias(name) for name in spent],
    )
    velocities = [_velocity(F.col(f"{name}_recent"), F.col(f"{name}_prior")).alias(name) for name in ends]
    return pairs.select(*PAIR, "pair_total", "n_txn", "max_30d_spend", *velocities, "months")


def pair_features(txns: DataFrame, config: DataFrame, how: str = "inner") -> DataFrame:
    """Per configured pair: own EWMA (category decay), velocity (own as_of), row count, total.

    Output columns: those of :func:`pair_history`, own_ewma and the configuration columns.
    Input that already is pair history is passed through; a left join keeps all its pairs.
    """
    history = txns if "months" in txns.columns else pair_history(pair_day(txns))
    weight = lambda month: F.exp(-F.col("decay") * month["m_ago"])
    weighted = F.aggregate("months", F.lit(0.0), lambda total, month: total + weight(month) * month["monthly_spend"])
    weights = F.aggregate("months", F.lit(0.0), lambda total, month: total + weight(month))
    return history.join(config, "category", how).withColumn("own_ewma", weighted / weights).drop("months")


def _horizons() -> Column:
    return F.explode(F.array(*[F.lit(x).cast("long") for x in HORIZONS])).alias("horizon_days")


def _band_rows(point: Column, model: Column | str) -> list[Column]:
    band = point * F.col("residual_std_frac") * F.lit(Z_80)
    m = model if isinstance(model, Column) else F.lit(model)
    return [
        F.greatest(F.lit(0.0), point).alias("forecasted_spend"),
        F.greatest(F.lit(0.0), point - band).alias("ci_low"),
        (point + band).alias("ci_high"),
        m.alias("model_used"),
    ]


def serve_baseline(txns: DataFrame, config: DataFrame) -> DataFrame:
    """Own decayed average x horizon/30 x velocity, with an 80% band."""
    p = pair_features(txns, config).select("*", _horizons())
    point = F.col("own_ewma") * F.col("horizon_days") / 30.0 * F.col("velocity")
    return p.select(*PAIR, "horizon_days", *_band_rows(point, "baseline"))


def _hier_inputs(txns: DataFrame, config: DataFrame) -> DataFrame:
    p = pair_features(txns, config).select("*", _horizons())
    cat = category_ewma(txns, config).select("category", "horizon_days", "cat_ewma", "cat_total")
    p = p.join(cat, ["category", "horizon_days"], "left")
    own = F.col("own_ewma") * F.col("horizon_days") / 30.0
    share = F.when(F.col("cat_total") > 0, F.col("pair_total") / F.col("cat_total")).otherwise(F.lit(0.0))
    s = F.col("n_txn") / (F.col("n_txn") + F.col("shrink_k"))
    return p.withColumn("own", own).withColumn("share", share).withColumn("shrink", s)


def serve_hierarchical(txns: DataFrame, config: DataFrame) -> DataFrame:
    """Own average shrunk toward category average x spend share; velocity and band as baseline."""
    p = _hier_inputs(txns, config)
    raw = F.col("shrink") * F.col("own") + (1 - F.col("shrink")) * F.col("cat_ewma") * F.col("share")
    return p.select(*PAIR, "horizon_days", *_band_rows(raw * F.col("velocity"), "hierarchical"))


def serve_forecast(txns: DataFrame, config: DataFrame, seasonal: DataFrame | None = None) -> DataFrame:
    """Serve each category with its configured model.

    baseline: own EWMA; hierarchical: shrunk toward category x share;
    sarimax: the category's seasonal forecast x share (category EWMA x share when
    no seasonal forecast exists); ensemble: weighted blend of the three (the
    sarimax value when weights are missing).  All x velocity, 80% band.
    ``seasonal`` has (category, horizon_days, seasonal_forecast); it is returned
    as ``seasonal_total``.
    """
    p = _hier_inputs(txns, config)
    if seasonal is not None:
        s = seasonal.select("category", F.col("horizon_days").cast("long"), "seasonal_forecast")
        p = p.join(s, ["category", "horizon_days"], "left")
    else:
        p = p.withColumn("seasonal_forecast", F.lit(None).cast("double"))
    base = F.col("own")
    hier = F.col("shrink") * F.col("own") + (1 - F.col("shrink")) * F.col("cat_ewma") * F.col("share")
    sar = F.coalesce(F.col("seasonal_forecast"), F.col("cat_ewma")) * F.col("share")
    wts = F.col("ensemble_weights")
    ens = (
        F.element_at(wts, F.lit("baseline")) * base
        + F.element_at(wts, F.lit("hierarchical")) * hier
        + F.element_at(wts, F.lit("sarimax")) * sar
    )
    raw = (
        F.when(F.col("model") == "baseline", base)
        .when(F.col("model") == "hierarchical", hier)
        .when((F.col("model") == "ensemble") & wts.isNotNull(), ens)
        .otherwise(sar)
    )
    return p.select(*PAIR, "horizon_days", *_band_rows(raw * F.col("velocity"), F.col("model")), F.col("seasonal_forecast").alias("seasonal_total"))


def own_forecast_30d(txns: DataFrame, config: DataFrame) -> DataFrame:
    """(customer_id, category, own) = serve_baseline forecasted_spend at 30 days.

    Pair history keeps its columns, and its pairs without configuration, where own is null.
    """
    point = F.col("own_ewma") * 30 / 30.0 * F.col("velocity")
    own = F.when(F.col("own_ewma").isNotNull(), F.greatest(F.lit(0.0), point)).alias("own")
    if "months" in txns.columns:
        kept = [name for name in txns.columns if name != "months"]
        return pair_features(txns, config.select("category", "decay"), "left").select(*kept, own)
    return pair_features(txns, config.select("category", "decay")).select(*PAIR, own)


def forecast_pivot(forecasts: DataFrame) -> DataFrame:
    """Mean forecast per category with one column per horizon."""
    return (
        forecasts.groupBy("category")
        .pivot("horizon_days", [7, 30, 365])
        .agg(F.avg("forecasted_spend"))
        .select("category", F.col("7").alias("h7"), F.col("30").alias("h30"), F.col("365").alias("h365"))
    )


def models_used(config: DataFrame) -> DataFrame:
    return config.groupBy("model").agg(F.count(F.lit(1)).alias("n_categories"))


def ensemble_weights(config: DataFrame) -> DataFrame:
    """Inverse-error weights 1/max(wape, 1), normalised over baseline, hierarchical, sarimax."""
    inv = {m: 1.0 / F.greatest(F.col(f"wape_{m}"), F.lit(1.0)) for m in ("baseline", "hierarchical", "sarimax")}
    tot = inv["baseline"] + inv["hierarchical"] + inv["sarimax"]
    return config.select(
        "category",
        (inv["baseline"] / tot).alias("w_baseline"),
        (inv["hierarchical"] / tot).alias("w_hierarchical"),
        (inv["sarimax"] / tot).alias("w_sarimax"),
    )
