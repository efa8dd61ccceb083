"""Financial health: raw dimensions, population-normalised score, rollups and what-if rescoring.

Per-customer work is grouped by customer over monthly totals (at most one row
per customer and month), so even a hot household account is one small group.
Population statistics (min / max per dimension, score histogram) are one-row
or bounded frames joined back by broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import ESSENTIAL_CATEGORIES, clip, health_grade, health_label, month_start, money_sum
from spendlens.operators.aggregates import dated_between

DIMENSIONS = ("stability", "essentials", "volatility", "savings")


def _as_of(as_of: dt.date | str) -> Column:
    """A fixed date, or the name of a column holding each row's evaluation date."""
    return F.col(as_of) if isinstance(as_of, str) else F.lit(as_of)


def _upto(txns: DataFrame, as_of: dt.date | str) -> DataFrame:
    if isinstance(as_of, str):
        return txns.where(F.col("txn_date") <= F.col(as_of))
    return dated_between(txns, hi=as_of)


def customer_months(txns: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Active monthly totals per customer of rows dated up to as_of."""
    return (
        _upto(txns, as_of)
        .groupBy("customer_id", month_start(F.col("txn_date")).alias("month"))
        .agg(money_sum("amount").alias("total"))
    )


def spend_cv(months: DataFrame) -> DataFrame:
    """Sample std / mean of monthly totals; 1.0 with fewer than 2 months (or mean <= 0)."""
    s = months.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_months"), F.stddev_samp("total").alias("sd"), F.avg("total").alias("mu")
    )
    cv = F.when((F.col("n_months") < 2) | (F.col("mu") <= 0), F.lit(1.0)).otherwise(F.col("sd") / F.col("mu"))
    return s.select("customer_id", "n_months", cv.alias("spend_cv"))


def mom_volatility(months: DataFrame) -> DataFrame:
    """Mean |m_i - m_(i-1)| / m_(i-1) over consecutive active months (prev <= 0 divides by 1)."""
    w = Window.partitionBy("customer_id").orderBy("month")
    prev = F.lag("total").over(w)
    step = F.abs(F.col("total") - prev) / F.when(prev <= 0, F.lit(1.0)).otherwise(prev)
    s = months.withColumn("step", step).groupBy("customer_id").agg(
        F.avg("step").alias("mv"), F.count(F.lit(1)).alias("n")
    )
    return s.select(
        "customer_id", F.when(F.col("n") < 2, F.lit(1.0)).otherwise(F.col("mv")).alias("mom_volatility")
    )


def avg_monthly_12m(txns: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Mean active-month spend over as_of - 12 calendar months < date <= as_of."""
    a = _as_of(as_of)
    t = _upto(txns, as_of).where(F.col("txn_date") > F.add_months(a, -12))
    m = t.groupBy("customer_id", month_start(F.col("txn_date")).alias("month")).agg(money_sum("amount").alias("s"))
    return m.groupBy("customer_id").agg(F.avg("s").alias("actual_avg_monthly"))


def health_raw(
    txns: DataFrame,
    own30: DataFrame,
    as_of: dt.date | str,
    essentials=ESSENTIAL_CATEGORIES,
    scope: str | None = None,
) -> DataFrame:
    """Raw stability, essentials balance, volatility and savings per customer with rows up to as_of.

    ``own30`` has (customer_id, category, own): each pair's own 30-day forecast.
    ``as_of`` is a date or the name of a per-row date column; ``scope`` names a
    column that splits the rows into separate populations (each with its own
    earliest date), e.g. one per uploaded file.
    """
    a = _as_of(as_of)
    t = _upto(txns, as_of)
    months = customer_months(txns, as_of)
    ess = F.when(F.col("category").isin(*essentials), F.col("amount")).otherwise(F.lit(0.0))
    span_keys = [scope] if scope else []
    tot = t.groupBy("customer_id", *span_keys).agg(
        money_sum(ess).alias("ess"), money_sum("amount").alias("total_spend"), F.max(a).alias("as_of_d")
    )
    first = t.groupBy(*span_keys).agg(F.min("txn_date").alias("d0"))
    fc = own30.groupBy("customer_id").agg(F.sum("own").alias("fc"))
    j = (
        tot.join(spend_cv(months), "customer_id")
        .join(mom_volatility(months), "customer_id")
        .join(avg_monthly_12m(txns, as_of), "customer_id", "left")
        .join(fc, "customer_id", "left")
    )
    j = j.join(first, span_keys) if span_keys else j.crossJoin(F.broadcast(first))
    j = j.withColumn("months_span", F.greatest(F.datediff("as_of_d", "d0") / 30.0, F.lit(1.0)))
    ratio = F.when(F.col("total_spend") == 0, F.lit(0.0)).otherwise(F.col("ess") / F.col("total_spend"))
    actual = F.coalesce(F.col("actual_avg_monthly"), F.col("total_spend") / F.col("months_span"))
    j = j.withColumn("essentials_ratio", ratio).withColumn("actual", actual)
    j = j.withColumn("forecast_30d", F.coalesce(F.col("fc"), F.col("actual")))
    gap = F.when(F.col("forecast_30d") == 0, F.lit(0.0)).otherwise(
        clip((F.col("forecast_30d") - F.col("actual")) / F.col("forecast_30d"), -1.0, 1.0)
    )
    j = j.withColumn("savings_gap", gap)
    return j.select(
        "customer_id",
        *span_keys,
        (1 / (1 + F.col("spend_cv"))).alias("raw_stability"),
        F.greatest(F.lit(0.0), 1 - 2 * F.abs(F.col("essentials_ratio") - 0.5)).alias("raw_essentials"),
        (1 / (1 + F.col("mom_volatility"))).alias("raw_volatility"),
        ((F.col("savings_gap") + 1) / 2).alias("raw_savings"),
        "essentials_ratio",
        "spend_cv",
        "mom_volatility",
        "savings_gap",
        F.col("actual").alias("actual_avg_monthly"),
        "forecast_30d",
        "total_spend",
    )


def dimension_bounds(raw: DataFrame) -> DataFrame:
    """One row: min and max of each raw dimension over a population."""
    aggs = []
    for d in DIMENSIONS:
        aggs += [F.min(f"raw_{d}").alias(f"lo_{d}"), F.max(f"raw_{d}").alias(f"hi_{d}")]
    return raw.agg(*aggs)


def _scaled(d: str, clipped: bool) -> Column:
    lo, hi, x = F.col(f"lo_{d}"), F.col(f"hi_{d}"), F.col(f"raw_{d}")
    v = (x - lo) / (hi - lo)
    v = clip(v, 0.0, 1.0) if clipped else v
    return F.when(hi == lo, F.lit(0.5)).otherwise(v)


def health_scores(raw: DataFrame, basis: DataFrame | None = None) -> DataFrame:
    """Min-max scale each dimension over ``basis`` (default: ``raw`` itself), clip to [0, 1],
    score = 25 x sum rounded to 1 decimal, grade and label."""
    bounds = dimension_bounds(basis if basis is not None else raw)
    j = raw.crossJoin(F.broadcast(bounds))
    cols = {d: _scaled(d, True) for d in DIMENSIONS}
    score = F.round(25 * (cols["stability"] + cols["essentials"] + cols["volatility"] + cols["savings"]), 1)
    return j.select(
        "customer_id",
        score.alias("score"),
        health_grade(score).alias("grade"),
        health_label(score).alias("label"),
        *[cols[d].alias(f"{d}_score") for d in DIMENSIONS],
    )


def grade_distribution(scores: DataFrame) -> DataFrame:
    return scores.groupBy("grade").agg(F.count(F.lit(1)).alias("n_customers"))


def score_counts(scores: DataFrame) -> DataFrame:
    """Distinct scores with their counts and cumulative counts.

    Scores are rounded to one decimal in [0, 100], so this frame has at most
    1001 rows however many customers there are; the running sums over it run
    in one small task.
    """
    c = scores.groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return c.withColumn("cum", F.sum("n").over(w)).withColumn("total", F.sum("n").over(Window.partitionBy()))


def score_rank(scores: DataFrame) -> DataFrame:
    """rank = 1 + customers with a strictly lower score; pct and better_than from it."""
    sc = score_counts(scores).select("score", (F.col("cum") - F.col("n") + 1).alias("rank"), "total")
    j = scores.select("customer_id", "score").join(F.broadcast(sc), "score")
    pct = F.round((1 - (F.col("rank") - 1) / F.col("total")) * 100, 1)
    return j.select(
        "customer_id", "score", F.col("rank").cast("long").alias("rank"), pct.alias("pct"), (100 - pct).alias("better_than")
    )


def score_population(scores: DataFrame) -> DataFrame:
    """n, exact median (mean of the two middle values for even n) and mean of scores."""
    sc = score_counts(scores)
    k1 = F.floor((F.col("total") + 1) / 2)
    k2 = F.floor(F.col("total") / 2) + 1
    med = sc.agg(
        F.min(F.when(F.col("cum") >= k1, F.col("score"))).alias("v1"),
        F.min(F.when(F.col("cum") >= k2, F.col("score"))).alias("v2"),
    )
    base = scores.agg(F.count(F.lit(1)).alias("n_customers"), F.avg("score").alias("mean_score"))
    return base.crossJoin(med).select(
        "n_customers", ((F.col("v1") + F.col("v2")) / 2).alias("median_score"), "mean_score"
    )


def score_histogram(scores: DataFrame, n_bins: int = 20, width: float = 5.0) -> DataFrame:
    """Counts in bins [5b, 5b + 5), b = 0..19; 100 falls in the last bin; empty bins are 0."""
    spark = scores.sparkSession
    b = F.least(F.floor(F.col("score") / width), F.lit(n_bins - 1)).cast("int")
    counts = scores.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    bins = spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    return bins.join(counts, "bin", "left").select(
        "bin", (F.col("bin") * width).cast("double").alias("bin_start"), F.coalesce("n", F.lit(0)).alias("n_customers")
    )


def whatif_scores(
    requests: DataFrame,
    raw: DataFrame,
    scores: DataFrame,
    own30: DataFrame,
    baseline: DataFrame,
    essentials=ESSENTIAL_CATEGORIES,
) -> DataFrame:
    """Rescore what-if requests: scale one category's spend by ``multiplier``.

    The category's own 30-day forecast f moves the monthly actual by f x (m - 1)
    with the customer's forecast held fixed; savings (and, for an essential
    category, the essentials balance from lifetime totals) are re-derived and
    scaled against the population bounds without clipping.
    """
    valid = requests.where(F.col("multiplier").between(0.1, 3.0))
    out = _rescored(_whatif_inputs(valid, raw, scores, own30, baseline, essentials), essentials)
    return out.select(
        "request_id",
        "customer_id",
        "category",
        "multiplier",
        F.col("score").alias("old_score"),
        "new_score",
        health_grade(F.col("new_score")).alias("new_grade"),
        F.col("new_gap").alias("new_savings_gap"),
        F.col("new_ratio").alias("new_essentials_ratio"),
    )


def _whatif_inputs(asked: DataFrame, raw: DataFrame, scores: DataFrame, own30: DataFrame, baseline: DataFrame, essentials) -> DataFrame:
    """What rescoring needs beside each asked customer and category."""
    bounds = dimension_bounds(raw)
    ess = F.when(F.col("category").isin(*essentials), F.col("total_spend")).otherwise(F.lit(0.0))
    totals = baseline.groupBy("customer_id").agg(money_sum(ess).alias("ess_t"), money_sum("total_spend").alias("all_t"))
    return (
        asked.join(scores, "customer_id")
        .join(raw.select("customer_id", "actual_avg_monthly", "forecast_30d", "essentials_ratio"), "customer_id")
        .join(own30.select("customer_id", "category", F.col("own").alias("f")), ["customer_id", "category"], "left")
        .join(baseline.select("customer_id", "category", F.col("total_spend").alias("c")), ["customer_id", "category"], "left")
        .join(totals, "customer_id", "left")
        .crossJoin(F.broadcast(bounds))
    )


def _rescored(j: DataFrame, essentials) -> DataFrame:
    """Add the score that each row's ``multiplier`` leads to, and what it rests on."""
    m = F.col("multiplier")
    f = F.coalesce("f", F.lit(0.0))
    actual2 = F.col("actual_avg_monthly") + f * (m - 1)
    gap = clip((F.col("forecast_30d") - actual2) / F.greatest(F.col("forecast_30d"), F.lit(1.0)), -1.0, 1.0)
    j = j.withColumn("new_gap", gap).withColumn("raw_savings", (F.col("new_gap") + 1) / 2)
    savings = _scaled("savings", False)
    c = F.coalesce("c", F.lit(0.0))
    total2 = F.coalesce("all_t", F.lit(0.0)) - c + c * m
    ratio2 = F.when(total2 <= 0, F.lit(0.0)).otherwise((F.coalesce("ess_t", F.lit(0.0)) - c + c * m) / total2)
    is_ess = F.col("category").isin(*essentials)
    j = j.withColumn("new_ratio", F.when(is_ess, ratio2).otherwise(F.col("essentials_ratio")))
    j = j.withColumn("raw_essentials", F.greatest(F.lit(0.0), 1 - 2 * F.abs(F.col("new_ratio") - 0.5)))
    ess_scaled = F.when(is_ess, _scaled("essentials", False)).otherwise(F.col("essentials_score"))
    return j.withColumn("new_score", 25 * (F.col("stability_score") + ess_scaled + F.col("volatility_score") + savings))


#: Share of its spend that a category keeps: 10 % to 95 %.
CUTS = tuple(round(step * 0.05, 2) for step in range(2, 20))


def savings_plan(raw: DataFrame, scores: DataFrame, own30: DataFrame, baseline: DataFrame, essentials=ESSENTIAL_CATEGORIES) -> DataFrame:
    """Per customer, the smallest cut in one category's spend that leads to a better grade.

    Every category with a forecast is tried with every share of ``CUTS``.  Equal savings
    are settled by the higher new score, then by the category's name.  Customers whom no
    cut helps keep their row, without a plan.
    """
    asked = own30.where("own > 0").select("customer_id", "category")
    tried = _whatif_inputs(asked, raw, scores, own30, baseline, essentials).withColumn("multiplier", F.explode(F.array(*map(F.lit, CUTS))))
    tried = _rescored(tried, essentials).withColumn("new_grade", health_grade(F.col("new_score")))
    saving = (F.col("f") * (1 - F.col("multiplier"))).alias("saving")
    plan = F.struct(saving, (-F.col("new_score")).alias("worse"), "category", "multiplier", "new_score", "new_grade")
    best = tried.where("new_grade < grade").groupBy("customer_id").agg(F.min(plan).alias("plan"))
    chosen = [f"plan.{name}" for name in ("category", "multiplier", "saving", "new_score", "new_grade")]
    return scores.select("customer_id", "score", "grade").join(best, "customer_id", "left").select("customer_id", "score", "grade", *chosen)


def whatif_forecasts(requests: DataFrame, scores: DataFrame, own30: DataFrame) -> DataFrame:
    """Per valid request and each category with an own 30-day forecast: before and after scaling."""
    valid = requests.where(F.col("multiplier").between(0.1, 3.0)).join(scores.select("customer_id"), "customer_id")
    j = valid.select("request_id", "customer_id", F.col("category").alias("asked"), "multiplier").join(
        own30, "customer_id"
    )
    after = F.when(F.col("category") == F.col("asked"), F.col("own") * F.col("multiplier")).otherwise(F.col("own"))
    return j.select("request_id", "category", F.col("own").alias("before"), after.alias("after"))
