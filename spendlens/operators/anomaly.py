"""Spend-pace anomalies: current-window projection, z-scores, caps, triggers and alerts.

Everything is a column expression over per-pair aggregates; alerts keep their
triggers as array<string>.  The alert envelope is built with to_json at the
sink only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import fixed, sentence_case, money_sum
from spendlens.operators.aggregates import PAIR, dated_between, hist_stats
from spendlens.runtime import cut_lineage

Z_THRESHOLD = 2.5
OVERAGE_THRESHOLD = 25.0
CAP_FLOOR = 25.0
SEVERITY_RANK = {"high": 0, "medium": 1, "low": 2}


def pace_projection(txns: DataFrame, as_of: dt.date, window_days: int, target_days: int) -> DataFrame:
    """Spend in [as_of - (window - 1), as_of] per pair and its projection to the target period."""
    start = as_of - dt.timedelta(days=window_days - 1)
    cur = dated_between(txns, start, as_of)
    return cur.groupBy(*PAIR).agg(money_sum("amount").alias("window_spend")).withColumn(
        "projected_spend", F.round(F.col("window_spend") * target_days / window_days, 2)
    )


def z_scores(pace: DataFrame, hist: DataFrame) -> DataFrame:
    """(projected - hist_mean) / hist_std (0 std -> 1), 3 decimals; null without history."""
    j = pace.join(hist.select(*PAIR, "hist_mean", "hist_std"), PAIR, "left")
    std = F.when(F.col("hist_std") == 0, F.lit(1.0)).otherwise(F.col("hist_std"))
    return j.select(
        *PAIR,
        "window_spend",
        "projected_spend",
        "hist_mean",
        "hist_std",
        F.round((F.col("projected_spend") - F.col("hist_mean")) / std, 3).alias("z_score"),
    )


def _message(category: Column, overage: Column, z: Column, trig_o: Column, trig_z: Column, trig_f: Column) -> Column:
    parts = F.array(
        F.when(trig_o, F.concat(F.lit("on pace to exceed "), category, F.lit(" cap by "), fixed(overage, 0), F.lit("%"))),
        F.when(
            trig_z,
            F.concat(
                F.lit("spend "),
                fixed(F.abs(z), 1),
                F.lit("sigma "),
                F.when(z > 0, F.lit("above")).otherwise(F.lit("below")),
                F.lit(" historical average"),
            ),
        ),
        F.when(trig_f, F.lit("unusual spending pattern detected")),
    )
    return sentence_case(F.concat_ws("; ", parts))


def pace_alerts(scored: DataFrame, caps: DataFrame, forest: DataFrame | None = None, keep_all: bool = False) -> DataFrame:
    """Alerts from z-scored pairs, recommended caps and (optionally) isolation-forest labels.

    ``caps`` has (customer_id, category, recommended_budget_cap); ``forest`` has
    (customer_id, category, if_score, if_anomaly).  A row is kept when the
    overage trigger fires together with another trigger, or the overage
    exceeds 100%; ``keep_all`` keeps every row (severity still computed).
    """
    j = scored.join(caps.select(*PAIR, "recommended_budget_cap"), PAIR, "left")
    if forest is not None:
        j = j.join(forest.select(*PAIR, "if_score", "if_anomaly"), PAIR, "left")
    else:
        j = j.withColumn("if_score", F.lit(0.0)).withColumn("if_anomaly", F.lit(1))
    raw_cap = F.greatest("recommended_budget_cap", "hist_mean")
    cap = F.when(raw_cap.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(raw_cap, F.lit(CAP_FLOOR)))
    j = j.withColumn("budget_cap", cap)
    overage = F.when(
        F.col("budget_cap").isNull(), F.lit(0.0)
    ).otherwise(F.round((F.col("projected_spend") - F.col("budget_cap")) / F.col("budget_cap") * 100, 1))
    j = j.withColumn("overage_pct", overage).withColumn("z", F.coalesce("z_score", F.lit(0.0)))
    trig_z = F.abs("z") >= Z_THRESHOLD
    trig_f = F.coalesce(F.col("if_anomaly") == -1, F.lit(False))
    trig_o = F.col("budget_cap").isNotNull() & (F.col("overage_pct") > OVERAGE_THRESHOLD)
    j = j.withColumn("tz", trig_z).withColumn("tf", trig_f).withColumn("to", trig_o)
    n_trig = F.col("tz").cast("int") + F.col("tf").cast("int") + F.col("to").cast("int")
    actionable = (F.col("to") & (F.col("tz") | F.col("tf"))) | (F.col("overage_pct") > 100)
    severity = (
        F.when((n_trig >= 2) | (F.col("overage_pct") > 30) | (F.abs("z") > 3.0), F.lit("high"))
        .when((F.col("overage_pct") > 10) | (F.abs("z") > 2.5), F.lit("medium"))
        .otherwise(F.lit("low"))
    )
    triggers = F.filter(
        F.array(
            F.when(F.col("tz"), F.lit("z_score")),
            F.when(F.col("tf"), F.lit("isolation_forest")),
            F.when(F.col("to"), F.lit("pace_overage")),
        ),
        lambda t: t.isNotNull(),
    )
    out = j if keep_all else j.where(actionable)
    return out.select(
        *PAIR,
        severity.alias("severity"),
        triggers.alias("triggers"),
        "window_spend",
        "projected_spend",
        "budget_cap",
        "overage_pct",
        F.col("z").alias("z_score"),
        "if_score",
        "hist_mean",
        "hist_std",
        _message(F.col("category"), F.col("overage_pct"), F.col("z"), F.col("to"), F.col("tz"), F.col("tf")).alias(
            "message"
        ),
    )


ALERT_COLUMNS = [
    "customer_id",
    "category",
    "severity",
    "triggers",
    "window_spend",
    "projected_spend",
    "budget_cap",
    "overage_pct",
    "z_score",
    "message",
]


def pace_anomalies(txns: DataFrame, caps: DataFrame, as_of: dt.date, window_days: int, target_days: int) -> DataFrame:
    """Alerts without the isolation-forest trigger."""
    scored = z_scores(pace_projection(txns, as_of, window_days, target_days), hist_stats(txns, as_of, window_days))
    return pace_alerts(scored, caps).select(*ALERT_COLUMNS)


def severity_rank(col: str = "severity") -> Column:
    return F.when(F.col(col) == "high", 0).when(F.col(col) == "medium", 1).otherwise(2)


def alerts_sorted(alerts: DataFrame) -> DataFrame:
    """Display order: severity high, medium, low, then overage descending, then keys.

    Alerts are sorted by ranges and numbered within each; a range starts at the count
    of all alerts in the ranges before it, so no task sees all of them.
    """
    columns = ["customer_id", "category", "severity", "overage_pct"]
    ranges = alerts.select(*columns).orderBy(severity_rank(), F.desc("overage_pct"), "customer_id", "category")
    place = F.monotonically_increasing_id()  # number of the range, then 33 bits for the row in it
    ranges = cut_lineage(ranges.select(F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("nth"), *columns), "sorted_alerts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return ranges.join(F.broadcast(starts), "part").select((F.col("start") + F.col("nth") + 1).alias("position"), *columns)


def top_alerts(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The k alerts with the largest overage (ties by customer, category)."""
    top = alerts.orderBy(F.desc("overage_pct"), "customer_id", "category").limit(k)
    w = Window.orderBy(F.desc("overage_pct"), "customer_id", "category")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "category", "overage_pct", "severity"
    )


def alert_kpis(alerts: DataFrame) -> DataFrame:
    return alerts.agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.countDistinct("customer_id").alias("n_customers"),
        F.count_if(F.col("severity") == "high").alias("n_high"),
    )


def alerts_by(alerts: DataFrame, col: str) -> DataFrame:
    return alerts.groupBy(col).agg(F.count(F.lit(1)).alias("n_alerts"))


def alert_document(
    alerts: DataFrame, as_of: dt.date, window_days: int, target_days: int, forest_used: bool
) -> DataFrame:
    """One row holding the alert envelope as JSON: run parameters plus alerts in display order.

    The alert list is sorted inside one aggregate (array_sort on a sort key), so
    the document is assembled by Spark; only the final one-row result leaves it.
    """
    key = F.struct(
        severity_rank().alias("s"), (-F.col("overage_pct")).alias("o"), F.col("customer_id").alias("c"),
        F.col("category").alias("k"),
    )
    body = F.struct(*[F.col(c) for c in ALERT_COLUMNS])
    agg = alerts.agg(F.array_sort(F.collect_list(F.struct(key.alias("key"), body.alias("a")))).alias("xs"))
    doc = F.struct(
        F.lit(str(as_of)).alias("as_of"),
        F.lit(window_days).alias("window_days"),
        F.lit(target_days).alias("target_period_days"),
        F.lit(round(target_days / window_days, 3)).alias("pace_factor"),
        F.lit(forest_used).alias("isolation_forest_used"),
        F.transform("xs", lambda x: x["a"]).alias("alerts"),
    )
    return agg.select(F.to_json(doc).alias("document"))
