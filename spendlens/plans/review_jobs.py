"""Jobs that check earlier advice against what followed, answer requests in bulk, or build on stored results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.columns import money_sum
from spendlens.operators import aggregates as agg
from spendlens.operators import anomaly as an
from spendlens.operators import forecast as fc
from spendlens.operators import health as hl
from spendlens.operators import model_selection as ms
from spendlens.operators import peers as pr
from spendlens.operators import seasonal as ss
from spendlens.operators import similarity as sim
from spendlens.plans.common import AS_OF, CLEAN_LEDGER_CTE, TARGET_DAYS, WINDOW_DAYS, config, days, stored, with_clean
from spendlens.plans.forecast_jobs import SERVE_BASELINE_SQL
from spendlens.plans.insight_jobs import _ALERTS_CTE, HEALTH_SCORES_SQL, WHATIF_SCORES_SQL, pace_anomalies
from spendlens.plans.similarity_jobs import _CAPS_CTE, _FEATURE_CTE
from spendlens.runtime import cut_lineage, run_dir
from spendlens.sources import tables


def severity_alerts(spark: SparkSession, data_dir: str, severity: str | None = "high") -> DataFrame:
    """Alerts of one severity, or all, each with the number of alerts returned."""
    alerts = pace_anomalies(spark, data_dir)
    if severity is not None:
        alerts = alerts.where(F.col("severity") == severity)
    total = alerts.agg(F.count("*").alias("total_alerts"))
    return alerts.select("customer_id", "category", "severity", "overage_pct", "message").crossJoin(F.broadcast(total))


CAP_CUTOFF = dt.date(2024, 12, 14)


def _spent(txns: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return agg.dated_between(txns, first, last).groupBy(*agg.PAIR).agg(money_sum("amount").alias("actual"))


def cap_backtest(spark: SparkSession, data_dir: str, cutoff: dt.date = CAP_CUTOFF) -> DataFrame:
    """Per category: budget caps from rows up to ``cutoff``, against spend in the 30 days after it."""
    txns = days(spark, data_dir)
    caps = cut_lineage(sim.budget_caps(agg.dated_between(txns, hi=cutoff), config(spark, data_dir)), "caps")
    after = _spent(txns, cutoff + dt.timedelta(days=1), cutoff + dt.timedelta(days=30))
    cap, actual = F.col("recommended_budget_cap"), F.coalesce("actual", F.lit(0.0))
    return caps.join(after, agg.PAIR, "left").groupBy("category").agg(
        F.count("*").alias("n_pairs"),
        F.count_if(actual > 0).alias("n_active"),
        F.count_if(actual > cap).alias("n_over"),
        F.sum(cap).alias("total_cap"),
        money_sum(actual).alias("total_actual"),
        F.sum(F.greatest(actual - cap, F.lit(0.0))).alias("total_excess"),
    )


ALERT_DATE = dt.date(2024, 12, 13)


def alert_backtest(spark: SparkSession, data_dir: str, as_of: dt.date = ALERT_DATE) -> DataFrame:
    """Per category: alerts as they stood on ``as_of``, against spend in the whole of that month."""
    txns = days(spark, data_dir)
    then = cut_lineage(agg.dated_between(txns, hi=as_of), "days_then")
    caps = cut_lineage(sim.budget_caps(then, config(spark, data_dir)), "caps")
    scored = an.z_scores(an.pace_projection(then, as_of, as_of.day, TARGET_DAYS), agg.hist_stats(then, as_of, as_of.day))
    pairs = an.pace_alerts(scored, caps, keep_all=True).select(*agg.PAIR, "projected_spend", "budget_cap")
    alerted = an.pace_alerts(scored, caps).select(*agg.PAIR, F.lit(True).alias("alerted"))
    first = as_of.replace(day=1)
    month = _spent(txns, first, (first + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1))
    over, alert = F.coalesce(F.col("actual") > F.col("budget_cap"), F.lit(False)), F.coalesce("alerted", F.lit(False))
    return pairs.join(alerted, agg.PAIR, "left").join(month, agg.PAIR, "left").groupBy("category").agg(
        F.count("*").alias("n_pairs"),
        F.count_if(alert).alias("n_alerts"),
        F.count_if(over).alias("n_over"),
        F.count_if(alert & over).alias("n_hits"),
        money_sum("projected_spend").alias("total_projected"),
        money_sum("actual").alias("total_actual"),
        F.sum(F.abs(F.col("projected_spend") - F.col("actual"))).alias("total_error"),
    )


def savings_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every customer, the smallest cut in one category that lifts the health grade."""
    txns = days(spark, data_dir)
    own = cut_lineage(fc.own_forecast_30d(txns, config(spark, data_dir)), "own_forecasts")
    raw = cut_lineage(hl.health_raw(txns, own, AS_OF), "health_raw")
    return hl.savings_plan(raw, cut_lineage(hl.health_scores(raw), "health_scores"), own, agg.baseline_summary(txns))


FORECAST_CONFIG = (
    "category string, model string, decay double, shrink_k double, sarimax_cfg_name string, residual_std_frac double, "
    "wape_baseline double, wape_hierarchical double, wape_sarimax double, wape_ensemble double, "
    "ensemble_weights map<string,double>, n_folds int"
)


@stored
def forecast_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every category, publish the winning configuration, and serve all forecasts from what was published."""
    txns, folder = days(spark, data_dir), f"{run_dir(spark, 'forecasting')}/model_config"
    tables.publish(ms.backtest_select(txns), folder)
    chosen = tables.read_published(spark, folder, FORECAST_CONFIG)
    wapes = F.create_map(*[c for m in ms.MODELS for c in (F.lit(m), F.col(f"wape_{m}"))])
    settings = chosen.select("category", "decay", "shrink_k", "residual_std_frac", wapes.alias("wapes"))
    served = fc.serve_forecast(txns, chosen, ss.seasonal_serve(txns, chosen)).join(settings, "category")
    return served.select(
        *agg.PAIR, "horizon_days", "forecasted_spend", "ci_low", "ci_high", "model_used",
        "decay", "shrink_k", "residual_std_frac", "wapes", "seasonal_total",
    )


#: Result tables that questions are answered from, with their columns.
ANSWERS = {
    "summary": "customer_id string, category string, total_spend double, avg_per_transaction double, num_transactions bigint",
    "forecasts": "customer_id string, category string, forecast_30d double, ci_low double, ci_high double",
    "caps": "customer_id string, category string, recommended_budget_cap double",
    "peers": "customer_id string, category string, vs_peers_pct double, category_percentile double, insight string",
    "health": "customer_id string, score double, grade string",
    "alerts": "customer_id string, category string",
}


def publish_answers(txns: DataFrame, cfg: DataFrame, folder: str) -> None:
    """Store every result table that :func:`answers` reads."""
    caps = cut_lineage(sim.budget_caps(txns, cfg), "caps")
    served = cut_lineage(fc.serve_baseline(txns, cfg).where("horizon_days = 30"), "forecasts")
    own = served.select(*agg.PAIR, F.col("forecasted_spend").alias("own"))
    results = {
        "summary": agg.baseline_summary(txns),
        "forecasts": served.withColumnRenamed("forecasted_spend", "forecast_30d"),
        "caps": caps,
        "peers": pr.peer_benchmarks(caps, pr.category_percentile(agg.category_totals(txns))),
        "health": hl.health_scores(hl.health_raw(txns, own, AS_OF)),
        "alerts": an.pace_anomalies(txns, caps, AS_OF, WINDOW_DAYS, TARGET_DAYS),
    }
    for name, result in results.items():
        tables.publish(result, f"{folder}/{name}")


def answers(questions: DataFrame, folder: str) -> DataFrame:
    """What the stored results say about each question's customer and category.

    Every distinct pair is looked up once.  A result table that was never stored
    leaves its columns null; the question keeps its row.
    """
    read = {name: tables.read_published(questions.sparkSession, f"{folder}/{name}", schema) for name, schema in ANSWERS.items()}
    found = questions.select(*agg.PAIR).distinct()
    for name in ("summary", "forecasts", "caps", "peers"):
        found = found.join(read[name], agg.PAIR, "left")
    alerts = read["alerts"].groupBy("customer_id").agg(F.count("*").alias("n_alerts"))
    found = found.join(read["health"], "customer_id", "left").join(alerts, "customer_id", "left").fillna(0, "n_alerts")
    return questions.select("request_id", *agg.PAIR).join(found, agg.PAIR, "left").select("request_id", *found.columns)


def lookup_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged question from stored results."""
    folder = run_dir(spark, "answers")
    publish_answers(days(spark, data_dir), config(spark, data_dir), folder)
    return answers(tables.read_whatif_requests(spark, data_dir), folder)


# ---- reference SQL ---------------------------------------------------------------------

SEVERITY_ALERTS_SQL = with_clean(
    _ALERTS_CTE
    + """
SELECT customer_id, category, severity, overage_pct, message, count(*) OVER () AS total_alerts
FROM alerts_f WHERE severity = 'high'"""
)


def _clean_upto(last: dt.date, sql: str) -> str:
    """``sql`` over a ledger that ends on ``last``; all of it stays readable as ``every``."""
    every = CLEAN_LEDGER_CTE.replace("clean AS", "every AS")
    return f"WITH {every},\nclean AS (SELECT * FROM every WHERE txn_date <= DATE '{last}'){sql}"


CAP_BACKTEST_SQL = _clean_upto(
    CAP_CUTOFF,
    _FEATURE_CTE
    + _CAPS_CTE
    + f""",
after AS (SELECT customer_id, category, CAST(sum(amount) AS DOUBLE) AS actual FROM every
          WHERE txn_date BETWEEN DATE '{CAP_CUTOFF}' + INTERVAL 1 DAY AND DATE '{CAP_CUTOFF}' + INTERVAL 30 DAY GROUP BY ALL),
j AS (SELECT c.category, recommended_budget_cap AS cap, coalesce(actual, 0) AS actual FROM caps c LEFT JOIN after USING (customer_id, category))
SELECT category, count(*) AS n_pairs, count(*) FILTER (WHERE actual > 0) AS n_active, count(*) FILTER (WHERE actual > cap) AS n_over,
  sum(cap) AS total_cap, sum(actual) AS total_actual, sum(greatest(actual - cap, 0)) AS total_excess FROM j GROUP BY ALL""",
)

ALERT_BACKTEST_SQL = _clean_upto(
    ALERT_DATE,
    _ALERTS_CTE.replace(str(AS_OF), str(ALERT_DATE))
    + """,
month AS (SELECT customer_id, category, CAST(sum(amount) AS DOUBLE) AS actual FROM every
          WHERE txn_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY ALL),
j AS (SELECT p.*, m.actual, (p.tz AND p.tov) OR p.overage_pct > 100 AS alerted FROM a2 p JOIN month m USING (customer_id, category))
SELECT category, count(*) AS n_pairs, count(*) FILTER (WHERE alerted) AS n_alerts, count(*) FILTER (WHERE actual > budget_cap) AS n_over,
  count(*) FILTER (WHERE alerted AND actual > budget_cap) AS n_hits, sum(projected_spend) AS total_projected,
  sum(actual) AS total_actual, sum(abs(projected_spend - actual)) AS total_error FROM j GROUP BY ALL""",
)

# every cut is a what-if request of its own
_CUTS = """(SELECT row_number() OVER () AS request_id, customer_id, category, cut / 100 AS multiplier
  FROM own30, (SELECT unnest(range(10, 100, 5)) AS cut) WHERE own > 0)"""
SAVINGS_PLAN_SQL = f"""
WITH tried AS ({WHATIF_SCORES_SQL.replace("whatif_requests", _CUTS)}),
now AS ({HEALTH_SCORES_SQL}),
own AS ({SERVE_BASELINE_SQL}),
helpful AS (
  SELECT t.*, o.forecasted_spend * (1 - t.multiplier) AS saving
  FROM tried t JOIN now n USING (customer_id) JOIN own o ON o.customer_id = t.customer_id AND o.category = t.category AND o.horizon_days = 30
  WHERE t.new_grade < n.grade),
plan AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY saving, new_score DESC, category) AS place FROM helpful)
SELECT n.customer_id, n.score, n.grade, p.category, p.multiplier, p.saving, p.new_score, p.new_grade
FROM now n LEFT JOIN plan p ON p.customer_id = n.customer_id AND p.place = 1"""
