"""Anomaly, health, peer and what-if jobs over the clean ledger population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import aggregates as agg
from spendlens.operators import anomaly as an
from spendlens.operators import forecast as fc
from spendlens.operators import health as hl
from spendlens.operators import iforest as ifo
from spendlens.operators import peers as pr
from spendlens.operators import similarity as sim
from spendlens.plans.common import AS_OF, TARGET_DAYS, WINDOW_DAYS, clean, config, days, stored, with_clean
from spendlens.plans.similarity_jobs import _CAPS_CTE, _FEATURE_CTE
from spendlens.runtime import cut_lineage, run_dir
from spendlens.sources import tables

# ---- anomalies -----------------------------------------------------------------


def pace_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.pace_projection(clean(spark, data_dir), AS_OF, WINDOW_DAYS, TARGET_DAYS)


def z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = clean(spark, data_dir)
    scored = an.z_scores(
        an.pace_projection(txns, AS_OF, WINDOW_DAYS, TARGET_DAYS), agg.hist_stats(txns, AS_OF, WINDOW_DAYS)
    )
    return scored.select("customer_id", "category", "projected_spend", "hist_mean", "hist_std", "z_score")


@stored
def pace_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = days(spark, data_dir)
    caps = cut_lineage(sim.budget_caps(txns, config(spark, data_dir)))
    return an.pace_anomalies(txns, caps, AS_OF, WINDOW_DAYS, TARGET_DAYS)


def forest_scores(txns: DataFrame) -> DataFrame:
    """Isolation-forest labels for current-window pairs (history profile, mean replaced by projection)."""
    train = cut_lineage(ifo.profiles(agg.hist_stats(txns, AS_OF, WINDOW_DAYS), agg.spend_trend(txns, AS_OF, WINDOW_DAYS)), "profiles")
    pace = an.pace_projection(txns, AS_OF, WINDOW_DAYS, TARGET_DAYS)
    return ifo.isolation_scores(train, ifo.current_profiles(pace, train))


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current-window pair: isolation-forest score, outlier label (-1) and the 5% threshold."""
    return forest_scores(days(spark, data_dir))


def pace_anomalies_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts with the z-score, isolation-forest and pace-overage triggers."""
    txns = days(spark, data_dir)
    caps = cut_lineage(sim.budget_caps(txns, config(spark, data_dir)))
    return full_alerts(txns, caps, forest_scores(txns))


def full_alerts(txns: DataFrame, caps: DataFrame, forest: DataFrame) -> DataFrame:
    """Alerts with all three triggers, from caps and isolation-forest labels."""
    scored = an.z_scores(
        an.pace_projection(txns, AS_OF, WINDOW_DAYS, TARGET_DAYS), agg.hist_stats(txns, AS_OF, WINDOW_DAYS)
    )
    return an.pace_alerts(scored, caps, forest=forest)


def alert_document_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert envelope of the full job (forest trigger included)."""
    alerts = pace_anomalies_full(spark, data_dir)
    return an.alert_document(alerts, AS_OF, WINDOW_DAYS, TARGET_DAYS, True)


def alerts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.alerts_sorted(pace_anomalies(spark, data_dir))


def top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.top_alerts(pace_anomalies(spark, data_dir), 10)


def alert_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.alert_kpis(pace_anomalies(spark, data_dir))


def alerts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.alerts_by(pace_anomalies(spark, data_dir), "category")


def alerts_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.alerts_by(pace_anomalies(spark, data_dir), "severity")


def alert_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alert envelope as a JSON file and return it."""
    path = run_dir(spark, "alert_document")
    an.alert_document(pace_anomalies(spark, data_dir), AS_OF, WINDOW_DAYS, TARGET_DAYS, False).write.text(path)
    return spark.read.text(path).withColumnRenamed("value", "document")


_PACE_CTE = f""",
hm AS (SELECT customer_id, category, date_trunc('month', txn_date) AS month, sum(amount) AS s
       FROM clean WHERE txn_date < DATE '{AS_OF}' - INTERVAL {WINDOW_DAYS - 1} DAY GROUP BY ALL),
hs AS (SELECT customer_id, category, avg(s) AS hist_mean,
         CASE WHEN count(*) = 1 THEN 0.3 * avg(s) ELSE stddev_samp(s) END AS hist_std FROM hm GROUP BY ALL),
pace AS (SELECT customer_id, category, sum(amount) AS window_spend,
           round(sum(amount) * {TARGET_DAYS} / {WINDOW_DAYS}, 2) AS projected_spend
         FROM clean WHERE txn_date BETWEEN DATE '{AS_OF}' - INTERVAL {WINDOW_DAYS - 1} DAY AND DATE '{AS_OF}' GROUP BY ALL),
zs AS (SELECT p.*, h.hist_mean, h.hist_std,
         round((p.projected_spend - h.hist_mean) / CASE WHEN h.hist_std = 0 THEN 1 ELSE h.hist_std END, 3) AS z_score
       FROM pace p LEFT JOIN hs h USING (customer_id, category))"""

PACE_PROJECTION_SQL = with_clean(_PACE_CTE + "\nSELECT customer_id, category, window_spend, projected_spend FROM pace")
Z_SCORES_SQL = with_clean(
    _PACE_CTE + "\nSELECT customer_id, category, projected_spend, hist_mean, hist_std, z_score FROM zs"
)

_ALERTS_CTE = (
    _FEATURE_CTE
    + _CAPS_CTE
    + _PACE_CTE
    + """,
a0 AS (SELECT z.*, CASE WHEN greatest(c.recommended_budget_cap, z.hist_mean) IS NULL THEN NULL
                   ELSE greatest(greatest(c.recommended_budget_cap, z.hist_mean), 25) END AS budget_cap,
              coalesce(z.z_score, 0) AS z
       FROM zs z LEFT JOIN caps c USING (customer_id, category)),
a1 AS (SELECT *, CASE WHEN budget_cap IS NULL THEN 0
                   ELSE round((projected_spend - budget_cap) / budget_cap * 100, 1) END AS overage_pct FROM a0),
a2 AS (SELECT *, abs(z) >= 2.5 AS tz, budget_cap IS NOT NULL AND overage_pct > 25 AS tov FROM a1),
alerts AS (
  SELECT customer_id, category,
    CASE WHEN (tz AND tov) OR overage_pct > 30 OR abs(z) > 3 THEN 'high'
         WHEN overage_pct > 10 OR abs(z) > 2.5 THEN 'medium' ELSE 'low' END AS severity,
    list_filter([CASE WHEN tz THEN 'z_score' END, CASE WHEN tov THEN 'pace_overage' END], lambda t: t IS NOT NULL) AS triggers,
    window_spend, projected_spend, budget_cap, overage_pct, z AS z_score,
    concat_ws('; ',
      CASE WHEN tov THEN 'on pace to exceed ' || category || ' cap by ' || printf('%.0f', overage_pct) || '%' END,
      CASE WHEN tz THEN 'spend ' || printf('%.1f', abs(z)) || 'sigma ' || CASE WHEN z > 0 THEN 'above' ELSE 'below' END
                        || ' historical average' END) AS msg0
  FROM a2 WHERE (tz AND tov) OR overage_pct > 100),
alerts_f AS (SELECT * EXCLUDE (msg0), upper(left(msg0, 1)) || lower(substr(msg0, 2)) AS message FROM alerts),
sorted AS (SELECT *, row_number() OVER (ORDER BY CASE severity WHEN 'high' THEN 0 WHEN 'medium' THEN 1 ELSE 2 END,
                                        overage_pct DESC, customer_id, category) AS position FROM alerts_f)"""
)

PACE_ANOMALIES_SQL = with_clean(_ALERTS_CTE + "\nSELECT * EXCLUDE (position) FROM sorted")
ALERTS_SORTED_SQL = with_clean(
    _ALERTS_CTE + "\nSELECT position, customer_id, category, severity, overage_pct FROM sorted"
)
TOP_ALERTS_SQL = with_clean(
    _ALERTS_CTE
    + """
SELECT CAST(rank AS INTEGER) AS rank, customer_id, category, overage_pct, severity FROM
  (SELECT *, row_number() OVER (ORDER BY overage_pct DESC, customer_id, category) AS rank FROM sorted) WHERE rank <= 10"""
)
ALERT_KPIS_SQL = with_clean(
    _ALERTS_CTE
    + "\nSELECT count(*) AS n_alerts, count(DISTINCT customer_id) AS n_customers, "
    "count(*) FILTER (WHERE severity = 'high') AS n_high FROM sorted"
)
ALERTS_BY_CATEGORY_SQL = with_clean(_ALERTS_CTE + "\nSELECT category, count(*) AS n_alerts FROM sorted GROUP BY ALL")
ALERTS_BY_SEVERITY_SQL = with_clean(_ALERTS_CTE + "\nSELECT severity, count(*) AS n_alerts FROM sorted GROUP BY ALL")

# ---- health -------------------------------------------------------------------


def _health_inputs(spark: SparkSession, data_dir: str):
    txns = days(spark, data_dir)
    own30 = fc.own_forecast_30d(txns, config(spark, data_dir))
    raw = hl.health_raw(txns, own30, AS_OF)
    return txns, own30, raw


def spend_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.spend_cv(hl.customer_months(clean(spark, data_dir), AS_OF))


def mom_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.mom_volatility(hl.customer_months(clean(spark, data_dir), AS_OF))


def avg_monthly_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.avg_monthly_12m(clean(spark, data_dir), AS_OF)


@stored
def health_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return _health_inputs(spark, data_dir)[2]


@stored
def health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.health_scores(health_raw(spark, data_dir))


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.grade_distribution(health_scores(spark, data_dir))


def score_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.score_population(health_scores(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.score_histogram(health_scores(spark, data_dir))


def score_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.score_rank(health_scores(spark, data_dir))


def whatif_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, own30, raw = _health_inputs(spark, data_dir)
    scores = hl.health_scores(raw)
    req = tables.read_whatif_requests(spark, data_dir)
    return hl.whatif_scores(req, raw, scores, own30, agg.baseline_summary(txns).select("customer_id", "category", "total_spend"))


def whatif_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, own30, raw = _health_inputs(spark, data_dir)
    req = tables.read_whatif_requests(spark, data_dir)
    return hl.whatif_forecasts(req, hl.health_scores(raw), own30)


_CM = f""",
cmo AS (SELECT customer_id, date_trunc('month', txn_date) AS month, sum(amount) AS t
        FROM clean WHERE txn_date <= DATE '{AS_OF}' GROUP BY ALL),
scv AS (SELECT customer_id, count(*) AS n_months,
          CASE WHEN count(*) < 2 OR avg(t) <= 0 THEN 1.0 ELSE stddev_samp(t) / avg(t) END AS spend_cv FROM cmo GROUP BY ALL),
mv AS (SELECT customer_id, CASE WHEN count(*) < 2 THEN 1.0 ELSE avg(step) END AS mom_volatility FROM
        (SELECT customer_id, abs(t - lag(t) OVER w) / CASE WHEN lag(t) OVER w <= 0 THEN 1 ELSE lag(t) OVER w END AS step
         FROM cmo WINDOW w AS (PARTITION BY customer_id ORDER BY month)) GROUP BY ALL),
a12 AS (SELECT customer_id, avg(s) AS actual_avg_monthly FROM
         (SELECT customer_id, date_trunc('month', txn_date) AS m, sum(amount) AS s FROM clean
          WHERE txn_date > DATE '{AS_OF}' - INTERVAL 12 MONTH AND txn_date <= DATE '{AS_OF}' GROUP BY ALL) GROUP BY ALL)"""

SPEND_CV_SQL = with_clean(_CM + "\nSELECT * FROM scv")
MOM_VOLATILITY_SQL = with_clean(_CM + "\nSELECT * FROM mv")
AVG_MONTHLY_12M_SQL = with_clean(_CM + "\nSELECT * FROM a12")

_HEALTH_CTE = (
    _FEATURE_CTE
    + _CM
    + f""",
tt AS (SELECT customer_id,
         sum(CASE WHEN category IN ('Groceries', 'Housing and Utilities', 'Medical/Dental') THEN amount ELSE 0 END) AS ess,
         sum(amount) AS total_spend FROM clean WHERE txn_date <= DATE '{AS_OF}' GROUP BY ALL),
span AS (SELECT greatest((DATE '{AS_OF}' - min(txn_date)) / 30.0, 1) AS ms FROM clean WHERE txn_date <= DATE '{AS_OF}'),
f30 AS (SELECT customer_id, sum(own) AS fc FROM own30 GROUP BY ALL),
hr0 AS (SELECT tt.customer_id, CASE WHEN tt.total_spend = 0 THEN 0 ELSE tt.ess / tt.total_spend END AS essentials_ratio,
          scv.spend_cv, mv.mom_volatility, coalesce(a12.actual_avg_monthly, tt.total_spend / span.ms) AS actual,
          tt.total_spend, f30.fc
        FROM tt JOIN scv USING (customer_id) JOIN mv USING (customer_id) LEFT JOIN a12 USING (customer_id)
        LEFT JOIN f30 USING (customer_id), span),
hr1 AS (SELECT *, coalesce(fc, actual) AS forecast_30d FROM hr0),
hr AS (SELECT customer_id, 1 / (1 + spend_cv) AS raw_stability,
         greatest(0, 1 - 2 * abs(essentials_ratio - 0.5)) AS raw_essentials,
         1 / (1 + mom_volatility) AS raw_volatility,
         (CASE WHEN forecast_30d = 0 THEN 0 ELSE least(greatest((forecast_30d - actual) / forecast_30d, -1), 1) END + 1) / 2 AS raw_savings,
         essentials_ratio, spend_cv, mom_volatility,
         CASE WHEN forecast_30d = 0 THEN 0 ELSE least(greatest((forecast_30d - actual) / forecast_30d, -1), 1) END AS savings_gap,
         actual AS actual_avg_monthly, forecast_30d, total_spend FROM hr1),
b AS (SELECT min(raw_stability) AS l1, max(raw_stability) AS h1, min(raw_essentials) AS l2, max(raw_essentials) AS h2,
        min(raw_volatility) AS l3, max(raw_volatility) AS h3, min(raw_savings) AS l4, max(raw_savings) AS h4 FROM hr),
sc0 AS (SELECT hr.customer_id,
          CASE WHEN h1 = l1 THEN 0.5 ELSE least(greatest((raw_stability - l1) / (h1 - l1), 0), 1) END AS stability_score,
          CASE WHEN h2 = l2 THEN 0.5 ELSE least(greatest((raw_essentials - l2) / (h2 - l2), 0), 1) END AS essentials_score,
          CASE WHEN h3 = l3 THEN 0.5 ELSE least(greatest((raw_volatility - l3) / (h3 - l3), 0), 1) END AS volatility_score,
          CASE WHEN h4 = l4 THEN 0.5 ELSE least(greatest((raw_savings - l4) / (h4 - l4), 0), 1) END AS savings_score
        FROM hr, b),
sc AS (SELECT customer_id, round(25 * (stability_score + essentials_score + volatility_score + savings_score), 1) AS score,
         stability_score, essentials_score, volatility_score, savings_score FROM sc0),
hs AS (SELECT customer_id, score,
         CASE WHEN score >= 80 THEN 'A' WHEN score >= 65 THEN 'B' WHEN score >= 50 THEN 'C' WHEN score >= 35 THEN 'D' ELSE 'F' END AS grade,
         CASE WHEN score >= 80 THEN 'Excellent' WHEN score >= 65 THEN 'Good' WHEN score >= 50 THEN 'Fair'
              WHEN score >= 35 THEN 'Needs Attention' ELSE 'At Risk' END AS label,
         stability_score, essentials_score, volatility_score, savings_score FROM sc)"""
)

HEALTH_RAW_SQL = with_clean(_HEALTH_CTE.replace(_PACE_CTE, "") + "\nSELECT * FROM hr")
HEALTH_SCORES_SQL = with_clean(_HEALTH_CTE + "\nSELECT * FROM hs")
GRADE_DISTRIBUTION_SQL = with_clean(_HEALTH_CTE + "\nSELECT grade, count(*) AS n_customers FROM hs GROUP BY ALL")
SCORE_POPULATION_SQL = with_clean(
    _HEALTH_CTE + "\nSELECT count(*) AS n_customers, median(score) AS median_score, avg(score) AS mean_score FROM hs"
)
SCORE_HISTOGRAM_SQL = with_clean(
    _HEALTH_CTE
    + """
SELECT CAST(b AS INTEGER) AS bin, b * 5.0 AS bin_start,
  (SELECT count(*) FROM hs WHERE least(floor(score / 5), 19) = b) AS n_customers
FROM (SELECT unnest(range(20)) AS b)"""
)
SCORE_RANK_SQL = with_clean(
    _HEALTH_CTE
    + """,
rk AS (SELECT customer_id, score, rank() OVER (ORDER BY score) AS rank, count(*) OVER () AS n FROM hs)
SELECT customer_id, score, rank, round((1 - (rank - 1) / n) * 100, 1) AS pct,
  100 - round((1 - (rank - 1) / n) * 100, 1) AS better_than FROM rk"""
)

# ---- peers --------------------------------------------------------------------


def category_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.category_percentile(agg.category_totals(days(spark, data_dir)))


def _peers(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = days(spark, data_dir)
    caps = cut_lineage(sim.budget_caps(txns, config(spark, data_dir)))
    pct = pr.category_percentile(agg.category_totals(txns))
    return pr.peer_benchmarks(caps, pct)


@stored
def peer_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _peers(spark, data_dir)


def peer_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON record per customer with all its comparisons, and return them."""
    path, nested = run_dir(spark, "peer_nested"), pr.peer_nested(_peers(spark, data_dir))
    nested.write.json(path)
    return spark.read.schema(nested.schema).json(path)


def peer_unnested(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.peer_unnested(pr.peer_nested(_peers(spark, data_dir)))


def peer_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.peer_unpivot(_peers(spark, data_dir))


def peer_direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.peer_direction_counts(_peers(spark, data_dir))


_PCT_CTE = """,
ctot AS (SELECT customer_id, category, sum(amount) AS total_spend FROM clean GROUP BY ALL),
pct AS (SELECT a.customer_id, a.category, a.total_spend,
          round((count(*) FILTER (WHERE b.total_spend < a.total_spend) + count(*) FILTER (WHERE b.total_spend <= a.total_spend)
                 + CASE WHEN count(*) FILTER (WHERE b.total_spend <= a.total_spend) > count(*) FILTER (WHERE b.total_spend < a.total_spend)
                        THEN 1 ELSE 0 END) * 50.0 / count(*), 1) AS category_percentile
        FROM ctot a JOIN ctot b USING (category) GROUP BY a.customer_id, a.category, a.total_spend)"""

CATEGORY_PERCENTILE_SQL = with_clean(_PCT_CTE + "\nSELECT * FROM pct")

_PEERS_CTE = (
    _FEATURE_CTE
    + _CAPS_CTE
    + _PCT_CTE
    + """,
pb0 AS (SELECT c.customer_id, c.category, c.own_forecast_30d, c.cf_predicted_spend AS peer_forecast_30d,
          CASE WHEN c.cf_predicted_spend = 0 THEN NULL
               ELSE round((c.own_forecast_30d - c.cf_predicted_spend) / c.cf_predicted_spend * 100, 1) END AS vs_peers_pct,
          p.category_percentile
        FROM caps c LEFT JOIN pct p USING (customer_id, category)),
pb1 AS (SELECT *, CAST(round_even(category_percentile, 0) AS INTEGER) AS p FROM pb0),
pb2 AS (SELECT *, CASE WHEN p >= 75 THEN 'top ' || (100 - p) || 'th percentile'
                       WHEN p <= 25 THEN 'bottom ' || p || 'th percentile' ELSE p || 'th percentile' END AS rl FROM pb1),
peers AS (SELECT customer_id, category, own_forecast_30d, peer_forecast_30d, vs_peers_pct, category_percentile,
   CASE WHEN vs_peers_pct IS NULL OR abs(vs_peers_pct) < 5 THEN 'neutral' WHEN vs_peers_pct > 0 THEN 'above' ELSE 'below' END AS direction,
   CASE WHEN vs_peers_pct IS NULL OR category_percentile IS NULL THEN 'No comparison data available for ' || category || '.'
        WHEN abs(vs_peers_pct) < 5 THEN 'You spend about the same on ' || category || ' as similar users (' || rl || ' overall).'
        ELSE 'You spend ' || printf('%.0f', abs(vs_peers_pct)) || CASE WHEN vs_peers_pct > 0 THEN '% more on ' ELSE '% less on ' END
             || category || ' than similar users (' || rl || ' overall).' END AS insight
  FROM pb2)"""
)

PEER_BENCHMARKS_SQL = with_clean(_PEERS_CTE + "\nSELECT * FROM peers")
PEER_UNPIVOT_SQL = with_clean(
    _PEERS_CTE
    + """
SELECT customer_id, category, 'own' AS series, own_forecast_30d AS value FROM peers
UNION ALL SELECT customer_id, category, 'peers', peer_forecast_30d FROM peers"""
)
PEER_DIRECTION_COUNTS_SQL = with_clean(_PEERS_CTE + "\nSELECT direction, count(*) AS n_pairs FROM peers GROUP BY ALL")
PEER_UNNESTED_SQL = with_clean(
    _PEERS_CTE
    + """
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id
         ORDER BY vs_peers_pct IS NULL, abs(vs_peers_pct) DESC, category) AS INTEGER) AS position,
  category, vs_peers_pct, direction FROM peers"""
)

_ESS = "('Groceries', 'Housing and Utilities', 'Medical/Dental')"

_WHATIF_CTE = (
    _HEALTH_CTE
    + f""",
req AS (SELECT * FROM whatif_requests WHERE multiplier BETWEEN 0.1 AND 3.0),
bt AS (SELECT customer_id, category, sum(amount) AS t FROM clean GROUP BY ALL),
tots AS (SELECT customer_id, sum(CASE WHEN category IN {_ESS} THEN t ELSE 0 END) AS ess_t, sum(t) AS all_t
         FROM bt GROUP BY ALL),
w0 AS (SELECT r.request_id, r.customer_id, r.category, r.multiplier, hs.score AS old_score, hs.stability_score,
         hs.volatility_score, hs.essentials_score, hr.actual_avg_monthly, hr.forecast_30d, hr.essentials_ratio,
         coalesce(o.own, 0) AS f, coalesce(bt.t, 0) AS c, coalesce(tots.ess_t, 0) AS ess_t,
         coalesce(tots.all_t, 0) AS all_t
       FROM req r JOIN hs ON hs.customer_id = r.customer_id JOIN hr ON hr.customer_id = r.customer_id
       LEFT JOIN own30 o ON o.customer_id = r.customer_id AND o.category = r.category
       LEFT JOIN bt ON bt.customer_id = r.customer_id AND bt.category = r.category
       LEFT JOIN tots ON tots.customer_id = r.customer_id),
w1 AS (SELECT *,
         least(greatest((forecast_30d - (actual_avg_monthly + f * (multiplier - 1))) / greatest(forecast_30d, 1), -1), 1) AS gap,
         CASE WHEN category IN {_ESS} THEN
           CASE WHEN all_t - c + c * multiplier <= 0 THEN 0
                ELSE (ess_t - c + c * multiplier) / (all_t - c + c * multiplier) END
         ELSE essentials_ratio END AS ratio2 FROM w0),
w2 AS (SELECT w1.*, CASE WHEN h4 = l4 THEN 0.5 ELSE ((gap + 1) / 2 - l4) / (h4 - l4) END AS sav,
         CASE WHEN category IN {_ESS} THEN
           CASE WHEN h2 = l2 THEN 0.5 ELSE (greatest(0, 1 - 2 * abs(ratio2 - 0.5)) - l2) / (h2 - l2) END
         ELSE essentials_score END AS ess FROM w1, b)"""
)

WHATIF_SCORES_SQL = with_clean(
    _WHATIF_CTE
    + """
SELECT request_id, customer_id, category, multiplier, old_score,
  25 * (stability_score + ess + volatility_score + sav) AS new_score,
  CASE WHEN 25 * (stability_score + ess + volatility_score + sav) >= 80 THEN 'A'
       WHEN 25 * (stability_score + ess + volatility_score + sav) >= 65 THEN 'B'
       WHEN 25 * (stability_score + ess + volatility_score + sav) >= 50 THEN 'C'
       WHEN 25 * (stability_score + ess + volatility_score + sav) >= 35 THEN 'D' ELSE 'F' END AS new_grade,
  gap AS new_savings_gap, ratio2 AS new_essentials_ratio FROM w2"""
)

WHATIF_FORECASTS_SQL = with_clean(
    _WHATIF_CTE
    + """
SELECT r.request_id, o.category, o.own AS before,
  CASE WHEN o.category = r.category THEN o.own * r.multiplier ELSE o.own END AS after
FROM req r JOIN hs ON hs.customer_id = r.customer_id JOIN own30 o ON o.customer_id = r.customer_id"""
)
