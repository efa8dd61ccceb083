"""Forecasting jobs: decayed averages, velocity, serving and the walk-forward backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import aggregates as agg
from spendlens.operators import backtest as bt
from spendlens.operators import forecast as fc
from spendlens.plans.common import clean, config, days, stored, with_clean

EWMA_DECAY = 0.1


def ewma_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.ewma_forecast(clean(spark, data_dir), EWMA_DECAY)


_PM = """,
pm AS (SELECT customer_id, category, year(txn_date) * 12 + month(txn_date) AS mi, sum(amount) AS s FROM clean GROUP BY ALL),
pmx AS (SELECT *, max(mi) OVER (PARTITION BY customer_id, category) - mi AS m FROM pm)"""

EWMA_FORECAST_SQL = with_clean(
    _PM
    + f""",
e AS (SELECT customer_id, category, sum(exp(-{EWMA_DECAY} * m) * s) / sum(exp(-{EWMA_DECAY} * m)) AS e FROM pmx GROUP BY ALL)
SELECT customer_id, category, h AS horizon_days, e * h / 30.0 AS forecast
FROM e, (SELECT unnest([7, 30, 365]) AS h)"""
)


def velocity_pair_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.velocity_pair_asof(clean(spark, data_dir))


_VEL = """
  sum(CASE WHEN d BETWEEN 0 AND 89 THEN a ELSE 0 END) AS recent,
  sum(CASE WHEN d BETWEEN 365 AND 454 THEN a ELSE 0 END) AS prior"""
_VEL_V = "CASE WHEN prior <= 0 THEN 1.0 ELSE least(greatest(recent / prior, 0.5), 2.0) END AS velocity"

VELOCITY_PAIR_ASOF_SQL = with_clean(
    f""",
pd AS (SELECT customer_id, category, txn_date, sum(amount) AS a FROM clean GROUP BY ALL),
x AS (SELECT *, max(txn_date) OVER (PARTITION BY customer_id, category) AS as_of FROM pd),
v AS (SELECT customer_id, category, as_of, {_VEL} FROM (SELECT *, as_of - txn_date AS d FROM x) GROUP BY ALL)
SELECT customer_id, category, as_of, recent, prior, {_VEL_V} FROM v"""
)


def velocity_global_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.velocity_global_asof(clean(spark, data_dir))


VELOCITY_GLOBAL_ASOF_SQL = with_clean(
    f""",
v AS (SELECT customer_id, category, {_VEL.replace(" a ", " amount ")}
      FROM (SELECT *, (SELECT max(txn_date) FROM clean) - txn_date AS d FROM clean) GROUP BY ALL)
SELECT customer_id, category, recent, prior, {_VEL_V} FROM v"""
)


def spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.spend_share(clean(spark, data_dir))


SPEND_SHARE_SQL = with_clean(
    """,
p AS (SELECT customer_id, category, sum(amount) AS pair_total FROM clean GROUP BY ALL)
SELECT customer_id, category, pair_total, sum(pair_total) OVER (PARTITION BY category) AS category_total,
  pair_total / sum(pair_total) OVER (PARTITION BY category) AS share FROM p"""
)


def category_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.category_ewma(clean(spark, data_dir), config(spark, data_dir))


_CAT_EWMA_CTE = """,
cm AS (SELECT category, year(txn_date) * 12 + month(txn_date) AS mi, sum(amount) AS s FROM clean GROUP BY ALL),
cmx AS (SELECT *, max(mi) OVER (PARTITION BY category) - mi AS m FROM cm),
ce AS (SELECT c.category,
         coalesce(sum(exp(-c.decay * m) * s) / sum(exp(-c.decay * m)), 0) AS e1,
         coalesce(sum(exp(-c.decay / 2 * m) * s) / sum(exp(-c.decay / 2 * m)), 0) AS e2,
         coalesce(sum(s), 0) AS cat_total
       FROM model_config c LEFT JOIN cmx USING (category) GROUP BY ALL),
cat AS (SELECT category, h AS horizon_days, e1 * h / 30.0 AS cat_ewma, e2 * h / 30.0 AS pooled_ewma, cat_total
        FROM ce, (SELECT unnest([7, 30, 365]) AS h))"""

CATEGORY_EWMA_SQL = with_clean(_CAT_EWMA_CTE + "\nSELECT * FROM cat")

_SERVE_CTE = (
    _PM
    + _CAT_EWMA_CTE
    + f""",
own AS (SELECT customer_id, category, sum(exp(-c.decay * m) * s) / sum(exp(-c.decay * m)) AS e
        FROM pmx JOIN model_config c USING (category) GROUP BY ALL),
pd AS (SELECT customer_id, category, txn_date, sum(amount) AS a, count(*) AS n FROM clean GROUP BY ALL),
pv AS (SELECT customer_id, category, sum(n) AS n, sum(a) AS pair_total, {_VEL}
       FROM (SELECT *, max(txn_date) OVER (PARTITION BY customer_id, category) - txn_date AS d FROM pd) GROUP BY ALL),
feat AS (SELECT o.customer_id, o.category, o.e, pv.n, pv.pair_total, {_VEL_V}, c.shrink_k, c.residual_std_frac
         FROM own o JOIN pv USING (customer_id, category) JOIN model_config c USING (category)),
hz AS (SELECT f.*, CAST(h AS BIGINT) AS horizon_days, f.e * h / 30.0 AS own_h FROM feat f, (SELECT unnest([7, 30, 365]) AS h))"""
)

_BAND = """
SELECT customer_id, category, horizon_days, greatest(0, point) AS forecasted_spend,
  greatest(0, point - point * residual_std_frac * 1.2815515655446004) AS ci_low,
  point + point * residual_std_frac * 1.2815515655446004 AS ci_high, '{model}' AS model_used
FROM ({inner})"""


@stored
def serve_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.serve_baseline(days(spark, data_dir), config(spark, data_dir))


SERVE_BASELINE_SQL = with_clean(
    _SERVE_CTE + _BAND.format(model="baseline", inner="SELECT *, own_h * velocity AS point FROM hz")
)


def serve_hierarchical(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.serve_hierarchical(days(spark, data_dir), config(spark, data_dir))


SERVE_HIERARCHICAL_SQL = with_clean(
    _SERVE_CTE
    + _BAND.format(
        model="hierarchical",
        inner="""SELECT hz.*, (n / (n + shrink_k) * own_h + (1 - n / (n + shrink_k)) * cat.cat_ewma
                   * CASE WHEN cat.cat_total > 0 THEN pair_total / cat.cat_total ELSE 0 END) * velocity AS point
                 FROM hz JOIN cat USING (category, horizon_days)""",
    )
)


def forecast_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_pivot(fc.serve_baseline(days(spark, data_dir), config(spark, data_dir)))


FORECAST_PIVOT_SQL = (
    "WITH sb AS ("
    + SERVE_BASELINE_SQL
    + """)
SELECT category, avg(forecasted_spend) FILTER (WHERE horizon_days = 7) AS h7,
  avg(forecasted_spend) FILTER (WHERE horizon_days = 30) AS h30,
  avg(forecasted_spend) FILTER (WHERE horizon_days = 365) AS h365 FROM sb GROUP BY ALL"""
)


def models_used(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.models_used(config(spark, data_dir))


MODELS_USED_SQL = "SELECT model, count(*) AS n_categories FROM model_config GROUP BY ALL"


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.ensemble_weights(config(spark, data_dir))


ENSEMBLE_WEIGHTS_SQL = """
WITH i AS (SELECT category, 1 / greatest(wape_baseline, 1) AS b, 1 / greatest(wape_hierarchical, 1) AS h,
                  1 / greatest(wape_sarimax, 1) AS s FROM model_config)
SELECT category, b / (b + h + s) AS w_baseline, h / (b + h + s) AS w_hierarchical, s / (b + h + s) AS w_sarimax FROM i"""


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: total spend, sum of own 30-day forecasts and top category."""
    txns = days(spark, data_dir)
    totals = agg.category_totals(txns)
    cust = totals.groupBy("customer_id").agg(F.sum("total_spend").alias("total_spend"))
    top = agg.top_categories(totals, 1).select("customer_id", F.col("category").alias("top_category"))
    f30 = fc.own_forecast_30d(txns, config(spark, data_dir)).groupBy("customer_id").agg(F.sum("own").alias("f"))
    return (
        cust.join(f30, "customer_id", "left")
        .join(top, "customer_id", "left")
        .select("customer_id", "total_spend", F.coalesce("f", F.lit(0.0)).alias("forecast_30d"), "top_category")
    )


OVERVIEW_KPIS_SQL = with_clean(
    _SERVE_CTE
    + """,
sb AS (SELECT customer_id, sum(greatest(0, own_h * velocity)) AS f FROM hz WHERE horizon_days = 30 GROUP BY ALL),
t AS (SELECT customer_id, category, sum(amount) AS total_spend FROM clean GROUP BY ALL),
top AS (SELECT customer_id, category FROM
         (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY total_spend DESC, category) AS r FROM t) WHERE r = 1)
SELECT c.customer_id, c.total_spend, coalesce(sb.f, 0) AS forecast_30d, top.category AS top_category
FROM (SELECT customer_id, sum(total_spend) AS total_spend FROM t GROUP BY ALL) c
LEFT JOIN sb USING (customer_id) LEFT JOIN top USING (customer_id)"""
)


def folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.folds(clean(spark, data_dir))


_FOLDS_CTE = """,
mx AS (SELECT max(txn_date) AS mx FROM clean WHERE txn_date <= DATE '2025-01-13'),
c0 AS (SELECT CASE WHEN (last_day(mx - INTERVAL 30 DAY) - INTERVAL 1 DAY) + INTERVAL 30 DAY > mx
             THEN last_day(date_trunc('month', last_day(mx - INTERVAL 30 DAY)) - INTERVAL 1 MONTH) - INTERVAL 1 DAY
             ELSE last_day(mx - INTERVAL 30 DAY) - INTERVAL 1 DAY END AS c0 FROM mx),
fo AS (SELECT CAST(i AS INTEGER) AS fold,
         CAST(last_day(date_trunc('month', c0) - to_months(i)) - INTERVAL 1 DAY AS DATE) AS cutoff
       FROM c0, (SELECT unnest(range(10)) AS i)),
folds AS (SELECT fold, cutoff, CAST(cutoff + INTERVAL 1 DAY AS DATE) AS actual_start,
            CAST(cutoff + INTERVAL 30 DAY AS DATE) AS actual_end FROM fo)"""

FOLDS_SQL = with_clean(_FOLDS_CTE + "\nSELECT * FROM folds")


def fold_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.fold_actuals(clean(spark, data_dir))


_FOLD_ACTUALS_CTE = """,
fa AS (SELECT k.category, f.fold,
         (SELECT count(*) FROM clean c WHERE c.category = k.category AND c.txn_date <= f.cutoff) AS train_txns,
         coalesce((SELECT sum(amount) FROM clean c WHERE c.category = k.category
                   AND c.txn_date BETWEEN f.actual_start AND f.actual_end), 0) AS actual
       FROM (SELECT DISTINCT category FROM clean) k, folds f)"""

FOLD_ACTUALS_SQL = with_clean(_FOLDS_CTE + _FOLD_ACTUALS_CTE + "\nSELECT * FROM fa")

_FOLD_PRED_CTE = """,
tm AS (SELECT c.category, f.fold, year(c.txn_date) * 12 + month(c.txn_date) AS mi, sum(c.amount) AS s
       FROM clean c JOIN folds f ON c.txn_date <= f.cutoff GROUP BY ALL),
tmx AS (SELECT *, max(mi) OVER (PARTITION BY category, fold) - mi AS m FROM tm)"""


def backtest_wape(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.backtest_wape(days(spark, data_dir), config(spark, data_dir))


BACKTEST_WAPE_SQL = with_clean(
    _FOLDS_CTE
    + _FOLD_ACTUALS_CTE
    + _FOLD_PRED_CTE
    + """,
p AS (SELECT k.category, k.decay, f.fold,
        coalesce((SELECT sum(exp(-k.decay * m) * s) / sum(exp(-k.decay * m)) FROM tmx
                  WHERE tmx.category = k.category AND tmx.fold = f.fold), 0) AS pred,
        coalesce((SELECT actual FROM fa WHERE fa.category = k.category AND fa.fold = f.fold), 0) AS actual
      FROM model_config k, folds f)
SELECT category, decay, 100 * sum(abs(pred - actual)) / greatest(sum(actual), 1) AS wape,
  stddev_pop((pred - actual) / greatest(actual, 1)) AS residual_frac
FROM p GROUP BY ALL"""
)


def decay_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.decay_search(days(spark, data_dir))


def shrink_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.shrink_search(days(spark, data_dir), config(spark, data_dir))
