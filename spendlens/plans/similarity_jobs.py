"""Similarity and budget-cap jobs over the clean ledger population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import similarity as sim
from spendlens.plans.common import config, days, stored, with_clean
from spendlens.plans.forecast_jobs import _SERVE_CTE
from spendlens.runtime import cut_lineage


def _inputs(spark: SparkSession, data_dir: str):
    txns = days(spark, data_dir)
    cfg = config(spark, data_dir)
    feats = sim.cf_features(txns, cfg)
    customers = sim.customers_of(txns)
    return txns, cfg, feats, customers


def cf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.cf_features(days(spark, data_dir), config(spark, data_dir))


def feature_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, feats, customers = _inputs(spark, data_dir)
    return sim.feature_minmax(feats, customers)


def cf_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, feats, customers = _inputs(spark, data_dir)
    return sim.cf_normalized(feats, customers, sim.feature_minmax(feats, customers))


def feature_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer, one column per (category, feature) named ``category__feature`` (absent 0)."""
    txns, _, feats, _ = _inputs(spark, data_dir)
    cells = sim.categories_of(txns).crossJoin(
        spark.createDataFrame([(f,) for f in sim.FEATURES], "feature string")
    )
    names = [r[0] for r in cells.select(F.concat_ws("__", "category", "feature")).orderBy(1).collect()]
    keyed = feats.select("customer_id", F.concat_ws("__", "category", "feature").alias("cell"), "value")
    # Conditional aggregation = pivot with a fixed, sorted column list.  Every
    # customer has at least one present pair, so every customer gets a row.
    # Columns are never referenced by name afterwards: categories differing only
    # in case ("Books", "books") would be ambiguous to the case-insensitive resolver.
    # Such names are numbered in order, as file formats refuse them too.
    seen: dict[str, int] = {}
    columns = []
    for name in names:
        seen[name.lower()] = seen.get(name.lower(), 0) + 1
        columns.append(name if seen[name.lower()] == 1 else f"{name}__{seen[name.lower()]}")
    return keyed.groupBy("customer_id").agg(
        *[F.coalesce(F.max(F.when(F.col("cell") == n, F.col("value"))), F.lit(0.0)).alias(c) for n, c in zip(names, columns, strict=True)]
    )


def cf_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.cf_neighbors(days(spark, data_dir), config(spark, data_dir))


def cf_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.cf_neighbors_approx(days(spark, data_dir), config(spark, data_dir))


@stored
def budget_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caps for all customers; also stores the dense feature matrix that uploads are compared with later."""
    txns, cfg = days(spark, data_dir), config(spark, data_dir)
    feats, customers = cut_lineage(sim.cf_features(txns, cfg), "cf_features"), sim.customers_of(txns)
    minmax = cut_lineage(sim.feature_minmax(feats, customers), "feature_minmax")
    cut_lineage(sim.cf_normalized(feats, customers, minmax), "reference_feature_matrix")
    vectors = cut_lineage(sim.customer_vectors(feats, customers, sim.cell_index(minmax)), "vectors")
    return sim.budget_caps(txns, cfg, cut_lineage(sim.blocked_top_k(vectors, vectors), "neighbors"), feats)


_FEATURE_CTE = (
    _SERVE_CTE
    + """,
own30 AS (SELECT customer_id, category, greatest(0, own_h * velocity) AS own FROM hz WHERE horizon_days = 30),
pdd AS (SELECT customer_id, category, txn_date, sum(amount) AS amount FROM clean GROUP BY ALL),
r30 AS (SELECT a.customer_id, a.category, max(s) AS max30d FROM
          (SELECT a.customer_id, a.category, a.txn_date, sum(b.amount) AS s FROM pdd a JOIN pdd b
            ON a.customer_id = b.customer_id AND a.category = b.category
           AND b.txn_date BETWEEN a.txn_date - INTERVAL 29 DAY AND a.txn_date GROUP BY ALL) a GROUP BY ALL),
vg AS (SELECT customer_id, category,
         CASE WHEN prior <= 0 THEN 1.0 ELSE least(greatest(recent / prior, 0.5), 2.0) END AS velocity
       FROM (SELECT customer_id, category,
               sum(CASE WHEN d BETWEEN 0 AND 89 THEN amount ELSE 0 END) AS recent,
               sum(CASE WHEN d BETWEEN 365 AND 454 THEN amount ELSE 0 END) AS prior
             FROM (SELECT *, (SELECT max(txn_date) FROM clean) - txn_date AS d FROM clean) GROUP BY ALL)),
wide AS (SELECT b.customer_id, b.category, coalesce(o.own, 0) AS forecast, b.t / b.n AS avg_txn,
           CAST(b.n AS DOUBLE) AS n_txn, r.max30d, v.velocity
         FROM (SELECT customer_id, category, sum(amount) AS t, count(*) AS n FROM clean GROUP BY ALL) b
         JOIN r30 r USING (customer_id, category) JOIN vg v USING (customer_id, category)
         LEFT JOIN own30 o USING (customer_id, category)),
feats AS (UNPIVOT wide ON forecast, avg_txn, n_txn, max30d, velocity INTO NAME feature VALUE value),
cust AS (SELECT DISTINCT customer_id FROM clean),
mm AS (SELECT category, feature,
         CASE WHEN count(*) < (SELECT count(*) FROM cust) THEN least(min(value), 0) ELSE min(value) END AS min_value,
         CASE WHEN count(*) < (SELECT count(*) FROM cust) THEN greatest(max(value), 0) ELSE max(value) END AS max_value
       FROM feats GROUP BY ALL),
norm AS (SELECT c.customer_id, m.category, m.feature,
           (coalesce(f.value, 0) - m.min_value)
             / CASE WHEN m.max_value = m.min_value THEN 1 ELSE m.max_value - m.min_value END AS value
         FROM cust c CROSS JOIN mm m LEFT JOIN feats f USING (customer_id, category, feature)),
vec AS (SELECT customer_id, list(value ORDER BY category, feature) AS v FROM norm GROUP BY ALL),
vn AS (SELECT customer_id, v, CASE WHEN sqrt(list_dot_product(v, v)) = 0 THEN 1 ELSE sqrt(list_dot_product(v, v)) END AS nv FROM vec),
nbr AS (SELECT * FROM (
          SELECT a.customer_id, b.customer_id AS neighbor_id, list_dot_product(a.v, b.v) / (a.nv * b.nv) AS similarity,
            row_number() OVER (PARTITION BY a.customer_id ORDER BY list_dot_product(a.v, b.v) / (a.nv * b.nv) DESC,
                               b.customer_id DESC) AS rank
          FROM vn a JOIN vn b ON a.customer_id <> b.customer_id) WHERE rank <= 10)"""
)

CF_FEATURES_SQL = with_clean(_FEATURE_CTE + "\nSELECT customer_id, category, feature, value FROM feats")
FEATURE_MINMAX_SQL = with_clean(_FEATURE_CTE + "\nSELECT * FROM mm")
CF_NORMALIZED_SQL = with_clean(_FEATURE_CTE + "\nSELECT * FROM norm")
CF_NEIGHBORS_SQL = with_clean(
    _FEATURE_CTE + "\nSELECT customer_id, CAST(rank AS INTEGER) AS rank, neighbor_id, similarity FROM nbr"
)
_CAPS_CTE = """,
grid AS (SELECT c.customer_id, k.category FROM cust c, (SELECT DISTINCT category FROM clean) k),
num AS (SELECT n.customer_id, o.category, sum(n.similarity * o.own) AS num FROM nbr n JOIN own30 o ON o.customer_id = n.neighbor_id GROUP BY ALL),
ws AS (SELECT customer_id, sum(similarity) AS ws FROM nbr GROUP BY ALL),
x AS (SELECT g.customer_id, g.category, coalesce(o.own, 0) AS own,
        CASE WHEN coalesce(ws.ws, 0) <= 0 THEN coalesce(o.own, 0) ELSE coalesce(num.num, 0) / ws.ws END AS cf,
        least(greatest(coalesce(v.velocity, 0), 0.5), 3.0) AS vel
      FROM grid g LEFT JOIN own30 o USING (customer_id, category) LEFT JOIN vg v USING (customer_id, category)
      LEFT JOIN num USING (customer_id, category) LEFT JOIN ws USING (customer_id)),
caps AS (SELECT customer_id, category, cf AS cf_predicted_spend, own AS own_forecast_30d, vel AS spend_velocity,
  (0.6 * own + 0.4 * cf) * vel * 1.15 AS recommended_budget_cap FROM x)"""

BUDGET_CAPS_SQL = with_clean(_FEATURE_CTE + _CAPS_CTE + "\nSELECT * FROM caps")
