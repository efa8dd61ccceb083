"""Jobs over the clean ledger: cleaning, summaries, calendars and rollups.

Each job has the signature ``job(spark, data_dir) -> DataFrame``.  The
``*_SQL`` constants state the same result in DuckDB SQL over the raw tables
(registered as views under their table names); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import aggregates as agg
from spendlens.operators import daily
from spendlens.plans.common import AS_OF, WINDOW_DAYS, clean, stored, with_clean
from spendlens.sources import tables
from spendlens.sources.ledger import ledger_load_report as _load_report

TRAILING_DAYS = 90


@stored
def normalize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean canonical rows (customer, category, amount, timestamp, date)."""
    return clean(spark, data_dir)


NORMALIZE_LEDGER_SQL = with_clean("SELECT customer_id, category, amount, txn_ts, txn_date FROM clean")


def ledger_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, kept and dropped per first failing check."""
    return _load_report(tables.read_ledger(spark, data_dir))


LEDGER_LOAD_REPORT_SQL = """
WITH r AS (
  SELECT CASE
    WHEN trim(customer_id) IS NULL OR trim(customer_id) = '' OR trim(category) IS NULL OR trim(category) = '' THEN 'bad_key'
    WHEN total_spent IS NULL OR isnan(total_spent) THEN 'bad_amount'
    WHEN transaction_date IS NULL THEN 'bad_date'
    WHEN total_spent <= 0 THEN 'non_positive' END AS reason
  FROM ledger)
SELECT count(*) AS n_rows_in, count(*) FILTER (WHERE reason IS NULL) AS n_rows_out,
  count(*) FILTER (WHERE reason = 'bad_key') AS n_bad_key,
  count(*) FILTER (WHERE reason = 'bad_amount') AS n_bad_amount,
  count(*) FILTER (WHERE reason = 'bad_date') AS n_bad_date,
  count(*) FILTER (WHERE reason = 'non_positive') AS n_non_positive
FROM r"""


@stored
def baseline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.baseline_summary(clean(spark, data_dir))


_PAIR_DAY_CTE = """,
pd AS (SELECT customer_id, category, txn_date, sum(amount) AS amount, count(*) AS n FROM clean GROUP BY ALL),
roll AS (
  SELECT a.customer_id, a.category, a.txn_date, sum(b.amount) AS r30
  FROM pd a JOIN pd b ON a.customer_id = b.customer_id AND a.category = b.category
   AND b.txn_date BETWEEN a.txn_date - INTERVAL 29 DAY AND a.txn_date
  GROUP BY ALL)
"""

BASELINE_SUMMARY_SQL = with_clean(
    _PAIR_DAY_CTE
    + """
SELECT t.customer_id, t.category, t.total_spend, t.total_spend / t.n AS avg_per_transaction,
       t.n AS num_transactions, m.max_30d_spend
FROM (SELECT customer_id, category, sum(amount) AS total_spend, count(*) AS n FROM clean GROUP BY ALL) t
JOIN (SELECT customer_id, category, max(r30) AS max_30d_spend FROM roll GROUP BY ALL) m USING (customer_id, category)"""
)


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.category_totals(clean(spark, data_dir))


CATEGORY_TOTALS_SQL = with_clean("SELECT customer_id, category, sum(amount) AS total_spend FROM clean GROUP BY ALL")


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.monthly_spend(clean(spark, data_dir))


MONTHLY_SPEND_SQL = with_clean(
    "SELECT customer_id, category, date_trunc('month', txn_date)::DATE AS month, sum(amount) AS monthly_spend, "
    "count(*) AS n_txn FROM clean GROUP BY ALL"
)


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_series(clean(spark, data_dir))


DAILY_SPEND_SQL = with_clean(
    """,
cd AS (SELECT category, txn_date, sum(amount) AS amount FROM clean GROUP BY ALL),
span AS (SELECT category, min(txn_date) AS d0, max(txn_date) AS d1 FROM cd GROUP BY ALL),
spine AS (SELECT category, unnest(generate_series(d0, d1, INTERVAL 1 DAY))::DATE AS day FROM span)
SELECT s.category, s.day, coalesce(cd.amount, 0) AS daily_spend
FROM spine s LEFT JOIN cd ON cd.category = s.category AND cd.txn_date = s.day"""
)


def max_30d_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.max_30d_spend(agg.pair_day(clean(spark, data_dir)))


MAX_30D_SPEND_SQL = with_clean(
    _PAIR_DAY_CTE + "SELECT customer_id, category, max(r30) AS max_30d_spend FROM roll GROUP BY ALL"
)

_HIST_CTE = f""",
hm AS (
  SELECT customer_id, category, date_trunc('month', txn_date) AS month, sum(amount) AS s
  FROM clean WHERE txn_date < DATE '{AS_OF}' - INTERVAL {WINDOW_DAYS - 1} DAY GROUP BY ALL)
"""


def hist_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.hist_stats(clean(spark, data_dir), AS_OF, WINDOW_DAYS)


HIST_STATS_SQL = with_clean(
    _HIST_CTE
    + """
SELECT customer_id, category, avg(s) AS hist_mean,
  CASE WHEN count(*) = 1 THEN 0.3 * avg(s) ELSE stddev_samp(s) END AS hist_std,
  median(s) AS hist_median, count(*) AS n_months,
  (CASE WHEN count(*) = 1 THEN 0.3 * avg(s) ELSE stddev_samp(s) END) / avg(s) AS hist_cv
FROM hm GROUP BY ALL"""
)


def spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.spend_trend(clean(spark, data_dir), AS_OF, WINDOW_DAYS)


SPEND_TREND_SQL = with_clean(
    _HIST_CTE
    + """,
ix AS (SELECT *, row_number() OVER (PARTITION BY customer_id, category ORDER BY month) - 1 AS idx FROM hm)
SELECT customer_id, category,
  CASE WHEN count(*) < 2 THEN 0.0 ELSE regr_slope(s, idx) END AS trend, count(*) AS n_months
FROM ix GROUP BY ALL"""
)


def pair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.pair_profile(clean(spark, data_dir))


PAIR_PROFILE_SQL = with_clean(
    """
SELECT customer_id, category, count(*) AS n_txn, avg(amount) AS mean_amount,
  CASE WHEN count(*) = 1 THEN 0.3 * avg(amount) ELSE stddev_samp(amount) END AS std_amount,
  count(*) / 2.0 AS annual_count
FROM clean GROUP BY ALL"""
)


def spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.spend_summary(agg.baseline_summary(clean(spark, data_dir)))


SPEND_SUMMARY_SQL = with_clean(
    """,
b AS (SELECT customer_id, category, sum(amount) AS t, count(*) AS n, sum(amount) / count(*) AS a FROM clean GROUP BY ALL)
SELECT customer_id, sum(t) AS total_spend, avg(a) AS avg_per_transaction, sum(t) / sum(n) AS weighted_avg,
  sum(n) AS num_transactions FROM b GROUP BY ALL"""
)


def portfolio_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.portfolio_cv(clean(spark, data_dir))


PORTFOLIO_CV_SQL = with_clean(
    """,
m AS (SELECT date_trunc('month', txn_date) AS month, sum(amount) AS t FROM clean GROUP BY ALL)
SELECT count(*) AS n_months, avg(t) AS mean_monthly, stddev_samp(t) AS std_monthly,
  CASE WHEN count(*) >= 2 THEN stddev_samp(t) / avg(t) END AS cv FROM m"""
)


def date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.date_span(clean(spark, data_dir))


DATE_SPAN_SQL = with_clean(
    """
SELECT min(txn_date) AS min_date, max(txn_date) AS max_date,
  CAST(max(txn_date) - min(txn_date) AS INTEGER) AS span_days,
  CAST(least(30, greatest(max(txn_date) - min(txn_date) + 1, 1)) AS INTEGER) AS window_days
FROM clean"""
)


def counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.counts_by_year(clean(spark, data_dir))


COUNTS_BY_YEAR_SQL = with_clean(
    "SELECT CAST(year(txn_date) AS INTEGER) AS year, count(*) AS n_txn, sum(amount) AS total_spend, "
    "count(DISTINCT customer_id) AS n_customers FROM clean GROUP BY ALL"
)


def counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.counts_by_category(clean(spark, data_dir))


COUNTS_BY_CATEGORY_SQL = with_clean(
    "SELECT category, count(*) AS n_txn, sum(amount) AS total_spend, count(DISTINCT customer_id) AS n_customers "
    "FROM clean GROUP BY ALL"
)


def trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of the last 90 days up to the ledger's latest date."""
    return agg.trailing_window(clean(spark, data_dir), TRAILING_DAYS)


TRAILING_WINDOW_SQL = with_clean(
    f"SELECT customer_id, category, amount, txn_date FROM clean "
    f"WHERE txn_date >= (SELECT max(txn_date) FROM clean) - INTERVAL {TRAILING_DAYS - 1} DAY"
)


def essentials_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.essentials_spend(clean(spark, data_dir), AS_OF)


ESSENTIALS_SPEND_SQL = with_clean(
    f"""
SELECT customer_id,
  sum(CASE WHEN category IN ('Groceries', 'Housing and Utilities', 'Medical/Dental') THEN amount ELSE 0 END) AS essentials_spend,
  sum(amount) AS total_spend,
  sum(CASE WHEN category IN ('Groceries', 'Housing and Utilities', 'Medical/Dental') THEN amount ELSE 0 END) / sum(amount) AS essentials_ratio
FROM clean WHERE txn_date <= DATE '{AS_OF}' GROUP BY ALL"""
)


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.distinct_customers(clean(spark, data_dir))


DISTINCT_CUSTOMERS_SQL = with_clean("SELECT customer_id, count(*) AS n_transactions FROM clean GROUP BY ALL")


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.distinct_categories(clean(spark, data_dir))


DISTINCT_CATEGORIES_SQL = with_clean(
    "SELECT category, count(DISTINCT customer_id) AS n_customers FROM clean GROUP BY ALL"
)


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.distinct_customers_approx(clean(spark, data_dir))


def top3_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.top_categories(agg.category_totals(clean(spark, data_dir)), 3)


TOP3_CATEGORIES_SQL = with_clean(
    """,
t AS (SELECT customer_id, category, sum(amount) AS total_spend FROM clean GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY total_spend DESC, category) AS rank FROM t)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, category, total_spend FROM r WHERE rank <= 3"""
)


def winsorize_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.winsorize_by_category(clean(spark, data_dir), tables.read_category_caps(spark, data_dir))


WINSORIZE_BY_CATEGORY_SQL = with_clean(
    """
SELECT c.customer_id, c.category,
  CASE WHEN c.amount > k.amount_cap THEN k.amount_cap ELSE c.amount END AS amount, c.txn_date,
  coalesce(c.amount > k.amount_cap, false) AS capped
FROM clean c LEFT JOIN category_caps k ON k.category = c.category"""
)


def rolling_7_30_365(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.rolling_sums(agg.pair_day(clean(spark, data_dir)), AS_OF)


ROLLING_7_30_365_SQL = with_clean(
    f"""
SELECT customer_id, category,
  sum(CASE WHEN txn_date >= DATE '{AS_OF}' - INTERVAL 6 DAY THEN amount ELSE 0 END) AS spend_7d,
  sum(CASE WHEN txn_date >= DATE '{AS_OF}' - INTERVAL 29 DAY THEN amount ELSE 0 END) AS spend_30d,
  sum(CASE WHEN txn_date >= DATE '{AS_OF}' - INTERVAL 364 DAY THEN amount ELSE 0 END) AS spend_365d
FROM clean GROUP BY ALL"""
)


def daily_clip99(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_clip99(clean(spark, data_dir))


DAILY_CLIP99_SQL = with_clean(
    """,
cd AS (SELECT category, txn_date, sum(amount) AS amount FROM clean GROUP BY ALL),
span AS (SELECT category, min(txn_date) AS d0, max(txn_date) AS d1 FROM cd GROUP BY ALL),
spine AS (SELECT category, unnest(generate_series(d0, d1, INTERVAL 1 DAY))::DATE AS day FROM span),
ds AS (SELECT s.category, coalesce(cd.amount, 0) AS v FROM spine s LEFT JOIN cd ON cd.category = s.category AND cd.txn_date = s.day),
q AS (SELECT category, count(*) AS n_days, quantile_cont(v, 0.99) AS q99 FROM ds GROUP BY ALL)
SELECT q.category, q.n_days, q.q99, count(*) FILTER (WHERE ds.v > q.q99) AS n_above
FROM q JOIN ds USING (category) GROUP BY q.category, q.n_days, q.q99"""
)


def naive_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.naive_recent(clean(spark, data_dir))


NAIVE_RECENT_SQL = with_clean(
    """,
cd AS (SELECT category, txn_date, sum(amount) AS amount FROM clean GROUP BY ALL),
span AS (SELECT category, min(txn_date) AS d0, max(txn_date) AS d1 FROM cd GROUP BY ALL),
r AS (SELECT s.category, sum(CASE WHEN cd.txn_date >= s.d1 - INTERVAL 29 DAY THEN cd.amount ELSE 0 END)
        / least(30, s.d1 - s.d0 + 1) AS recent_mean
      FROM span s JOIN cd USING (category) GROUP BY s.category, s.d0, s.d1),
h AS (SELECT unnest([7, 30, 365]) AS horizon_days)
SELECT category, horizon_days, recent_mean, recent_mean * horizon_days AS forecast FROM r, h"""
)
