"""Hand-computed fixtures for the operators, on small ledgers built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from spendlens.functions.columns import health_grade
from spendlens.operators import aggregates as agg
from spendlens.operators import anomaly as an
from spendlens.operators import backtest as bt
from spendlens.operators import forecast as fc
from spendlens.operators import health as hl
from spendlens.operators import similarity as sim
from spendlens.sources.ledger import clean_ledger, ledger_load_report

D = dt.date
RAW_SCHEMA = (
    "customer_id string, category string, item string, quantity int, price_per_unit double, total_spent double, "
    "payment_method string, location string, transaction_date timestamp_ntz"
)


def _raw(spark, rows):
    full = [(c, k, None, None, None, a, None, None, dt.datetime.combine(d, dt.time()) if isinstance(d, dt.date) else d) for c, k, a, d in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


@pytest.fixture(scope="module")
def three(spark):
    """Jan 10: 100, Jan 20: 50, Mar 5: 200 for one pair."""
    return clean_ledger(_raw(spark, [("u1", "Groceries", 100.0, D(2024, 1, 10)), ("u1", "Groceries", 50.0, D(2024, 1, 20)), ("u1", "Groceries", 200.0, D(2024, 3, 5))]))


def test_cleaning_and_load_report(spark):
    rows = [
        ("u1", " Groceries ", 10.0, D(2024, 1, 1)),
        ("u1", " Groceries ", 10.0, D(2024, 1, 1)),  # exact repeat: kept twice
        ("  ", "Fuel", 5.0, D(2024, 1, 1)),  # blank key
        (None, "Fuel", 5.0, D(2024, 1, 1)),
        ("u2", "Fuel", float("nan"), D(2024, 1, 1)),  # NaN amount
        ("u2", "Fuel", None, None),  # bad amount counts first
        ("u2", "Fuel", 7.0, None),  # bad date
        ("u2", "Fuel", 0.0, D(2024, 1, 1)),
        ("u2", "fuel", -3.0, D(2024, 1, 1)),
        ("u3", "groceries", 1.5, dt.datetime(2024, 1, 2, 13, 30)),
    ]
    raw = _raw(spark, rows)
    rep = ledger_load_report(raw).first().asDict()
    assert rep == {"n_rows_in": 10, "n_rows_out": 3, "n_bad_key": 2, "n_bad_amount": 2, "n_bad_date": 1, "n_non_positive": 2}
    out = sorted((r.customer_id, r.category, r.amount, r.txn_date) for r in clean_ledger(raw).collect())
    assert out == [("u1", "Groceries", 10.0, D(2024, 1, 1)), ("u1", "Groceries", 10.0, D(2024, 1, 1)), ("u3", "groceries", 1.5, D(2024, 1, 2))]


def test_monthly_history_trend_volatility(three):
    m = sorted((r.month, r.monthly_spend) for r in agg.monthly_spend(three).collect())
    assert m == [(D(2024, 1, 1), 150.0), (D(2024, 3, 1), 200.0)]
    h = agg.hist_stats(three, D(2024, 4, 30), 1).first()
    assert (h.hist_mean, h.hist_median, h.n_months) == (175.0, 175.0, 2)
    assert h.hist_std == pytest.approx(35.3553, abs=1e-4) and h.hist_cv == pytest.approx(0.20203, abs=1e-5)
    assert agg.spend_trend(three, D(2024, 4, 30), 1).first().trend == pytest.approx(50.0)
    months = hl.customer_months(three, D(2024, 12, 31))
    assert hl.mom_volatility(months).first().mom_volatility == pytest.approx(1 / 3, abs=1e-5)
    assert agg.max_30d_spend(agg.pair_day(three)).first().max_30d_spend == 200.0


def test_single_month_defaults(spark):
    one = clean_ledger(_raw(spark, [("u1", "Fuel", 150.0, D(2024, 1, 5))]))
    h = agg.hist_stats(one, D(2024, 6, 1), 1).first()
    assert h.hist_std == pytest.approx(45.0)
    assert agg.spend_trend(one, D(2024, 6, 1), 1).first().trend == 0.0
    months = hl.customer_months(one, D(2024, 6, 1))
    assert hl.spend_cv(months).first().spend_cv == 1.0 and hl.mom_volatility(months).first().mom_volatility == 1.0


def test_ewma_horizons(three):
    got = {r.horizon_days: r.forecast for r in fc.ewma_forecast(three, 0.1).collect()}
    assert got[30] == pytest.approx(177.4917, abs=1e-4)
    assert got[7] == pytest.approx(41.4147, abs=1e-4)
    assert got[365] == pytest.approx(2159.4823, abs=1e-4)


def test_velocity_rules(spark):
    rows = [
        ("none", "A", 10.0, D(2024, 6, 1)),
        ("three", "A", 30.0, D(2024, 6, 1)), ("three", "A", 10.0, D(2023, 6, 1)),
        ("tenth", "A", 1.0, D(2024, 6, 1)), ("tenth", "A", 10.0, D(2023, 6, 1)),
    ]
    v = {r.customer_id: r.velocity for r in fc.velocity_pair_asof(clean_ledger(_raw(spark, rows))).collect()}
    assert v == {"none": 1.0, "three": 2.0, "tenth": 0.5}


def test_band_cap_floor_and_wape(spark):
    df = spark.createDataFrame([(100.0, 0.25)], "point double, residual_std_frac double")
    r = df.select(*fc._band_rows(F.col("point"), "baseline")).first()
    assert (round(r.ci_low, 2), round(r.ci_high, 2)) == (67.96, 132.04)
    assert 3 / (3 + 5) == 0.375  # shrink weight n / (n + k) used by the hierarchical model
    grid = spark.createDataFrame([("c", "K")], "customer_id string, category string")
    own = spark.createDataFrame([("c", "K", 100.0), ("n", "K", 80.0)], "customer_id string, category string, own double")
    vel = spark.createDataFrame([("c", "K", 1.2)], "customer_id string, category string, velocity double")
    nb = spark.createDataFrame([("c", "n", 0.9)], "customer_id string, neighbor_id string, similarity double")
    cap = sim.budget_caps_from(grid, own, vel, nb, own, ["customer_id"]).first()
    assert cap.cf_predicted_spend == pytest.approx(80.0) and cap.recommended_budget_cap == pytest.approx(126.96)
    nohist = sim.budget_caps_from(grid, own.where("customer_id = 'n'"), vel.where("false"), nb, own, ["customer_id"]).first()
    assert nohist.spend_velocity == 0.5
    w = spark.createDataFrame([(90.0, 100.0), (120.0, 100.0)], "p double, a double")
    assert w.agg(bt.wape_agg(F.col("p"), F.col("a"))).first()[0] == pytest.approx(15.0)


def test_grades_and_minmax(spark):
    df = spark.createDataFrame([(s,) for s in (80.0, 79.9, 65.0, 50.0, 35.0, 34.9)], "s double")
    assert [r[0] for r in df.select(health_grade(F.col("s"))).collect()] == ["A", "B", "B", "C", "D", "F"]
    raw = spark.createDataFrame(
        [("a", 0.5, 0.5, 0.5, 0.5), ("b", 0.5, 0.5, 0.5, 0.5)],
        "customer_id string, raw_stability double, raw_essentials double, raw_volatility double, raw_savings double",
    )
    assert {r.score for r in hl.health_scores(raw).collect()} == {50.0}


def test_whatif_savings(spark):
    req = spark.createDataFrame([(1, "c", "Fun", 1.5)], "request_id long, customer_id string, category string, multiplier double")
    raw = spark.createDataFrame(
        [("c", 0.5, 0.5, 0.5, 0.55, 0.3, 900.0, 1000.0), ("d", 0.4, 0.6, 0.2, 0.45, 0.3, 10.0, 10.0)],
        "customer_id string, raw_stability double, raw_essentials double, raw_volatility double, raw_savings double, "
        "essentials_ratio double, actual_avg_monthly double, forecast_30d double",
    )
    scores = hl.health_scores(raw)
    own = spark.createDataFrame([("c", "Fun", 200.0)], "customer_id string, category string, own double")
    base = spark.createDataFrame([("c", "Fun", 500.0)], "customer_id string, category string, total_spend double")
    r = hl.whatif_scores(req, raw, scores, own, base).first()
    assert r.new_savings_gap == pytest.approx(0.0)  # actual 900 + 200 * 0.5 = 1000 = forecast


def test_folds_and_rolling(spark, three):
    probe = clean_ledger(_raw(spark, [("u", "A", 1.0, D(2025, 1, 13))]))
    f = sorted((r.fold, r.cutoff, r.actual_start, r.actual_end) for r in bt.folds(probe).collect())
    assert f[0][1:] == (D(2024, 11, 29), D(2024, 11, 30), D(2024, 12, 29))
    assert f[1][1:] == (D(2024, 10, 30), D(2024, 10, 31), D(2024, 11, 29))
    assert f[9][1:] == (D(2024, 2, 28), D(2024, 2, 29), D(2024, 3, 29))
    r = agg.rolling_sums(agg.pair_day(three), D(2024, 3, 5)).first()
    assert (r.spend_7d, r.spend_30d, r.spend_365d) == (200.0, 200.0, 350.0)


GOLDEN = [
    # customer, category, window, projected, cap, overage, z, mean, std, triggers (stored alert rows)
    ("CUST_0058", "Groceries", 96.98, 231.26, 26.61, 769.1, 39.11, 9.49, 5.67, ["z_score", "pace_overage"]),
    ("CUST_0087", "Gifts", 759.13, 1810.23, 257.40, 603.3, 21.119, 108.90, 80.56, ["z_score", "pace_overage"]),
    ("CUST_0121", "Personal Hygiene", 400.00, 953.85, 450.77, 111.6, 553.85, 400.00, 0.00, ["z_score", "pace_overage"]),
    ("CUST_0040", "Hobbies", 140.83, 335.83, 121.56, 176.3, 2.132, 121.56, 100.48, ["pace_overage"]),
    ("CUST_0060", "Medical/Dental", 505.48, 1205.38, 495.85, 143.1, 1.816, 495.85, 390.73, ["pace_overage"]),
]


def test_golden_alerts(spark):
    pace = spark.createDataFrame(
        [(c, k, w, round(w * 31 / 13, 2)) for c, k, w, *_ in GOLDEN],
        "customer_id string, category string, window_spend double, projected_spend double",
    )
    hist = spark.createDataFrame([(c, k, m, s) for c, k, _, _, _, _, _, m, s, _ in GOLDEN], "customer_id string, category string, hist_mean double, hist_std double")
    caps = spark.createDataFrame([(c, k, cap) for c, k, _, _, cap, *_ in GOLDEN], "customer_id string, category string, recommended_budget_cap double")
    got = {r.customer_id: r for r in an.pace_alerts(an.z_scores(pace, hist), caps).collect()}
    assert set(got) == {g[0] for g in GOLDEN}
    for c, k, w, proj, cap, over, z, *_rest, trig in GOLDEN:
        r = got[c]
        assert r.projected_spend == proj and r.severity == "high" and r.triggers == trig
        assert abs(r.overage_pct - over) <= 0.1 and math.isclose(r.z_score, z, rel_tol=5e-4)
    assert got["CUST_0058"].message == "On pace to exceed groceries cap by 769%; spend 39.1sigma above historical average"
