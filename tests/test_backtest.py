"""Grid searches checked against a plain pandas backtest over the same clean rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from spendlens.operators import backtest as bt
from spendlens.sources.ledger import clean_ledger


def _pandas_inputs(pdf):
    mx = pdf.txn_date[pdf.txn_date <= "2025-01-13"].max()  # later rows are scheduled payments
    f = []
    m0 = (mx - pd.Timedelta(days=30)).to_period("M")
    c0 = m0.end_time.normalize() - pd.Timedelta(days=1)
    if c0 + pd.Timedelta(days=30) > mx:
        m0 = m0 - 1
    for i in range(10):
        c = (m0 - i).end_time.normalize() - pd.Timedelta(days=1)
        f.append((c, c + pd.Timedelta(days=1), c + pd.Timedelta(days=30)))
    return f


def _fold_rows(cat, folds):
    out = []
    for c, s, e in folds:
        tr = cat[cat.txn_date <= c]
        months = tr.groupby(tr.txn_date.dt.to_period("M")).amount.sum()
        m = np.array([(months.index.max() - p).n for p in months.index]) if len(months) else np.array([])
        actual = cat[(cat.txn_date >= s) & (cat.txn_date <= e)].amount.sum()
        out.append((m, months.to_numpy(), len(tr), actual))
    return out


def _ewma(m, x, d):
    if len(x) == 0:
        return 0.0
    w = np.exp(-d * m)
    return float((w * x).sum() / w.sum())


def _wape(p, a):
    return 100 * np.abs(np.array(p) - np.array(a)).sum() / max(np.sum(a), 1)


@pytest.fixture(scope="module")
def ledger(spark, small_dir):
    txns = clean_ledger(spark.read.parquet(f"{small_dir}/ledger.parquet"))
    pdf = txns.select("category", "amount", "txn_date").toPandas()
    pdf["txn_date"] = pd.to_datetime(pdf.txn_date)
    return txns, pdf


def test_decay_search_reaches_grid_minimum(ledger):
    txns, pdf = ledger
    folds = _pandas_inputs(pdf)
    got = {r.category: (r.decay, r.wape) for r in bt.decay_search(txns).collect()}
    grid = np.round(np.arange(0.02, 0.6000001, 0.001), 6)
    for cat in ["Groceries", "Fuel", "Travel"]:
        rows = _fold_rows(pdf[pdf.category == cat], folds)
        actual = [r[3] for r in rows]
        w = [_wape([_ewma(m, x, d) for m, x, _, _ in rows], actual) for d in grid]
        decay, wape = got[cat]
        assert wape == pytest.approx(_wape([_ewma(m, x, decay) for m, x, _, _ in rows], actual), rel=1e-9)
        assert wape <= min(w) + 0.05


def test_shrink_search_reaches_integer_minimum(ledger, spark, small_dir):
    txns, pdf = ledger
    cfg = spark.read.parquet(f"{small_dir}/model_config.parquet")
    decays = {r.category: r.decay for r in cfg.collect()}
    folds = _pandas_inputs(pdf)
    got = {r.category: (r.shrink_k, r.wape) for r in bt.shrink_search(txns, cfg).collect()}
    for cat in ["Groceries", "Books"]:
        d = decays[cat]
        rows = _fold_rows(pdf[pdf.category == cat], folds)
        actual = [r[3] for r in rows]

        def wape_k(k):
            preds = []
            for m, x, n, _ in rows:
                s = n / (n + k)
                preds.append(s * _ewma(m, x, d) + (1 - s) * _ewma(m, x, d / 2))
            return _wape(preds, actual)

        k, wape = got[cat]
        assert wape == pytest.approx(wape_k(k), rel=1e-9)
        assert wape <= min(wape_k(j) for j in range(1, 501)) + 0.05
