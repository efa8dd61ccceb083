"""Blocked exact top-k against a brute-force numpy ranking; recall of the approximate search."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.operators import coldstart as cs
from spendlens.operators import forecast as fc
from spendlens.operators import similarity as sim


def _brute(ids, vecs, k, exclude_self=True, pool_ids=None, pool=None):
    pool_ids = ids if pool_ids is None else pool_ids
    pool = vecs if pool is None else pool
    na = np.linalg.norm(vecs, axis=1)
    na[na == 0] = 1
    nb = np.linalg.norm(pool, axis=1)
    nb[nb == 0] = 1
    s = vecs @ pool.T / np.outer(na, nb)
    out = {}
    for i, cid in enumerate(ids):
        cands = [(s[i, j], pool_ids[j]) for j in range(len(pool_ids)) if not (exclude_self and pool_ids[j] == cid)]
        cands.sort(key=lambda x: (-x[0], [-ord(c) for c in x[1]]))
        out[cid] = cands[:k]
    return out


def _frame(spark, ids, vecs):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in zip(ids, vecs)], "customer_id string, vec array<double>")


def test_blocked_top_k_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(11)
    n, d = 230, 12
    vecs = rng.integers(0, 3, size=(n, d)).astype(float)  # small integers: many exact ties
    vecs[:5] = 0.0  # zero vectors (norm counts as 1)
    vecs[10:20] = vecs[10]  # identical vectors
    ids = [f"c{i:03d}" for i in range(n)]
    df = _frame(spark, ids, vecs)
    got = sim.blocked_top_k(df, df, k=10, block_rows=40).collect()
    want = _brute(ids, vecs, 10)
    by = {}
    for r in got:
        by.setdefault(r.customer_id, []).append((r.rank, r.neighbor_id, r.similarity))
    assert set(by) == set(ids)
    for cid, rows in by.items():
        rows.sort()
        assert [nid for _, nid, _ in rows] == [nid for _, nid in want[cid]]
        assert np.allclose([s for *_, s in rows], [s for s, _ in want[cid]])


def test_foreign_pool_without_self_exclusion(spark):
    rng = np.random.default_rng(3)
    a, b = rng.random((25, 6)), rng.random((90, 6))
    ida = [f"c{i:03d}" for i in range(25)]
    idb = [f"c{i:03d}" for i in range(90)]  # same ids, different people: never excluded
    got = sim.blocked_top_k(_frame(spark, ida, a), _frame(spark, idb, b), k=5, exclude_self=False, block_rows=20).collect()
    want = _brute(ida, a, 5, exclude_self=False, pool_ids=idb, pool=b)
    for cid in ida:
        rows = sorted((r.rank, r.neighbor_id) for r in got if r.customer_id == cid)
        assert [nid for _, nid in rows] == [nid for _, nid in want[cid]]


@pytest.mark.parametrize("bucket_rows", [128, 16])  # few and many buckets
def test_approximate_search_recall(spark, bucket_rows):
    rng = np.random.default_rng(5)
    centers = rng.random((20, 16))
    vecs = np.vstack([c + rng.normal(0, 0.05, size=(40, 16)) for c in centers]).clip(0, None)
    ids = [f"c{i:04d}" for i in range(len(vecs))]
    df = _frame(spark, ids, vecs)
    exact = {}
    for r in sim.blocked_top_k(df, df, k=10).collect():
        exact.setdefault(r.customer_id, {})[r.neighbor_id] = r.similarity
    tenth = {c: min(v.values()) for c, v in exact.items()}
    found = {}
    for r in sim.approx_top_k(df, k=10, bucket_rows=bucket_rows).collect():
        found.setdefault(r.customer_id, []).append(r)
    shares = []
    for cid, nbrs in exact.items():
        hits = sum(1 for r in found.get(cid, []) if r.neighbor_id in nbrs or r.similarity >= tenth[cid] - 1e-12)
        shares.append(min(1.0, hits / len(nbrs)))
        for r in found.get(cid, []):  # reported similarities are exact cosines
            j = ids.index(r.neighbor_id)
            i = ids.index(cid)
            cos = vecs[i] @ vecs[j] / (np.linalg.norm(vecs[i]) * np.linalg.norm(vecs[j]))
            assert abs(cos - r.similarity) <= 1e-6 * max(1.0, abs(cos))
    assert np.mean(shares) >= 0.9


def test_vectors_are_copied_to_few_blocks():
    """Each vector is stored once per block it meets, which once filled the disks of large populations."""
    assert sim.block_counts(4_000, 4_000) == (3, 3)
    assert sim.block_counts(40_000, 40_000) == (8, 8)
    assert sim.block_counts(400_000, 400_000) == (13, 13)


def test_many_equal_vectors_rank_by_id(spark):
    ids = [f"c{i:03d}" for i in range(300)]
    vecs = np.tile([0.1, 0.7, 0.3], (300, 1))
    vecs[::50] = [0.9, 0.1, 0.2]
    df = _frame(spark, ids, vecs)
    got = {}
    for r in sim.blocked_top_k(df, df, k=3, block_rows=90).orderBy("customer_id", "rank").collect():
        got.setdefault(r.customer_id, []).append(r.neighbor_id)
    assert got["c299"] == ["c298", "c297", "c296"]
    assert got["c001"] == ["c299", "c298", "c297"]
    assert got["c250"] == ["c200", "c150", "c100"]


def test_caps_read_own_forecasts_from_the_features(spark, monkeypatch):
    days = [(f"u{i}", c, dt.date(2024, m, 3), 10.0 * (i + m), 1) for i in range(4) for c in ("Fuel", "Pets")[: 1 + i % 2] for m in (1, 2, 3)]
    txns = spark.createDataFrame(days, "customer_id string, category string, txn_date date, amount double, n_txn long")
    config = spark.createDataFrame([("Fuel", 0.2, 0.1), ("Pets", 0.3, 0.1)], "category string, decay double, residual_std_frac double")
    own = {(r.customer_id, r.category): r.own for r in fc.own_forecast_30d(txns, config).collect()}
    computed, forecast = [], fc.own_forecast_30d
    monkeypatch.setattr(fc, "own_forecast_30d", lambda *args: computed.append(1) or forecast(*args))
    caps = {(r.customer_id, r.category): r.own_forecast_30d for r in sim.budget_caps(txns, config).collect()}
    assert len(computed) == 1
    assert caps == {(f"u{i}", c): own.get((f"u{i}", c), 0.0) for i in range(4) for c in ("Fuel", "Pets")}


def test_large_blocks_compare_shortened_vectors():
    """A few directions rule out nearly all pairs of a large block; what is found stays exact."""
    rng = np.random.default_rng(8)
    right = rng.random((sim.SHORTENED_ROWS, 4)) @ rng.random((4, 60)) + rng.normal(0, 0.01, (sim.SHORTENED_ROWS, 60))
    right[::97] = 0.0
    left, own = right[:300], np.arange(300)
    units = sim._unit(right)[1]
    axes = sim._main_axes(units)
    assert axes.shape[1] <= 4
    short = sim._shortened(units, axes)
    assert (short[:300] @ short.T >= units[:300] @ units.T - 1e-5).all()
    norms = np.linalg.norm(right, axis=1)
    norms[norms == 0] = 1
    close = left @ right.T / np.outer(norms[:300], norms)
    close[own, own] = -np.inf
    rows, columns, found = sim._closest(left, right, own, 10)
    assert rows.tolist() == np.repeat(own, 10).tolist()
    assert np.allclose(found.reshape(300, 10), -np.sort(-close, axis=1)[:, :10], atol=1e-12)
    assert np.allclose(close[rows, columns], found, atol=1e-12)


def _ledger_days(spark):
    days = [(f"u{i}", c, dt.date(2024, m, 3), 10.0 * (i + m), 1) for i in range(4) for c in ("Fuel", "Pets", "Toys")[: 1 + i % 3] for m in (1, 2, 3)]
    txns = spark.createDataFrame(days, "customer_id string, category string, txn_date date, amount double, n_txn long")
    return txns, spark.createDataFrame([("Fuel", 0.2), ("Pets", 0.3)], "category string, decay double")


def test_features_deal_the_days_by_pair_once(spark):
    txns, config = _ledger_days(spark)
    features = sim.cf_features(txns, F.broadcast(config))
    assert features._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = {(r.category, r.feature): r.value for r in features.where("customer_id = 'u2'").collect()}
    weights = np.exp(-0.2 * np.array([2, 1, 0]))
    assert found["Fuel", "forecast"] == pytest.approx(weights @ [30, 40, 50] / weights.sum())
    assert (found["Toys", "forecast"], found["Toys", "avg_txn"], found["Toys", "max30d"]) == (0.0, 40.0, 90.0)


def test_reference_health_reads_own_forecasts_from_the_features(spark, monkeypatch):
    txns, config = _ledger_days(spark)
    own = {r.customer_id: r.own for r in fc.own_forecast_30d(txns, config).groupBy("customer_id").agg(F.sum("own").alias("own")).collect()}
    computed, forecast = [], fc.own_forecast_30d
    monkeypatch.setattr(fc, "own_forecast_30d", lambda *args: computed.append(1) or forecast(*args))
    reference = cs.Reference.of(txns, config, dt.date(2024, 3, 31))
    assert {r.customer_id: r.forecast_30d for r in reference.health.collect()} == pytest.approx(own)
    assert len(computed) == 1
