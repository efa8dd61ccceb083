"""Clustering and hard negatives, against comparing everything."""

import hashlib

import numpy as np
import pytest

from spendlens.llm import hard_negatives, pivot_clustering
from spendlens.llm.vectors import LARGEST, with_whole_components

SCHEMA = "vec_id long, embedding array<float>, label int, distance string, components string"


def whole(vector):
    return np.floor(256 * np.array(vector, np.float32).astype(float)).astype(np.int64)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: groups, equal and opposite ones, and odd rows."""
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 64)) / 8
    rows = [(i, (centres[i % 6] + random.normal(size=64) / 12).astype(np.float32).tolist(), i % 5) for i in range(400)]
    rows += [(400 + i, rows[i % 7][1], i % 4) for i in range(60)]
    rows += [(500, [0.0] * 64, 1), (501, [-x for x in rows[0][1]], 1), (502, [3e38] * 64, 2)]
    rows += [(600, None, 1), (601, [], 1), (602, [float("nan")] * 64, 1), (603, [float("inf")] + [0.1] * 63, 1), (604, [None] + [0.1] * 63, 1)]
    return [(*row, "d", "c") for row in rows]


def test_clusters_equal_comparing_everything(spark, vectors):
    vectors = [v for v in vectors if v[0] != 502]
    got = {r.vec_id: r for r in pivot_clustering.cluster_vectors(spark.createDataFrame(vectors, SCHEMA), count=9, rounds=3).collect()}
    kept = {v[0]: whole(v[1]) for v in vectors if v[0] < 600}
    assert got.keys() == kept.keys()
    starts = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:9]
    centroids, points = np.array([kept[i] for i in starts]), np.array(list(kept.values()))
    for step in range(4):
        apart = ((points[:, None] - centroids) ** 2).sum(2)
        cluster = apart.argmin(1)
        for c in set(cluster.tolist()) if step < 3 else ():
            centroids[c] = points[cluster == c].sum(0) // (cluster == c).sum()
    for row, c, distance in zip(map(got.get, kept), cluster, apart.min(1), strict=True):
        digest = hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
        assert tuple(row)[1:] == (c, distance, apart.min(1)[cluster == c].sum(), apart.min(1).sum(), digest)


def test_pivots_save_distances():
    random = np.random.default_rng(1)
    centroids = random.integers(-1000, 1000, (30, 8))
    points = np.repeat(centroids, 20, 0) + random.integers(-20, 20, (600, 8))
    pivots = pivot_clustering.choose_pivots(centroids)
    cluster, distance, computed = pivot_clustering.nearest_centroids(points, pivot_clustering.pivot_distances(points, pivots), centroids, pivots)
    apart = ((points[:, None] - centroids) ** 2).sum(2)
    assert (cluster == apart.argmin(1)).all() and (distance == apart.min(1)).all()
    assert computed < 0.2 * apart.size


def test_clusters_of_few_repeated_and_huge_vectors(spark):
    make = lambda rows: spark.createDataFrame([(*row, 0, "", "") for row in rows], SCHEMA)
    assert pivot_clustering.cluster_vectors(make([])).count() == 0
    assert pivot_clustering.cluster_vectors(make([(1, None)])).count() == 0
    rows = pivot_clustering.cluster_vectors(make([(1, [0.5] * 64), (1, [0.5] * 64), (None, [0.5] * 64), (3, [3e38] * 64)])).collect()
    assert [r.distance for r in rows] == [0] * 4 and len({r.cluster for r in rows}) == 2
    assert with_whole_components(make([(3, [3e38] * 2)])).first().components == [LARGEST] * 2


def test_negatives_equal_comparing_everything(spark, vectors):
    vectors = [*vectors, (700, vectors[0][1], None, "", ""), (None, vectors[0][1], 1, "", ""), (701, vectors[0][1][:50], 3, "", ""), vectors[20]]
    got = hard_negatives.hard_negatives(spark.createDataFrame(vectors, SCHEMA), "_id % 10 = 0").collect()
    kept = {v[0]: (v[2], np.pad(np.clip(whole(v[1]), -LARGEST, LARGEST), (0, 64 - len(v[1]))).tolist()) for v in vectors if v[0] is not None and v[2] is not None and (v[0] < 600 or v[0] in (601, 701)) if v[0] != 502}
    kept[502] = (2, [LARGEST] * 64)
    expected = set()
    for anchor, (label, vector) in kept.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, other) for i, (other, v) in kept.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(s, i) for s, i, other in scored if other != label and 30 * -score <= 100 * -s <= 90 * -score][:10]
            expected |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fit, 1)}
    assert len(got) == len(expected) > 1000 and {tuple(r) for r in got} == expected


def test_bounds_hold_the_true_score():
    random = np.random.default_rng(2)
    points = np.concatenate([random.integers(-300, 300, (200, 128)), random.integers(-1, 2, (50, 128)), np.zeros((1, 128), int)])
    codes = hard_negatives.encode(points.astype(float))
    low, high = hard_negatives.score_bounds(codes, codes)
    scores = points @ points.T
    assert (low <= scores).all() and (scores <= high).all()
    assert np.median(high[:200, :200] - low[:200, :200]) < 0.3 * np.median(np.diag(scores)[:200])


def test_negatives_of_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, "_id % 10 = 0").count() == 0
    one = spark.createDataFrame([(1, [0.5], 1, "", "")], SCHEMA)
    assert hard_negatives.hard_negatives(one, "_id % 10 = 0").count() == 0
