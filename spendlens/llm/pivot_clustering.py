"""Cluster whole-number vectors around centroids, with few exact distances.

Every vector's distances to some fixed pivots are computed once and stored beside it.
In each round the centroids' distances to the same pivots are known too, and by the
triangle inequality no centroid is nearer to a vector than their distances to any
pivot differ.  Centroids that this rules out are skipped; all others get exact
integer distances, so the result equals that of comparing everything.

Tasks send sums per centroid and never vectors, so one cluster may hold any share of
the rows.  Repeated rows each count and each keep their row.  A vector of another
length than asked for, or with a null or non-finite component, is left out; one with
a null id is clustered but starts no centroid.  With fewer vectors than centroids,
each vector starts one.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.runtime import cut_lineage

from .vectors import list_column, matrix, with_whole_components

CENTROIDS = 40
ROUNDS = 5
PIVOTS = 8
SEED = 2
LONGEST = (1 << 63) - 1  # sums of distances beyond 64 bits are returned as this
_SLACK = 1 + 1e-9  # bounds are rounded; distances that they decide are not


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared_distances(vectors, pivot) for pivot in pivots], 1).astype(float))


def choose_pivots(points: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Points that lie far apart: each is the farthest from those before it."""
    chosen = [0]
    nearest = squared_distances(points, points[0])
    while len(chosen) < min(count, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distances(points, points[chosen[-1]]))
    return points[chosen]


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (ties: the smaller number), its squared distance, and how many exact distances it took."""
    least = np.zeros((len(vectors), len(centroids)))
    for ours, theirs in zip(to_pivots.T, pivot_distances(centroids, pivots).T, strict=True):
        np.maximum(least, np.abs(ours[:, None] - theirs), out=least)
    cluster = least.argmin(1) if len(vectors) else np.zeros(0, np.int64)
    apart = vectors - centroids[cluster]
    distance = np.einsum("ij,ij->i", apart, apart)
    reach, computed = np.sqrt(distance) * _SLACK, len(vectors)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(least[:, number] <= reach)
        found = squared_distances(vectors[rows], centroid)
        better = (found < distance[rows]) | ((found == distance[rows]) & (number < cluster[rows]))
        rows, found, computed = rows[better], found[better], computed + len(rows)
        cluster[rows], distance[rows], reach[rows] = number, found, np.sqrt(found) * _SLACK
    return cluster, distance, computed


def cluster_vectors(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, width: int = 64, key: str = "vec_id", seed: int = SEED) -> DataFrame:
    """Assign every usable vector of ``width`` components to one of ``count`` centroids.

    Centroids start at the vectors whose ``<seed>:<key>`` has the smallest SHA-256, and
    move to the floor of their vectors' mean after each round.  Returns per vector:
    ``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and
    ``centroid_sha256``.
    """
    spark = vectors.sparkSession
    whole = with_whole_components(vectors.where(F.size("embedding") == width), key)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    starts = whole.where(F.col(key).isNotNull()).orderBy(order, key, "components").limit(count).collect()
    centroids = np.array([row.components for row in starts], np.int64).reshape(-1, width)
    kind = vectors.schema[key].dataType.simpleString()
    if not len(centroids):
        return spark.createDataFrame([], f"{key} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    pivots = choose_pivots(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pivot_distances(matrix(batch.column("components"), width), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, list_column(found)], [*batch.schema.names, "to_pivots"])

    table = cut_lineage(whole.mapInArrow(measure, f"{key} {kind}, components array<int>, to_pivots array<double>"), "pivots")
    for _ in range(rounds):
        centroids = _moved(table, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance, _ = _assigned(batch, centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(cluster, pa.int32()), pa.array(distance)], [key, "cluster", "distance"])

    assigned = cut_lineage(table.mapInArrow(assign, f"{key} {kind}, cluster int, distance long"), "clusters")
    spread = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()  # one row a centroid
    total = min(int(sum(row.inertia for row in spread)), LONGEST)
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    facts = [(row.cluster, min(int(row.inertia), LONGEST), total, digest(centroids[row.cluster])) for row in spread]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    components = matrix(batch.column("components"), centroids.shape[1])
    cluster, distance, _ = nearest_centroids(components, matrix(batch.column("to_pivots"), len(pivots), float), centroids, pivots)
    return cluster, distance, components


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Centroids after one round; those without vectors stay."""
    count, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            cluster, _, components = _assigned(batch, centroids, pivots)
            order = np.argsort(cluster, kind="stable")
            numbers, first, sizes = np.unique(cluster[order], return_index=True, return_counts=True)
            if len(numbers):
                sums[numbers, :width] += np.add.reduceat(components[order], first)
                sums[numbers, width] += sizes
        there = np.flatnonzero(sums[:, width])
        yield pa.RecordBatch.from_arrays([pa.array(there, pa.int32()), *map(pa.array, sums[there].T)], names)

    names = ["cluster", *(f"sum_{i}" for i in range(width)), "vectors"]
    sums = table.select("components", "to_pivots").mapInArrow(add_up, "cluster int, " + ", ".join(f"{name} long" for name in names[1:]))
    moved = centroids.copy()
    for row in sums.groupBy("cluster").agg(*(F.sum(name) for name in names[1:])).collect():  # one row a centroid
        *total, vectors = map(int, row[1:])
        moved[row.cluster] = [part // vectors for part in total]
    return moved


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings of 64 components around 40 centroids."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
