"""Similarity features, min-max normalisation and top-k cosine neighbours.

Features live in long form (customer, category, feature, value) for present
pairs only; the dense matrix (absent pairs are 0) is never materialised for
the statistics.  Neighbour search turns each customer into a dense unit-free
vector over the sorted (category, feature) cells and compares vectors block
against block: customers are hashed into B blocks, each (block_i, block_j)
pair is one group that computes matrix products in numpy and keeps only
each row's local top-k, and a final window keeps the global top-k.  Memory
per task is bounded by the block size, never by the population.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import clip
from spendlens.operators import aggregates as agg
from spendlens.operators import forecast as fc
from spendlens.runtime import cut_lineage

FEATURES = ("forecast", "avg_txn", "n_txn", "max30d", "velocity")
TOP_K = 10
#: Rows of a block in small populations, and at most.
BLOCK_ROWS, MAX_BLOCK_ROWS = 1500, 32_768
#: Rows compared at once with a whole block, groups of its columns, and pairs compared at once in double precision.
TILE_ROWS, COLUMN_GROUPS, EXACT_PAIRS = 256, 32, 16_384
#: Blocks from this size on compare shortened vectors first, which leave out this share of the squared length,
#: as long as no more than this share of the pairs is left to compare in full.
SHORTENED_ROWS, REST, LOOSE = 4096, 0.01, 0.01
_FOUND = pa.schema([("customer_id", pa.string()), ("neighbor_id", pa.string()), ("similarity", pa.float64())])
_FOUND_DDL = "customer_id string, neighbor_id string, similarity double"


def features_from_days(days: DataFrame, config: DataFrame) -> DataFrame:
    """Long-form features of present pairs from per-day sums with the date ``as_of`` that velocity ends at."""
    wide = fc.own_forecast_30d(fc.pair_history(days), config).select(
        *agg.PAIR,
        F.coalesce("own", F.lit(0.0)).alias("forecast"),
        (F.col("pair_total") / F.col("n_txn")).alias("avg_txn"),
        F.col("n_txn").cast("double").alias("n_txn"),
        F.col("max_30d_spend").alias("max30d"),
        F.col("velocity_as_of").alias("velocity"),
    )
    return wide.unpivot(agg.PAIR, list(FEATURES), "feature", "value")


def cf_features(txns: DataFrame, config: DataFrame) -> DataFrame:
    """Long form (customer_id, category, feature, value) over present pairs."""
    days = agg.pair_day(txns)
    return features_from_days(days.crossJoin(F.broadcast(days.agg(F.max("txn_date").alias("as_of")))), config)


def feature_minmax(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Min and max of each (category, feature) over the dense matrix (absent pairs are 0)."""
    n = customers.agg(F.count(F.lit(1)).alias("n_customers"))
    s = features.groupBy("category", "feature").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.count(F.lit(1)).alias("n_present")
    )
    dense_gap = F.col("n_present") < F.col("n_customers")
    return s.crossJoin(F.broadcast(n)).select(
        "category",
        "feature",
        F.when(dense_gap, F.least("lo", F.lit(0.0))).otherwise(F.col("lo")).alias("min_value"),
        F.when(dense_gap, F.greatest("hi", F.lit(0.0))).otherwise(F.col("hi")).alias("max_value"),
    )


def _range(minmax: DataFrame) -> DataFrame:
    return minmax.withColumn(
        "span",
        F.when(F.col("max_value") == F.col("min_value"), F.lit(1.0)).otherwise(F.col("max_value") - F.col("min_value")),
    )


def cf_normalized(features: DataFrame, customers: DataFrame, minmax: DataFrame) -> DataFrame:
    """Dense (customer, category, feature) values scaled by the population min/max (no clipping)."""
    grid = customers.select("customer_id").crossJoin(_range(minmax))
    j = grid.join(features, ["customer_id", "category", "feature"], "left")
    v = (F.coalesce("value", F.lit(0.0)) - F.col("min_value")) / F.col("span")
    return j.select("customer_id", "category", "feature", v.alias("value"))


def cell_index(minmax: DataFrame) -> DataFrame:
    """(category, feature) cells numbered 0.. in sorted order, with their min and span."""
    w = Window.orderBy("category", "feature")
    return _range(minmax).withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def customer_vectors(features: DataFrame, customers: DataFrame, cells: DataFrame) -> DataFrame:
    """(customer_id, vec array<double>) normalised over all cells in cell order.

    Built from present cells only: an absent cell's value is (0 - min) / span,
    filled in from a one-row array of cell bounds.
    """
    bounds = cells.agg(
        F.array_sort(F.collect_list(F.struct("idx", "min_value", "span"))).alias("cells")
    ).select(
        F.transform("cells", lambda c: c["min_value"]).alias("mins"),
        F.transform("cells", lambda c: c["span"]).alias("spans"),
    )
    present = (
        features.join(cells.select("category", "feature", "idx"), ["category", "feature"])
        .groupBy("customer_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("idx", "value"))).alias("m"))
    )
    everyone = customers.select("customer_id").join(present, "customer_id", "left").crossJoin(F.broadcast(bounds))
    vec = F.transform(
        F.sequence(F.lit(0), F.size("mins") - 1),
        lambda j: (F.coalesce(F.element_at("m", j), F.lit(0.0)) - F.element_at("mins", j + 1))
        / F.element_at("spans", j + 1),
    )
    return everyone.select("customer_id", vec.alias("vec"))


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, where zero counts as 1, and single-precision unit vectors."""
    norms = np.linalg.norm(vectors, axis=1)
    norms[norms == 0] = 1.0
    return norms, (vectors / norms[:, None]).astype(np.float32)


def _main_axes(units: np.ndarray) -> np.ndarray | None:
    """The few directions that hold nearly all of the vectors' squared length; none if it takes many."""
    if len(units) < SHORTENED_ROWS:
        return None
    squares, axes = np.linalg.eigh((units.T @ units).astype(np.float64))
    n = len(squares) - int(np.searchsorted(np.cumsum(squares), REST * squares.sum()))
    return axes[:, -n:] if 2 * n < len(squares) else None


def _shortened(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Vectors along ``axes`` and the length of the rest: their products are never below those of ``units``."""
    short = np.empty((len(units), axes.shape[1] + 1), np.float32)
    for at in range(0, len(units), EXACT_PAIRS):
        part = units[at : at + EXACT_PAIRS].astype(np.float64)
        along = part @ axes
        short[at : at + EXACT_PAIRS, :-1] = along
        short[at : at + EXACT_PAIRS, -1] = np.linalg.norm(part - along @ axes.T, axis=1)
    return short


def _closest(left: np.ndarray, right: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Left row, right row and similarity of each left row's ``k`` closest right rows but ``own``.

    Equal similarities keep the order of the right rows.  Single-precision products, in
    large blocks those of shortened vectors, leave out what can't be among the closest;
    all others are compared in double precision.
    """
    (left_norms, left_units), (right_norms, right_units) = _unit(left), _unit(right)
    error = np.float32((left.shape[1] + 8) * 2.0**-22)  # twice what a single-precision product can be off by
    groups = COLUMN_GROUPS if len(right) >= 4 * k * COLUMN_GROUPS else 1
    width = -(-len(right) // groups)
    axes = _main_axes(right_units)
    a, b = (left_units, right_units) if axes is None else (_shortened(left_units, axes), _shortened(right_units, axes))

    def similarities(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        exact = np.empty(len(rows))
        for at in range(0, len(rows), EXACT_PAIRS):
            r, c = rows[at : at + EXACT_PAIRS], columns[at : at + EXACT_PAIRS]
            exact[at : at + EXACT_PAIRS] = np.einsum("ij,ij->i", left[r], right[c]) / (left_norms[r] * right_norms[c])
        return exact

    tile = np.full((min(TILE_ROWS, len(left)), width * groups), -np.inf, np.float32)
    found = []
    for start in range(0, len(left), TILE_ROWS):
        mine = own[start : start + TILE_ROWS]
        close = tile[: len(mine)]
        np.matmul(a[start : start + TILE_ROWS], b.T, out=close[:, : len(right)])
        has_own = np.flatnonzero(mine >= 0)
        close[has_own, mine[has_own]] = -np.inf
        # column c stands with c + width, c + 2 * width, ...: most such groups are ruled out by their maximum
        close = close.reshape(len(mine), groups, width)
        tops = close.max(axis=1) if groups > 1 else close[:, 0]
        if width < k:
            least = np.full(len(mine), -np.inf, np.float32)
        elif axes is None:
            least = np.partition(tops, -k, axis=1)[:, -k] - error
        else:  # any k others are at most as close as the closest k
            at = np.argpartition(tops, -k, axis=1)[:, -k:]
            row = np.arange(len(mine))[:, None]
            columns = at + width * close[row, :, at].argmax(axis=2)
            some = similarities(np.repeat(np.arange(start, start + len(mine)), k), columns.ravel())
            least = some.reshape(-1, k).min(axis=1).astype(np.float32) - error
        rows, at = np.divmod(np.flatnonzero(tops >= least[:, None]), width)
        group, member = np.nonzero(close[rows, :, at] >= least[rows, None])
        rows, columns = rows[group], at[group] + width * member
        others = (columns != mine[rows]) & (columns < len(right))
        rows, columns = rows[others] + start, columns[others]
        exact = similarities(rows, columns)
        order = np.lexsort((columns, -exact, rows))
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)  # rows ascend before and after sorting
        order = order[place < k]
        found.append((rows[order], columns[order], exact[order]))
        if axes is not None and len(rows) > LOOSE * close.size:  # vectors too much alike to be told apart when shortened
            axes, a, b = None, left_units, right_units
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _vectors(table: pa.Table, k: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Ids, largest first, and finite vectors of a block, and which rows can be a neighbour.

    Of equal vectors only the ``k + 1`` with the largest ids can be among anyone's closest.
    """
    table = table.take(pc.sort_indices(table, [("customer_id", "descending")])).combine_chunks()
    vectors = pc.list_flatten(table["vec"]).to_numpy().astype(np.float64)
    vectors = vectors.reshape(len(table), len(vectors) // max(1, len(table)))
    finite = np.isfinite(vectors).all(axis=1)
    ids, vectors = table["customer_id"].filter(pa.array(finite)).combine_chunks(), vectors[finite]
    copies: Counter[bytes] = Counter()
    pool = np.zeros(len(vectors), bool)
    for at, vector in enumerate(vectors):
        name = vector.tobytes()
        pool[at] = copies[name] <= k
        copies[name] += 1
    return ids, vectors, np.flatnonzero(pool)


def _block_topk(k: int, exclude_self: bool, mutual: bool):
    """Grouped-map kernel: the local top-k of each row of one block among those of another.

    With ``mutual``, rows of both blocks look for neighbours in the other one, and a
    block that meets itself comes once.
    """

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        first, second = (_vectors(table.filter(pc.equal(table["side"], side)), k) for side in (0, 1))
        if mutual:
            meetings = [(first, first)] if key[-1] == key[-2] else [(first, second), (second, first)]
        else:
            meetings = [(first, second)]
        out = []
        for (ids, vectors, _), (pool_ids, pool_vectors, pool) in meetings:
            if len(ids) and len(pool):
                pool_ids = pool_ids.take(pa.array(pool))
                own = pc.index_in(ids, pool_ids).fill_null(-1).to_numpy() if exclude_self else np.full(len(ids), -1)
                rows, columns, close = _closest(vectors, pool_vectors[pool], own, k)
                out.append(pa.table([ids.take(pa.array(rows)), pool_ids.take(pa.array(columns)), close], _FOUND.names).cast(_FOUND))
        return pa.concat_tables(out) if out else _FOUND.empty_table()

    return run


def _meeting(rows: DataFrame, block: Column, blocks: Column, *keys: str) -> DataFrame:
    """Rows dealt to all pairs of blocks that their own ``block`` is part of, each pair once."""
    met = rows.select("*", block.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    return met.select(
        *keys, F.least("own", "other").alias("bi"), F.greatest("own", "other").alias("bj"),
        (F.col("own") > F.col("other")).cast("int").alias("side"), "customer_id", "vec",
    )


def _ranked(candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy(F.desc("similarity"), F.desc("neighbor_id"))
    return (
        candidates.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("customer_id", "rank", "neighbor_id", "similarity")
    )


def block_counts(n_left: int, n_right: int, block_rows: int | None = None) -> tuple[int, int]:
    """Blocks on either side, which are also the copies made of each vector of the other side."""
    if block_rows is None:
        block_rows = min(MAX_BLOCK_ROWS, max(BLOCK_ROWS, math.isqrt(n_left * n_right // 64)))
    return max(1, math.ceil(n_left / block_rows)), max(1, math.ceil(n_right / block_rows))


def blocked_top_k(
    left: DataFrame,
    right: DataFrame,
    k: int = TOP_K,
    exclude_self: bool = True,
    block_rows: int | None = None,
    n_left: int | None = None,
    n_right: int | None = None,
) -> DataFrame:
    """Exact top-k cosine neighbours of every left vector among the right vectors.

    ``left``/``right`` have (customer_id, vec).  Ties rank the larger neighbour
    id first.  Each vector is copied once per block it meets.  Blocks grow with the
    population up to ``MAX_BLOCK_ROWS`` vectors, which keeps copies few and a task's
    memory bounded.  A frame compared with itself has each pair of blocks once.
    """
    n_left = left.count() if n_left is None else n_left
    n_right = n_left if left is right else right.count() if n_right is None else n_right
    bl, br = block_counts(n_left, n_right, block_rows)
    lk = F.pmod(F.xxhash64("customer_id"), F.lit(bl)).cast("int")
    rk = F.pmod(F.xxhash64("customer_id"), F.lit(br)).cast("int")
    if left is right:
        dealt = _meeting(left, lk, F.lit(bl))
    else:
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        dealt = left.select(lk.alias("bi"), every(br).alias("bj"), F.lit(0).alias("side"), "customer_id", "vec").unionByName(
            right.select(every(bl).alias("bi"), rk.alias("bj"), F.lit(1).alias("side"), "customer_id", "vec")
        )
    return _ranked(dealt.groupBy("bi", "bj").applyInArrow(_block_topk(k, exclude_self, left is right), _FOUND_DDL), k)


def cf_neighbors(txns: DataFrame, config: DataFrame, k: int = TOP_K, features: DataFrame | None = None) -> DataFrame:
    """For every customer, the k most similar other customers (exact)."""
    vecs = cut_lineage(population_vectors(txns, config, features), "vectors")
    n = vecs.count()
    return blocked_top_k(vecs, vecs, k, exclude_self=True, n_left=n, n_right=n)


def customers_of(txns: DataFrame) -> DataFrame:
    """Distinct customers, taken from the shared per-day aggregate (no extra scan)."""
    return agg.pair_day(txns).select("customer_id").distinct()


def categories_of(txns: DataFrame) -> DataFrame:
    return agg.pair_day(txns).select("category").distinct()


def population_vectors(txns: DataFrame, config: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """Normalised dense feature vector of every ledger customer, from stored ``features`` if given."""
    feats = features if features is not None else cut_lineage(cf_features(txns, config), "cf_features")
    customers = customers_of(txns)
    mm = feature_minmax(feats, customers)
    return customer_vectors(feats, customers, cell_index(mm))


def budget_caps_from(
    grid: DataFrame, own: DataFrame, velocity: DataFrame, neighbors: DataFrame, pool_own: DataFrame, keys: list[str]
) -> DataFrame:
    """Cap = (0.6 own + 0.4 cf) x clip(velocity, 0.5, 3) x 1.15 per (keys, category) of ``grid``.

    cf is the similarity-weighted mean of the neighbours' own forecasts in the
    category (0 for a neighbour without one), or own when the weights sum to <= 0.
    """
    nb_own = neighbors.join(
        pool_own.select(F.col("customer_id").alias("neighbor_id"), "category", F.col("own").alias("own_j")),
        "neighbor_id",
    )
    num = nb_own.groupBy(*keys, "category").agg(F.sum(F.col("similarity") * F.col("own_j")).alias("num"))
    wsum = neighbors.groupBy(*keys).agg(F.sum("similarity").alias("wsum"))
    j = (
        grid.join(own, [*keys, "category"], "left")
        .join(velocity, [*keys, "category"], "left")
        .join(num, [*keys, "category"], "left")
        .join(wsum, keys, "left")
    )
    own_c = F.coalesce("own", F.lit(0.0))
    cf = F.when(F.coalesce("wsum", F.lit(0.0)) <= 0, own_c).otherwise(F.coalesce("num", F.lit(0.0)) / F.col("wsum"))
    vel = clip(F.coalesce("velocity", F.lit(0.0)), 0.5, 3.0)
    return j.select(
        *keys,
        "category",
        cf.alias("cf_predicted_spend"),
        own_c.alias("own_forecast_30d"),
        vel.alias("spend_velocity"),
        ((0.6 * own_c + 0.4 * cf) * vel * 1.15).alias("recommended_budget_cap"),
    )


def budget_caps(
    txns: DataFrame, config: DataFrame, neighbors: DataFrame | None = None, features: DataFrame | None = None
) -> DataFrame:
    """Every ledger customer x every ledger category: own, cf, velocity and recommended cap.

    Own forecasts and velocities are read from the stored similarity ``features``, which
    are computed once here if not given.
    """
    feats = features if features is not None else cut_lineage(cf_features(txns, config), "cf_features")
    nb = neighbors if neighbors is not None else cut_lineage(cf_neighbors(txns, config, features=feats))
    grid = customers_of(txns).crossJoin(categories_of(txns))
    own, vel = (
        feats.where(F.col("feature") == feature).select(*agg.PAIR, F.col("value").alias(name))
        for feature, name in (("forecast", "own"), ("velocity", "velocity"))
    )
    return budget_caps_from(grid, own, vel, nb, own, ["customer_id"])


# ---- approximate neighbours ------------------------------------------------------------

#: Centroids that every task holds at most.
MAX_CENTROIDS = 16_384


def _nearest_centroids(centroids: np.ndarray, probes: int):
    """Arrow-batched kernel: every vector with the numbers of its ``probes`` nearest centroids."""
    probes = min(probes, len(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                vectors = pc.list_flatten(part["vec"]).to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(part), -1)
                near = np.argpartition(-(vectors @ centroids.T), probes - 1, axis=1)[:, :probes].astype(np.int32)
                buckets = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * probes), near.ravel())
                yield pa.RecordBatch.from_arrays([part["customer_id"], part["vec"], buckets], ["customer_id", "vec", "buckets"])

    return run


def approx_top_k(
    vecs: DataFrame,
    k: int = TOP_K,
    probes: int = 12,
    bucket_rows: int = 128,
    block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Approximate top-k cosine neighbours among customers that share a near centroid.

    Centroids are the unit vectors of customers drawn by hash, one for every
    ``bucket_rows`` customers, and each customer joins the buckets of its
    ``probes`` nearest ones.  Buckets shrink in extent, not in number of members,
    as the population grows, so the share of true neighbours found holds.  Beyond
    ``MAX_CENTROIDS`` buckets gain members instead.  Similarities are exact
    cosines.  An oversized bucket is split into blocks and compared block against
    block, so no task holds more than two blocks.
    """
    wanted = min(MAX_CENTROIDS, max(1, vecs.count() // bucket_rows))
    drawn = vecs.orderBy(F.xxhash64("customer_id"), "customer_id").select("vec").limit(wanted).collect()
    centroids = np.array([row["vec"] for row in drawn], np.float64).reshape(len(drawn), -1)
    centroids = np.unique(centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-300), axis=0)
    near = vecs.select("customer_id", "vec").mapInArrow(
        _nearest_centroids(centroids.astype(np.float32), probes), "customer_id string, vec array<double>, buckets array<int>"
    )
    near = cut_lineage(near, "buckets")
    blocks = F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("blocks")
    sizes = near.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(blocks)
    members = near.select(F.explode("buckets").alias("bucket"), "customer_id", "vec").join(F.broadcast(sizes), "bucket")
    met = _meeting(members, F.pmod(F.xxhash64("customer_id"), "blocks").cast("int"), F.col("blocks"), "bucket")
    found = met.groupBy("bucket", "bi", "bj").applyInArrow(_block_topk(k, True, True), _FOUND_DDL)
    # dealt by customer once, for both the distinct pairs and their ranks
    best = found.repartition("customer_id").groupBy("customer_id", "neighbor_id").agg(F.max("similarity").alias("similarity"))
    return _ranked(best, k)


def cf_neighbors_approx(txns: DataFrame, config: DataFrame, k: int = TOP_K) -> DataFrame:
    return approx_top_k(cut_lineage(population_vectors(txns, config)), k)
