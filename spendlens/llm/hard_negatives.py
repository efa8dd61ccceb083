"""For anchor vectors, the most similar vectors of other labels: hard negatives.

Vectors are turned by a fixed random rotation, which spreads their length evenly over
all components, and each component is kept as a few one-bit codes (its sign, then
ever finer halves).  Beside the codes stands how well they align with the vector:
the factor that brings them nearest to it, and the length of what is left over.  Bits
that differ between two vectors' codes, counted by machine words, estimate their
inner product.  What is left over can change it by no more than the product of
lengths (Cauchy-Schwarz), so each estimate is the middle of a sure interval.  Only
pairs whose interval reaches the best ones found so far are scored exactly, on whole
numbers.

Anchors meet all other rows in blocks of bounded size, spread over the cluster.
Equal vectors are told apart by id.  Of rows that share an id, the one with the
smallest label and components counts.  Rows without id, label or vector, or with a
null or non-finite component, take no part; a shorter vector counts as if it ended
in zeros.  An empty table, or one without anchors, gives no rows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendlens.runtime import cut_lineage

from .vectors import list_column, matrix, with_whole_components

PLANES = 5  # one-bit codes of each component
POSITIVES = 5
NEGATIVES = 10
#: Tenths of a positive's score between which a negative's score must lie.
LOWEST, HIGHEST = 3, 9
ANCHORS_A_BLOCK = 4096
ROWS_A_BLOCK = 1 << 16
_ANCHORS, _ROWS = 256, 2048  # of one matrix of estimates


@functools.cache
def rotation(width: int) -> np.ndarray:
    """A fixed random rotation of ``width`` dimensions."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((width, width)))[0]


@dataclass
class Codes:
    """One-bit codes of vectors: ``planes`` by significance, then machine words of 64 components."""

    planes: np.ndarray  # rows x planes x words
    factor: np.ndarray  # times the code: nearest to the vector
    left_over: np.ndarray  # length of the rest
    length: np.ndarray

    def __getitem__(self, rows) -> Codes:
        return Codes(self.planes[rows], self.factor[rows], self.left_over[rows], self.length[rows])


def encode(vectors: np.ndarray) -> Codes:
    """Codes of whole-number vectors whose width is a multiple of 64."""
    turned = vectors @ rotation(vectors.shape[1])
    steps = (1 << PLANES) - 1
    reach = np.maximum(np.abs(turned).max(1, initial=0), 1e-9)
    level = np.clip(np.floor((turned / reach[:, None] + 1) / 2 * (steps + 1)), 0, steps).astype(np.uint8)
    code = 2.0 * level - steps
    factor = np.einsum("ij,ij->i", turned, code) / np.einsum("ij,ij->i", code, code)
    bits = np.stack([np.packbits(level >> plane & 1, axis=1) for plane in range(PLANES)], 1)
    left_over = np.linalg.norm(turned - factor[:, None] * code, axis=1)
    return Codes(np.ascontiguousarray(bits).view(np.uint64), factor, left_over, np.linalg.norm(turned, axis=1))


def score_bounds(anchors: Codes, rows: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Between what two numbers each inner product of an anchor and a row surely lies."""
    steps, width = (1 << PLANES) - 1, rows.planes.shape[2] * 64
    differ = np.zeros((len(anchors.factor), len(rows.factor)), np.int32)
    for i in range(PLANES):
        for j in range(PLANES):
            for word in range(rows.planes.shape[2]):
                bits = np.bitwise_count(anchors.planes[:, i, word, None] ^ rows.planes[None, :, j, word])
                differ += np.left_shift(bits, i + j, dtype=np.int32)
    estimate = (steps * steps * width - 2 * differ) * anchors.factor[:, None] * rows.factor
    apart = anchors.length[:, None] * rows.left_over + anchors.left_over[:, None] * (rows.length + rows.left_over)
    apart += 1e-9 * anchors.length[:, None] * rows.length + 1e-3  # rounding
    return estimate - apart, estimate + apart


def best_in_range(low: np.ndarray, high: np.ndarray, allowed: np.ndarray, count: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Pairs that may be among an anchor's ``count`` best scores from ``least`` to ``most``."""
    allowed = allowed & (high >= least[:, None]) & (low <= most[:, None])
    if low.shape[1] > count:
        sure = np.where(allowed & (low >= least[:, None]) & (high <= most[:, None]), low, -np.inf)
        allowed &= high >= np.partition(sure, -count, axis=1)[:, -count, None]
    return allowed


@dataclass
class Block:
    """Rows of one block with their ids, labels, whole numbers and codes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: Codes

    @classmethod
    def read(cls, table: pa.Table, width: int) -> Block:
        numbers = lambda name: table.column(name).to_numpy()
        planes = matrix(table.column("planes"), PLANES * width // 64).view(np.uint64).reshape(-1, PLANES, width // 64)
        return cls(
            numbers("_id"),
            numbers("_label"),
            matrix(table.column("components"), width, np.int32),
            Codes(planes, numbers("factor"), numbers("left_over"), numbers("length")),
        )

    def __getitem__(self, rows) -> Block:
        return Block(self.ids[rows], self.labels[rows], self.vectors[rows], self.codes[rows])

    def pieces(self, size: int) -> Iterator[tuple[int, Block]]:
        for start in range(0, len(self.ids), size):
            yield start, self[start : start + size]


def exact_scores(anchors: Block, rows: Block, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole-number inner products of the given pairs."""
    out = np.empty(len(a), np.int64)
    for start in range(0, len(a), 1 << 16):
        part = slice(start, start + (1 << 16))
        out[part] = np.einsum("ij,ij->i", anchors.vectors[a[part]], rows.vectors[b[part]], dtype=np.int64)
    return out


def keep_best(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores of every group; ties by smaller id."""
    order = np.lexsort([ids, -scores, group])
    ordered = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < count]


def best_rows(anchors: Block, rows: Block, same_label: bool, count: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Each anchor's ``count`` best rows in each of its score ranges.

    ``least`` and ``most`` have one row an anchor and one column a range.  Returns
    four lines of numbers: places of anchors, ranges, row ids and scores.
    """
    found = [np.zeros((4, 0), np.int64)]
    for start, some in anchors.pieces(_ANCHORS):
        own = slice(start, start + _ANCHORS)
        best, reached = [np.zeros((3, 0), np.int64)] * least.shape[1], least[own].copy()
        for _, part in rows.pieces(_ROWS):
            allowed = (some.labels[:, None] == part.labels) == same_label
            if same_label:
                allowed &= some.ids[:, None] != part.ids
            low, high = score_bounds(some.codes, part.codes)
            hopeful = np.zeros(allowed.shape, bool)
            for reach, top in zip(reached.T, most[own].T, strict=True):
                hopeful |= best_in_range(low, high, allowed, count, reach, top)
            a, b = np.nonzero(hopeful)
            pairs = np.stack([a, part.ids[b], exact_scores(some, part, a, b)])
            for i, kept in enumerate(best):
                kept = np.concatenate([kept, pairs[:, (pairs[2] >= reached[a, i]) & (pairs[2] <= most[own][a, i])]], 1)
                best[i] = kept = kept[:, keep_best(kept[0], kept[2], kept[1], count)]
                last = np.flatnonzero(np.bincount(kept[0], minlength=len(reached)) == count)
                worst = np.full(len(reached), np.iinfo(np.int64).max)
                np.minimum.at(worst, kept[0], kept[2])
                reached[last, i] = worst[last]
        found += [np.insert(kept, 1, i, axis=0) + [[start], [0], [0], [0]] for i, kept in enumerate(best)]
    return np.concatenate(found, 1)


def coded_vectors(vectors: DataFrame, key: str, label: str) -> tuple[DataFrame, int]:
    """A stored table of all usable vectors with their codes, and the width that they are filled up to."""
    rows = with_whole_components(vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull()), F.col(key).cast("long").alias("_id"), F.col(label).cast("long").alias("_label"))
    width = -(-(rows.agg(F.max(F.size("components"))).first()[0] or 1) // 64) * 64

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = encode(matrix(batch.column("components"), width, float))
            planes = list_column(codes.planes.view(np.int64).reshape(len(codes.factor), -1))
            yield pa.RecordBatch.from_arrays([*batch.columns, planes, *map(pa.array, (codes.factor, codes.left_over, codes.length))], [*batch.schema.names, "planes", "factor", "left_over", "length"])

    one = rows.groupBy("_id").agg(F.min(F.struct("_label", "components")).alias("_row")).select("_id", "_row.*")
    return cut_lineage(one.mapInArrow(add_codes, "_id long, _label long, components array<int>, planes array<long>, factor double, left_over double, length double"), "codes"), width


def _meet(rows: DataFrame, anchors: DataFrame, blocks: int, parts: int, work, schema: str) -> DataFrame:
    """Run ``work`` on every block of anchors with every part of the rows."""
    place = lambda n: F.pmod(F.xxhash64("_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("_part", place(parts)).withColumn("_block", every(blocks))
    anchors = anchors.toDF(*anchors.columns).withColumn("_block", place(blocks)).withColumn("_part", every(parts))
    keys = ("_part", "_block")
    return anchors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(work, schema)


def _first(found: DataFrame, group: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: str, key: str = "vec_id", label: str = "label") -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    ``is_anchor`` is a condition on ``_id``, the row's ``key``.  An anchor's positives
    are the ``POSITIVES`` rows of its label with the highest scores.  A negative has
    another label and a score of 30 to 90 % of the positive's.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.
    """
    spark = vectors.sparkSession
    rows, width = coded_vectors(vectors, key, label)
    anchors = rows.where(is_anchor)
    blocks = -(-anchors.count() // ANCHORS_A_BLOCK) or 1
    parts = max(4 * spark.sparkContext.defaultParallelism, -(-rows.count() // ROWS_A_BLOCK))
    schema = "anchor_id long, wanted long, other_id long, score long"

    def positives(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        anchor, row = Block.read(ours, width), Block.read(theirs, width)
        limit = np.full((len(anchor.ids), 1), np.iinfo(np.int64).max)
        place, _, ids, scores = best_rows(anchor, row, True, POSITIVES, -limit, limit)
        return pa.table({"anchor_id": anchor.ids[place], "wanted": np.zeros_like(ids), "other_id": ids, "score": scores})

    def negatives(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        anchor, row = Block.read(ours, width), Block.read(theirs, width)
        wanted = matrix(ours.column("wanted"), POSITIVES)
        unused = np.arange(POSITIVES) >= ours.column("wanted").combine_chunks().value_lengths().to_numpy()[:, None]
        place, column, ids, scores = best_rows(anchor, row, False, NEGATIVES, -(-LOWEST * wanted // 10), np.where(unused, -1, HIGHEST * wanted // 10))
        return pa.table({"anchor_id": anchor.ids[place], "wanted": wanted[place, column], "other_id": ids, "score": scores})

    near = cut_lineage(_first(_meet(rows, anchors, blocks, parts, positives, schema), ["anchor_id"], POSITIVES), "positives")
    wanted = near.where("score >= 0").groupBy(F.col("anchor_id").alias("_id")).agg(F.collect_set("score").alias("wanted"))
    found = _first(_meet(rows, anchors.join(wanted, "_id"), blocks, parts, negatives, schema), ["anchor_id", "wanted"], NEGATIVES)
    near = near.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("wanted"))
    names = ["anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), F.col("wanted").alias("positive_score"), F.col("score").alias("negative_score")]
    return near.join(found, ["anchor_id", "wanted"]).select(*names)
