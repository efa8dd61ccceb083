"""Toxicity scores from the significant passages of a text.

Terms and their first letters have log-odds weights between toxic and clean texts,
estimated with a Dirichlet prior in proportion to how common they are; a term takes
the largest weight among its own and its beginnings', so inflected and compound forms
count.  Terms without a clear leaning weigh slightly against toxicity, so the running sum drifts down and rises
only within toxic passages.  One linear pass finds every maximal rise, also a small one after a large one.  In clean
text the highest rise follows an extreme-value law, whose parameters turn a rise
into its surprise; the surprises of a text's significant passages give its score.

Null and empty texts have no passage and get the lowest score.  Labels are learnt
from at most ``max_rows`` rows, chosen by hash of their id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.runtime import cut_lineage

from .words import IN_TERM, Words, chunks, range_hashes, running_hash, split_words

THRESHOLD = 0.3
MAX_ROWS = 20_000
#: Prior strength as a share of the counted text; least z-score and weight of a term with a leaning; the weight of all other terms.
PRIOR, LEAST_Z, LEAST_WEIGHT, OTHERS = 0.05, 4.0, 1.5, -0.02
#: Bytes of a term's beginnings that are weighed like terms.
BEGINNINGS = (4, 5, 6, 7, 8)


def _tokens(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Terms by index, with the hashes of the terms and then of their beginnings."""
    sums = running_hash(words.data, fold_case=True)
    yield np.arange(len(words.starts)), range_hashes(sums, words.starts, words.ends)
    for size in BEGINNINGS:
        longer = np.flatnonzero(words.ends - words.starts > size)
        yield longer, range_hashes(sums, words.starts[longer], words.starts[longer] + size) ^ np.uint64(size)


def _maximal(doc: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last entry of every maximal rise, and the running sum before and after it.

    Entries are the terms at which the sum grows.  Each joins the latest rise that began
    lower and ended lower; ``lower`` leads there past rises that began no lower, so the
    time is linear (Ruzzo and Tompa).
    """
    first, last, low, high, lower = [], [], [], [], []
    text, base = -1, 0
    for at, (own, start, end) in enumerate(zip(doc.tolist(), before.tolist(), after.tolist(), strict=True)):
        if own != text:
            text, base = own, len(low)
        begin, found = at, len(low) - 1
        while True:
            while found >= base and low[found] >= start:
                found = lower[found]
            if found < base or high[found] >= end:
                break
            begin, start = first[found], low[found]
            size, found = found, lower[found]
            for column in (first, last, low, high, lower):
                del column[size:]
        for column, value in zip((first, last, low, high, lower), (begin, at, start, end, found), strict=True):
            column.append(value)
    return np.array(first, np.int64), np.array(last, np.int64), np.array(low, float), np.array(high, float)


@dataclass
class Model:
    keys: np.ndarray  # sorted term hashes
    weights: np.ndarray
    rate: float = 1.0  # extreme-value law of clean text: P(rise > x) = 1 - exp(-share * terms * exp(-rate * x))
    share: float = 1.0
    line: tuple[float, float] = (0.0, 1.0)  # log-odds of toxicity from the text's surprise

    def rises(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms of each text; text, first term, last term and height of every maximal rise."""
        words = split_words(texts, IN_TERM)
        counts, weights = words.counts, np.full(len(words.starts), OTHERS)
        for terms, hashes in _tokens(words) if len(self.keys) else ():
            at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            hit = np.flatnonzero(self.keys[at] == hashes)
            weights[terms[hit]] = np.maximum(weights[terms[hit]], self.weights[at[hit]])
        if not (weights > 0).any():
            return counts, *(np.zeros(0, np.int64),) * 3, np.zeros(0)
        total, up = np.cumsum(weights), np.flatnonzero(weights > 0)
        doc = words.doc_of_word()[up]
        first, last, low, high = _maximal(doc, total[up] - weights[up], total[up])
        doc = doc[first]
        return counts, doc, up[first] - words.first[doc], up[last] - words.first[doc], high - low

    def surprise(self, height: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """How unlikely such a rise is anywhere in a clean text of that many terms, as a log."""
        return np.maximum(0, self.rate * height - np.log(self.share * np.maximum(terms, 1) + 1e-300))

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Summed surprise of each text, and text, bounds and surprise of each significant passage."""
        terms, doc, first, last, height = self.rises(texts)
        surprise = self.surprise(height, terms[doc])
        kept = surprise > 0
        doc, surprise = doc[kept], surprise[kept]
        return np.bincount(doc, surprise, len(terms)), doc, [first[kept], last[kept], surprise]

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.line[0] + self.line[1] * np.log1p(evidence), -30, 30)))


def _term_counts(rows: DataFrame) -> DataFrame:
    """How often each term stands in toxic and in clean texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"), IN_TERM)
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[words.doc_of_word()]
            terms, hashes = map(np.concatenate, zip(*_tokens(words), strict=True))
            toxic = toxic[terms]
            keys, codes = np.unique(hashes, return_inverse=True)
            columns = [keys.view(np.int64), np.bincount(codes, toxic, len(keys)), np.bincount(codes, 1 - toxic, len(keys))]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["term", "toxic", "clean"])

    return rows.select("text", "toxic").mapInArrow(run, "term long, toxic double, clean double").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _law(model: Model, clean_share: np.ndarray) -> float:
    """The positive rate at which the clean terms' mean of exp(rate * weight) is one."""
    mean = lambda rate: float(np.sum(clean_share * np.exp(rate * model.weights)) + (1 - clean_share.sum()) * np.exp(rate * OTHERS))
    low, high = 1e-3, 1e-3
    while mean(high) < 1 and high < 50:
        low, high = high, high * 1.5
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return high


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Newton's method with a slight pull towards zero."""
    rows, line = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        pull = np.array([1e-3, 1e-2])
        line += np.linalg.solve((rows.T * (p * (1 - p))) @ rows + np.diag(pull), rows.T @ (y - p) - pull * line)
    return float(line[0]), float(line[1])


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Model:
    """Fit a model on the labelled documents, at most ``max_rows`` of them."""
    chosen = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    counts = cut_lineage(_term_counts(rows), "term_counts")
    totals = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    toxic, clean = (float(x or 0) for x in totals)
    if not toxic or not clean:
        return Model(np.zeros(0, np.uint64), np.zeros(0), line=(-4.0, 0.0))
    prior, added = (F.col("toxic") + F.col("clean")) * PRIOR, (toxic + clean) * PRIOR
    odds = lambda count, total: F.log((count + prior) / (total + added - count - prior))
    weighed = counts.select("term", "clean", (odds(F.col("toxic"), toxic) - odds(F.col("clean"), clean)).alias("weight"), F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)).alias("error"))
    leaning = weighed.where((F.col("weight") > LEAST_Z * F.col("error")) & (F.col("weight") > LEAST_WEIGHT)).toPandas()  # bounded by the chosen rows' terms
    keys = leaning["term"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = Model(keys[order], leaning["weight"].to_numpy(float)[order])
    model.rate = _law(model, (leaning["clean"].to_numpy(float) / clean)[order])

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            terms, doc, _, _, height = model.rises(batch.column("text"))
            top = np.zeros(len(terms))
            np.maximum.at(top, doc, height)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(terms), pa.array(top)], ["toxic", "terms", "height"])

    tops = rows.select("text", "toxic").mapInArrow(highest, "toxic int, terms long, height double").where("toxic = 0 and terms > 0").toPandas()
    model.share = len(tops) / max(1e-9, float(np.sum(tops["terms"] * np.exp(-model.rate * tops["height"]))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(model.evidence(batch.column("text"))[0])], ["toxic", "evidence"])

    known = rows.select("text", "toxic").mapInArrow(weigh, "toxic int, evidence double").toPandas()
    model.line = _logistic(np.log1p(known["evidence"].to_numpy()), known["toxic"].to_numpy(float))
    return model


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` and the significant ``passages`` (first and last term, surprise) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            evidence, doc, passages = model.evidence(batch.column("text"))
            bounds = pa.array(np.searchsorted(doc, np.arange(len(evidence) + 1)), pa.int32())
            found = pa.StructArray.from_arrays([*map(pa.array, passages)], ["first", "last", "surprise"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(evidence)), pa.ListArray.from_arrays(bounds, found)], ["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, passages array<struct<first:long,last:long,surprise:double>>")


def held_out(key: str = "doc_id") -> F.Column:
    """A quarter of all ids, never learnt from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with the columns they came with."""
    model = learn(docs, labels.where(~held_out()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield batch.filter(pa.array(model.score(model.evidence(batch.column("text"))[0]) < threshold))

    return docs.mapInArrow(run, docs.schema)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; learn from labelled documents outside the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    out = scored(docs, learn(docs, labels.where(~held_out())))
    return out.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages")
