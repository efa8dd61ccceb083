"""Remove passages of 13 or more words that an earlier document already holds.

Earlier means a smaller ``doc_id``.  Every window of 13 words is judged on the input:

* Passages that recur in a fixed share of all documents are few, however large the
  corpus.  Suffix automata of them go to every task; documents stream through for
  their matching statistics, so the commonest passages never meet in one task.
* All other windows go, as hashes packed by bucket, to the task of their bucket, which
  sends back the places of those that an earlier document holds.

Words covered by such a window are removed.  Null and empty texts, and texts of fewer
than 13 words, keep all their words.  A window that repeats only within one document
stays.  Rows of equal ``doc_id`` count as one document.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.runtime import cut_lineage

from .automaton import SuffixAutomaton
from .words import COUNT_BYTES, Words, chunks, mix, ragged, split_words, windows

WINDOW = 13
#: Passages in more documents than this, or than this share of them, are matched by automata.
COMMON, COMMON_SHARE = 256, 1 / 1000
#: Reference words that one automaton holds.
SHARD = 50_000

Shards = tuple[tuple[tuple[int, bytes], ...], ...]


def _windows(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, word hashes, window hashes, and the word at which each window starts."""
    words = split_words(texts)
    hashes, doc = words.hashes(), words.doc_of_word()
    every = windows(hashes, WINDOW)
    starts = np.flatnonzero(doc[: len(every)] == doc[WINDOW - 1 :][: len(every)])
    return words, hashes, every[starts], starts


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _common(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Hashes of the common windows, and the bytes of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        texts = size = 0

        def often() -> pa.RecordBatch:
            ids, counts = np.unique(np.concatenate(held).view(np.int64), return_counts=True)
            common = counts > 2
            kinds = np.append(np.zeros(int(common.sum())), [1, 2]).astype(np.int32)
            columns = [kinds, np.append(ids[common], [0, 0]), np.append(counts[common], [texts, size])]
            return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["kind", "id", "n"])

        for batch in chunks(batches):  # hashing takes many times a text's size, its windows little
            held.append(_windows(batch.column("text"))[2])
            texts, size = texts + len(batch), size + batch.column("text").nbytes
            if size >= COUNT_BYTES:
                yield often()
                held, texts, size = [], 0, 0
        if held:
            yield often()

    counts = docs.select("text").mapInArrow(count, "kind int, id long, n long").groupBy("kind", "id").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts, "window_counts")
    totals = {row["kind"]: row["n"] for row in counts.where("kind > 0").collect()}
    least = max(COMMON, int(totals.get(1, 0) * COMMON_SHARE))
    found = counts.where((F.col("kind") == 0) & (F.col("n") > least)).select("id").toPandas()["id"].to_numpy(np.int64)
    return np.sort(found.view(np.uint64)), totals.get(2, 0)


def _order(ids: np.ndarray, common: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that are not common, by bucket and then by place, and the buckets' bounds."""
    rare = np.flatnonzero(~_among(ids, common))
    bucket = (ids[rare] >> np.uint64(64 - (buckets.bit_length() - 1))).astype(np.uint32)
    order = np.argsort(bucket, kind="stable")
    return rare[order], np.searchsorted(bucket[order], np.arange(buckets + 1))


def _firsts(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """The first document that holds each common window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, _, ids, starts = _windows(batch.column("text"))
            often = np.flatnonzero(_among(ids, common))
            owners = batch.column("doc_id").to_numpy()[words.doc_of_word()[starts[often]]]
            order = np.lexsort((owners, ids[often]))
            found, first = np.unique(ids[often][order], return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(owners[order][first])], ["id", "doc_id"])

    return docs.mapInArrow(run, "id long, doc_id long").groupBy("id").agg(F.min("doc_id").alias("doc_id"))


def _exchange(docs: DataFrame, common: np.ndarray, buckets: int) -> DataFrame:
    """Rare windows packed by bucket."""
    names = ["bucket", "windows", "docs", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, _, ids, starts = _windows(batch.column("text"))
            doc_ids = batch.column("doc_id").to_numpy()
            doc = words.doc_of_word()[starts]
            order, cuts = _order(ids, common, buckets)
            rows = []
            for bucket in np.flatnonzero(np.diff(cuts)).tolist():
                there = order[cuts[bucket] : cuts[bucket + 1]]
                owner = doc[there]
                heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                low = np.ascontiguousarray(ids[there].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7])  # the bucket stands for the rest
                rows.append((bucket, low.tobytes(), doc_ids[owner[heads]].tobytes(), np.diff(np.append(heads, len(there))).astype(np.int32).tobytes()))
            if rows:
                kinds = [pa.int32(), *[pa.binary()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return docs.mapInArrow(run, "bucket int, windows binary, docs binary, counts binary")


def _repeats(table: pa.Table, parts: int) -> pa.Table:
    """Windows of this bucket that an earlier document holds, packed by part of the documents."""
    column = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    low, docs, counts = column("windows", np.uint8).reshape(-1, 7), column("docs", np.int64), column("counts", np.int32)
    ids = np.zeros((len(low), 8), np.uint8)
    ids[:, :7] = low
    ids = ids.view("<u8").ravel()
    owner = np.repeat(docs, counts)
    place = ragged(np.zeros(len(counts), np.int64), counts)
    order = np.argsort(ids)
    heads = np.flatnonzero(np.append(True, ids[order][1:] != ids[order][:-1]))
    first = np.minimum.reduceat(owner[order], heads)
    repeated = np.sort(order[owner[order] > np.repeat(first, np.diff(np.append(heads, len(ids))))])
    owner, place = owner[repeated], place[repeated].astype(np.int32)
    part = (mix(owner.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    pack = lambda values: pa.array([values[order][a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(order)], strict=True)] if len(found) else [], pa.binary())
    bucket = np.full(len(found), table.column("bucket")[0].as_py(), np.int32)
    return pa.table({"part": found.astype(np.int32), "bucket": bucket, "docs": pack(owner), "places": pack(place)})


def _by_document(table: pa.Table) -> pa.Table:
    """One row for each document of a part, with its windows as (bucket, place)."""
    rows = table.select(["bucket", "docs", "places"]).to_pylist()
    docs = np.concatenate([np.frombuffer(r["docs"], np.int64) for r in rows])
    places = np.concatenate([np.frombuffer(r["places"], np.int32) for r in rows])
    buckets = np.repeat([r["bucket"] for r in rows], [len(r["places"]) // 4 for r in rows]).astype(np.int64)
    order = np.argsort(docs, kind="stable")
    found, starts = np.unique(docs[order], return_index=True)
    packed = (buckets << 32 | places)[order]
    return pa.table({"_doc": found, "_repeats": pa.array([packed[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(order)], strict=True)], pa.binary())})


def _reference(docs: DataFrame, firsts: DataFrame) -> Shards:
    """Common passages, each from the first document that holds it, in shards."""
    firsts = firsts.toPandas()  # one row for each common window
    owners, ids = firsts["doc_id"].to_numpy(np.int64), firsts["id"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(ids)
    owners, ids = owners[order], ids[order]
    if not len(ids):
        return ()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, hashes, every, starts = _windows(batch.column("text"))
            owner = batch.column("doc_id").to_numpy()[words.doc_of_word()[starts]]
            at = np.minimum(np.searchsorted(ids, every), len(ids) - 1)
            first = starts[(ids[at] == every) & (owners[at] == owner)]
            heads = np.flatnonzero(np.append(True, np.diff(first) != 1)) if len(first) else np.zeros(0, np.int64)
            ends = np.append(heads[1:], len(first)) - 1
            doc = batch.column("doc_id").take(pa.array(words.doc_of_word()[first[heads]]))
            yield pa.RecordBatch.from_arrays([doc, pa.array([hashes[first[a] : first[b] + WINDOW].tobytes() for a, b in zip(heads, ends[: len(heads)], strict=True)], pa.binary())], ["doc_id", "words"])

    spark = docs.sparkSession
    holders = spark.createDataFrame([(int(x),) for x in np.unique(owners)], "doc_id long")
    rows = docs.select("doc_id", "text").join(F.broadcast(holders), "doc_id").mapInArrow(run, "doc_id long, words binary").distinct().collect()
    shards, size = [[]], 0
    for row in sorted(rows):
        if size > SHARD:
            shards.append([])
            size = 0
        shards[-1].append((row["doc_id"], bytes(row["words"])))
        size += len(row["words"]) // 8
    return tuple(map(tuple, shards))


@functools.lru_cache(1)
def _automata(shards: Shards) -> tuple[np.ndarray, list[SuffixAutomaton]]:
    """The words that passages use, and an automaton for each shard; built once in each Python worker."""
    words = np.unique(np.frombuffer(b"".join(passage for shard in shards for _, passage in shard), np.uint64))
    return words, [SuffixAutomaton((owner, np.frombuffer(passage, np.uint64).tolist()) for owner, passage in shard) for shard in shards]


def _covered_by_common(hashes: np.ndarray, words: Words, doc_ids: np.ndarray, shards: Shards) -> np.ndarray:
    """Starts of the windows whose words a common passage of an earlier document holds."""
    if not shards:
        return np.zeros(0, np.int64)
    known, automata = _automata(shards)
    inside = _among(hashes, known)
    doc = words.doc_of_word()
    heads = np.flatnonzero(inside & ~np.append(False, inside[:-1] & (doc[1:] == doc[:-1])))
    tails = np.flatnonzero(inside & ~np.append(inside[1:] & (doc[1:] == doc[:-1]), False)) + 1
    long = tails - heads >= WINDOW
    found = []
    for head, tail in zip(heads[long].tolist(), tails[long].tolist(), strict=True):
        run, reader = hashes[head:tail].tolist(), doc_ids[doc[head]]
        for automaton in automata:
            found += [head + at - WINDOW + 1 for at, owner in automaton.matches(run, WINDOW) if owner < reader]
    return np.array(found, np.int64)


def _kept(docs: DataFrame, column: str, digest: bool) -> DataFrame:
    """Every row of ``docs`` with ``n_words``, ``n_removed`` and the kept words, as text or digest."""
    texts = docs.select("doc_id", "text")
    common, size = _common(texts)
    buckets = 1 << max(4, (size >> 23).bit_length())
    shards = _reference(texts, _firsts(texts, common)) if len(common) else ()
    parts = max(8, buckets >> 3)
    packed = _exchange(texts, common, buckets).groupBy("bucket").applyInArrow(lambda table: _repeats(table, parts), "part int, bucket int, docs binary, places binary")
    repeats = packed.groupBy("part").applyInArrow(_by_document, "_doc long, _repeats binary")
    given = docs.columns
    fields = [*given, "n_words", "n_removed", column]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + f", n_words long, n_removed long, `{column}` string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words, hashes, ids, starts = _windows(batch.column("text"))
            doc_ids = batch.column("doc_id").to_numpy()
            gone = np.zeros(len(hashes) + 1, np.int64)
            hits = [_covered_by_common(hashes, words, doc_ids, shards)]
            bounds = np.searchsorted(starts, words.first)
            for doc, found in enumerate(batch.column("_repeats").to_pylist()):
                if found:
                    own = ids[bounds[doc] : bounds[doc + 1]]
                    order, cuts = _order(own, common, buckets)
                    packed = np.frombuffer(found, np.int64)
                    hits.append(starts[bounds[doc] + order[cuts[packed >> 32] + (packed & 0xFFFFFFFF)]])
            hits = np.unique(np.concatenate(hits))
            np.add.at(gone, hits, 1)
            np.add.at(gone, hits + WINDOW, -1)
            keep = np.cumsum(gone[:-1]) == 0
            text, out = words.data.tobytes(), []
            for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                at = first + np.flatnonzero(keep[first:last])
                kept = b" ".join([text[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)])
                out.append(hashlib.sha256(kept).hexdigest() if digest else kept.decode())
            removed = np.diff(np.append(0, np.cumsum(~keep))[words.first])
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in given), pa.array(words.counts), pa.array(removed), pa.array(out)], fields)

    # repeats grow with the documents: both meet by shuffle at every size
    joined = docs.join(repeats.hint("merge"), F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    return joined.mapInArrow(run, schema)


def removal_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, words, removed words and the SHA-256 of what is kept."""
    return _kept(docs.select("doc_id", "text"), "kept_sha256", True).drop("text")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of their text; a text that loses nothing stays as it is."""
    columns = docs.columns
    out = _kept(docs.select("doc_id", "text", F.struct(*(c for c in columns if c != "text")).alias("_row")), "_kept", False)
    text = F.when(F.col("n_removed") > 0, F.col("_kept")).otherwise(F.col("text")).alias("text")
    return out.select(*(text if c == "text" else F.col("_row")[c].alias(c) for c in columns))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to earlier ones."""
    return removal_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
