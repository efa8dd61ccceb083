"""Log-likelihood of documents under a recurrent model and under plain word counts.

The commonest words are the recurrent model's vocabulary, which grows with the square
root of the training text.  All other words are one token to it, shared out by how often each occurs in the training documents, so every
text has a proper probability.  Word counts cover all training documents: words go to
the task of their bucket, packed by chunk of documents, and what comes back is one
number for each document, never a vocabulary.

The recurrent weights are fitted on all training documents: from a common start, each
task trains a copy on its own documents, and the copies' mean is where the next pass
starts.  A null or empty text is its end token alone.  Rows that share an id are scored
as parts of one document: its figures are their sums.  An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.runtime import cut_lineage

from .recurrent import END, RARE, GatedModel, Moments
from .words import COUNT_BYTES, Words, chunks, mix, split_words

#: Documents that the common start is trained on, before all documents are read.
FIRST = 2_000
PASSES = 2
#: Words that are in the vocabulary at any size if they occur more than twice; a word that occurs sqrt(all words) / SPREAD times always is.
LEAST_WORDS, SPREAD = 1_022, 8
#: Weights that are averaged in one piece.
PIECE = 1 << 14
SMOOTHING = 0.1
#: Tokens that one call of the recurrent model reads side by side.
READ_TOKENS = 2_000_000


def _slots(words: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token of each word, and word hashes; word i of ``vocabulary`` has token i + 2."""
    hashes = words.hashes(fold_case=True)
    if not len(vocabulary):
        return np.full(len(hashes), RARE), hashes
    order = np.argsort(vocabulary)
    at = order[np.minimum(np.searchsorted(vocabulary[order], hashes), len(vocabulary) - 1)]
    return np.where(vocabulary[at] == hashes, at + 2, RARE), hashes


def _commonest(docs: DataFrame) -> np.ndarray:
    """Hashes of the words of the vocabulary, the most frequent first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=COUNT_BYTES):
            ids, counts = np.unique(split_words(batch.column("text")).hashes(fold_case=True).view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts)], ["id", "n"])

    counts = cut_lineage(docs.select("text").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")), "word_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    least = counts.where("n > 2").orderBy(F.desc("n")).limit(LEAST_WORDS).agg(F.min("n")).first()[0] or 3
    often = counts.where(F.col("n") >= max(3, min(least, math.sqrt(total) / SPREAD)))
    return often.toPandas().sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.int64).view(np.uint64)


def _tokens(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Every text's tokens, its END included, as packed 32-bit numbers; cut into words once for all later steps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            tokens = np.insert(_slots(words, vocabulary)[0].astype(np.int32), words.first[1:], END)
            bounds = np.append(0, np.cumsum(4 * (words.counts + 1))).astype(np.int32)
            packed = pa.BinaryArray.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(bounds), pa.py_buffer(tokens)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), packed], ["doc_id", "held_out", "tokens"])

    return cut_lineage(docs.mapInArrow(run, "doc_id long, held_out boolean, tokens binary"), "tokens")


def _unpacked(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts in a row, and how many each has."""
    sizes = pc.binary_length(packed).to_numpy(zero_copy_only=False).astype(np.int64) // 4
    bounds = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]
    return np.frombuffer(packed.buffers()[2], np.uint8)[bounds[0] : bounds[-1]].view(np.int32), sizes


def _token_counts(tokens: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each token occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            totals += np.bincount(_unpacked(batch.column("tokens"))[0], minlength=len(totals))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["token", "n"])

    found = dict(tokens.select("tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n")).collect())
    return np.array([found.get(i, 0) for i in range(len(vocabulary) + 2)], np.int64)


def _rare_words(docs: DataFrame, vocabulary: np.ndarray, buckets: int) -> DataFrame:
    """Rare words of each chunk of documents, packed by bucket."""
    names = ["bucket", "chunk", "docs", "held_out", "words", "owners", "times"]
    shift = np.uint64(64 - (buckets.bit_length() - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            tokens, hashes = _slots(words, vocabulary)
            rare = np.flatnonzero(tokens == RARE)
            ids, owner = hashes[rare], words.doc_of_word()[rare]
            order = np.lexsort((owner, ids))
            ids, owner = ids[order], owner[order]
            heads = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (owner[1:] != owner[:-1]))) if len(ids) else np.zeros(0, np.int64)
            times = np.diff(np.append(heads, len(ids)))
            ids, owner = ids[heads], owner[heads]
            cuts = np.searchsorted(ids >> shift, np.arange(buckets + 1, dtype=np.uint64))
            doc_ids = batch.column("doc_id").to_numpy()
            chunk = int(mix(np.array([mix(doc_ids.astype(np.uint64)).sum(dtype=np.uint64)]))[0].view(np.int64))
            held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(np.uint8).tobytes()
            rows = [(b, chunk, doc_ids.tobytes(), held, ids[x:y].tobytes(), owner[x:y].astype(np.int32).tobytes(), times[x:y].astype(np.int32).tobytes()) for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
            kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return docs.select("doc_id", "text", "held_out").mapInArrow(run, "bucket int, chunk long, docs binary, held_out binary, words binary, owners binary, times binary")


def _bucket_sums(table: pa.Table) -> pa.Table:
    """For each chunk, each document's summed log10 of smoothed counts and its known words."""
    rows = table.select(["chunk", "docs", "held_out", "words", "owners", "times"]).to_pylist()
    words = np.concatenate([np.frombuffer(r["words"], np.uint64) for r in rows])
    times = np.concatenate([np.frombuffer(r["times"], np.int32) for r in rows])
    learnt = np.concatenate([np.frombuffer(r["held_out"], np.uint8)[np.frombuffer(r["owners"], np.int32)] == 0 for r in rows])
    ids, codes = np.unique(words, return_inverse=True)
    counts = np.bincount(codes, times * learnt, len(ids))
    logs, known = times * np.log10(counts + SMOOTHING)[codes], times * (counts > 0)[codes]
    out, start = [], 0
    for at, row in enumerate(rows):
        owner, size = np.frombuffer(row["owners"], np.int32), len(row["docs"]) // 8
        part = slice(start, start + len(owner))
        start += len(owner)
        distinct = int((counts > 0).sum()) if at == 0 else 0
        out.append((row["chunk"], row["docs"], np.bincount(owner, logs[part], size).tobytes(), np.bincount(owner, known[part], size).tobytes(), distinct))
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
    return pa.table([pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=True)], ["chunk", "docs", "logs", "known", "distinct"])


def _chunk_sums(table: pa.Table) -> pa.Table:
    add = lambda name: np.sum([np.frombuffer(x, np.float64) for x in table.column(name).to_pylist()], axis=0)
    docs = np.frombuffer(table.column("docs")[0].as_py(), np.int64)
    distinct = np.zeros(len(docs), np.int64)
    distinct[:1] = sum(table.column("distinct").to_pylist())
    return pa.table({"doc_id": docs, "rare_log": add("logs"), "rare_known": add("known").astype(np.int64), "distinct": distinct})


def _trained(texts: DataFrame, model: GatedModel, passes: int = 1) -> GatedModel:
    """The mean, by tokens read, of the copies that the tasks train on their documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, moments, held, read = model.with_weights(model.flat()), Moments(), [], 0

        def learn() -> int:
            tokens = np.concatenate(held)
            held.clear()
            for _ in range(passes):
                own.train(tokens, moments)
            return len(tokens)

        for batch in chunks(batches, "tokens", 4 * READ_TOKENS):
            held.append(_unpacked(batch.column("tokens"))[0])
            if sum(map(len, held)) > READ_TOKENS:
                read += learn()
        if held:
            read += learn()
        if read:
            weights = own.flat()
            pieces = [weights[at : at + PIECE].tobytes() for at in range(0, len(weights), PIECE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array([read] * len(pieces), pa.int64()), pa.array(pieces, pa.binary())], ["piece", "read", "weights"])

    def mean(table: pa.Table) -> pa.Table:
        read = table.column("read").to_numpy()
        total = sum(n * np.frombuffer(x.as_py(), np.float32).astype(np.float64) for n, x in zip(read, table.column("weights"), strict=True))
        return pa.table({"piece": table.column("piece")[:1], "weights": pa.array([(total / read.sum()).astype(np.float32).tobytes()], pa.binary())})

    copies = texts.select("tokens").mapInArrow(run, "piece int, read long, weights binary")
    pieces = sorted(copies.groupBy("piece").applyInArrow(mean, "piece int, weights binary").collect())
    return model.with_weights(np.frombuffer(b"".join(r["weights"] for r in pieces), np.float32)) if pieces else model


def _fit(texts: DataFrame, vocabulary: np.ndarray) -> GatedModel:
    chosen = texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIRST)
    first = texts.join(F.broadcast(chosen), "doc_id").repartition(1)
    model = _trained(first, GatedModel.fresh(len(vocabulary) + 2), PASSES)
    for _ in range(PASSES):
        model = _trained(texts, model)
    return model


def _read(texts: DataFrame, counts: np.ndarray, model: GatedModel) -> DataFrame:
    """Tokens, known words, and logs of the vocabulary's words, by both models."""
    logs, known = np.log10(counts + SMOOTHING), counts > 0
    logs[RARE], known[RARE] = 0, False  # rare words have their own counts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def scored() -> pa.RecordBatch:
            ids, tokens, sizes = zip(*held, strict=True)
            tokens, sizes = np.concatenate(tokens), np.concatenate(sizes)
            bounds = np.append(0, np.cumsum(sizes))
            doc = np.repeat(np.arange(len(sizes)), sizes)
            sums = [np.bincount(doc, values[tokens], len(sizes)) for values in (tokens_known, tokens_rare, logs)]
            columns = [sizes, sums[0].astype(np.int64), sums[1].astype(np.int64), sums[2], model.score(tokens, bounds) / math.log(10)]
            return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), *map(pa.array, columns)], names)

        for batch in chunks(batches, "tokens", 4 * READ_TOKENS):
            held.append((batch.column("doc_id"), *_unpacked(batch.column("tokens"))))
            if sum(len(tokens) for _, tokens, _ in held) > READ_TOKENS:
                yield scored()
                held.clear()
        if held:
            yield scored()

    tokens_known, tokens_rare = known.astype(np.int64), np.arange(len(counts)) == RARE
    names = ["doc_id", "n_tokens", "common_known", "n_rare", "common_log", "state_log"]
    return texts.select("doc_id", "tokens").mapInArrow(run, "doc_id long, n_tokens long, common_known long, n_rare long, common_log double, state_log double")


def scored(docs: DataFrame, held_out: F.Column) -> DataFrame:
    """Score every text; learn from the documents for which ``held_out`` is false."""
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    vocabulary = _commonest(docs.where("not held_out"))
    tokens = _tokens(docs, vocabulary)
    training = tokens.where("not held_out")
    counts = _token_counts(training, vocabulary)
    model = _fit(training, vocabulary)
    buckets = 1 << max(4, (int(counts.sum()) >> 22).bit_length())
    sums = _rare_words(docs, vocabulary, buckets).groupBy("bucket").applyInArrow(_bucket_sums, "chunk long, docs binary, logs binary, known binary, distinct long")
    sums = cut_lineage(sums.groupBy("chunk").applyInArrow(_chunk_sums, "doc_id long, rare_log double, rare_known long, distinct long"), "rare_words")
    distinct = int(sums.agg(F.sum("distinct")).first()[0] or 0)
    total, common = int(counts.sum()), int((np.delete(counts, RARE) > 0).sum())
    base = math.log10(total + SMOOTHING * (distinct + common + 1))
    rare = math.log10(int(counts[RARE]) + SMOOTHING * (distinct + 1))
    once = lambda rows: rows.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in rows.columns if c != "doc_id"])
    held = tokens.groupBy("doc_id").agg(F.max("held_out").alias("held_out"))
    out = once(_read(tokens, counts, model)).join(once(sums.drop("distinct")), "doc_id").join(held, "doc_id")
    return out.select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.expr("common_known + rare_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.expr("common_log + rare_log") - F.col("n_tokens") * base).alias("base_score"),
        (F.expr("state_log + rare_log") - F.col("n_rare") * rare).alias("score"),
    )


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a tenth of them, by id, is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return scored(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
