"""Subword ids by a lexicon of frequent words, exact merging for all others.

The corpus' most frequent terms are compiled into a minimal acyclic automaton, in
which words share their endings as well as their beginnings.  Its transitions carry
numbers; their sum along a word is the word's rank, which leads to the word's ids.
The automaton is one file that Spark hands to every executor.  Tasks map it into
memory, so all Python workers of a machine read the same pages.  Terms that the
lexicon doesn't hold are merged by the tokenizer itself, so results don't depend on
what the lexicon holds.

A null text encodes like an empty one, to no ids.  Repeated rows each keep their row,
and an empty table gives no rows.  A text is one piece of work: it takes about 40
times its size in memory.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.runtime import cut_lineage, run_dir

from .pieces import PieceCache
from .words import COUNT_BYTES, chunks, ragged, slice_hashes, split_words

TOKENIZER = "word_bpe_49k.json"
#: Most terms that the lexicon holds.  All others are merged exactly, at a higher cost.
LEXICON_TERMS = 1 << 17
#: Rarer terms don't repay their place in the lexicon.
LEAST_COUNT = 4
LONGEST_TERM = 40  # bytes

_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_PUNCTUATION = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Terms:
    """Terms of many texts as byte ranges; equal hashes encode alike."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    exact: np.ndarray  # may hold a special token's name: not split, case kept
    first: np.ndarray  # index of each text's first term, one more than texts

    def hashes(self) -> np.ndarray:
        out = slice_hashes(self.data, self.starts, self.ends, fold_case=True)
        if self.exact.any():
            out[self.exact] = ~slice_hashes(self.data, self.starts[self.exact], self.ends[self.exact])
        return out


def split_terms(texts: pa.Array) -> Terms:
    """Cut texts where the tokenizer never joins: at white space, and between an ASCII letter or digit and punctuation."""
    words = split_words(texts)
    data = words.data
    names = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    named = np.unique(np.searchsorted(words.starts, names, "right") - 1)
    cuts = np.flatnonzero(_ALNUM[data[:-1]] & _PUNCTUATION[data[1:]]) + 1
    if len(named):
        cuts = cuts[~np.isin(np.searchsorted(words.starts, cuts, "right") - 1, named)]
    starts, ends = np.sort(np.concatenate([words.starts, cuts])), np.sort(np.concatenate([words.ends, cuts]))
    exact = np.zeros(len(starts), bool)
    exact[np.searchsorted(starts, words.starts[named])] = True
    return Terms(data, starts, ends, exact, np.searchsorted(starts, words.texts))


class Lexicon:
    """Minimal acyclic automaton over byte strings, as sorted arrays of transitions.

    ``edges`` holds ``state * 256 + byte`` in order, ``targets`` and ``outputs`` what
    each leads to and adds.  ``bounds`` and ``ids`` hold the ids of the word of each rank.
    """

    FIELDS = ("edges", "targets", "outputs", "final", "bounds", "ids")

    def __init__(self, **arrays: np.ndarray):
        self.__dict__.update(arrays)

    @classmethod
    def compile(cls, words: Iterable[bytes], ids: Iterable[list[int]]) -> Lexicon:
        """Build from distinct words in ascending order, one after the other, keeping the automaton minimal."""
        known: dict[tuple, int] = {}  # what a finished state accepts -> its number
        sizes: list[int] = []  # words that each finished state accepts
        edges, targets, outputs = [], [], []

        def finish(node: list) -> int:
            """The state equal to ``node``, whose transitions all lead to finished states."""
            key = (node[0], *node[1])
            if key not in known:
                state = known[key] = len(sizes)
                total = int(node[0])
                for byte, target in node[1]:
                    edges.append(state << 8 | byte)
                    targets.append(target)
                    outputs.append(total)
                    total += sizes[target]
                sizes.append(total)
            return known[key]

        path: list[list] = [[False, []]]  # unfinished states along the last word: final?, transitions
        last = b""
        for word in words:
            shared = len(os.path.commonprefix([last, word]))
            for depth in range(len(last), shared, -1):
                path[depth - 1][1].append((last[depth - 1], finish(path.pop())))
            path += [[False, []] for _ in word[shared:]]
            path[-1][0], last = True, word
        for depth in range(len(last), 0, -1):
            path[depth - 1][1].append((last[depth - 1], finish(path.pop())))
        finish(path[0])  # the start state comes last
        final = np.zeros(len(sizes), bool)
        final[[state for key, state in known.items() if key[0]]] = True
        ids = list(ids)
        return cls(
            edges=np.array(edges, np.int64),
            targets=np.array(targets, np.int32),
            outputs=np.array(outputs, np.int32),
            final=final.astype(np.uint8),
            bounds=np.append(0, np.cumsum([len(i) for i in ids])).astype(np.int64),
            ids=np.array([i for word in ids for i in word], np.uint32),
        )

    def to_bytes(self) -> bytes:
        """An Arrow file with one row, each array a list in it."""
        lists = [pa.array([getattr(self, name)]) for name in self.FIELDS]
        batch, sink = pa.RecordBatch.from_arrays(lists, list(self.FIELDS)), pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Map the file; its arrays are read where they lie."""
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        return cls(**{name: batch.column(name).flatten().to_numpy(zero_copy_only=True) for name in cls.FIELDS})

    def ranks(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Rank of each byte range, ASCII letters lower-cased; -1 where the lexicon doesn't hold it."""
        out = np.full(len(starts), -1, np.int64)
        rows = np.flatnonzero(ends > starts)
        at, end = starts[rows], ends[rows]
        state, rank = np.full(len(rows), len(self.final) - 1, np.int64), np.zeros(len(rows), np.int64)
        while len(rows) and len(self.edges):
            edge = state << 8 | _LOWER[data[at]]
            found = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            live = self.edges[found] == edge
            found, rows, at, end = found[live], rows[live], at[live] + 1, end[live]
            state, rank = self.targets[found].astype(np.int64), rank[live] + self.outputs[found]
            done = at == end
            accepted = done & (self.final[state] == 1)
            out[rows[accepted]] = rank[accepted]
            state, rank, rows, at, end = (x[~done] for x in (state, rank, rows, at, end))
        return out


def frequent_terms(docs: DataFrame, most: int = LEXICON_TERMS) -> DataFrame:
    """``term`` (binary, lower case) and ``uses`` of the corpus' most frequent terms, at most ``most``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=COUNT_BYTES):
            terms = split_terms(batch.column("text"))
            usable = np.flatnonzero(~terms.exact & (terms.ends - terms.starts <= LONGEST_TERM))
            codes, _ = pd.factorize(terms.hashes()[usable])
            uses = np.bincount(codes)
            first = np.empty(len(uses), np.int64)
            first[codes[::-1]] = usable[::-1]
            sizes = terms.ends[first] - terms.starts[first]
            letters = _LOWER[terms.data[ragged(terms.starts[first], sizes)]]
            bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
            column = pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
            yield pa.RecordBatch.from_arrays([column, pa.array(uses)], ["term", "uses"])

    counts = docs.select("text").mapInArrow(count, "term binary, uses long").groupBy("term").agg(F.sum("uses").alias("uses"))
    counts = cut_lineage(counts.where(F.col("uses") >= LEAST_COUNT), "term_counts")
    # terms by order of magnitude, in steps of a tenth: a few hundred rows
    size = F.floor(F.log("uses") * 10).cast("int")
    held, least = 0, 1 << 30
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        held += row["count"]
        if held > most:
            break
        least = row["size"]
    return counts.where(size >= least)


def build_lexicon(docs: DataFrame, path: str) -> Lexicon:
    """Compile the frequent terms of ``docs``, at most ``LEXICON_TERMS``, with their ids."""
    words = sorted(bytes(row.term) for row in frequent_terms(docs).collect())
    found = _tokenizer(path).encode_batch([[word.decode()] for word in words], is_pretokenized=True, add_special_tokens=False)
    return Lexicon.compile(words, [encoding.ids for encoding in found])


def share_file(spark: SparkSession, data: bytes, name: str) -> str:
    """Store ``data`` in the shared folder and have Spark copy it to every executor; the name to ask ``SparkFiles`` for."""
    folder = run_dir(spark, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}-{os.path.basename(folder)}")
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()


@functools.cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.cache
def _names(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Names of all ids, each with a space behind it, and the bounds of each."""
    tokenizer = _tokenizer(path)
    names = [f"{tokenizer.id_to_token(i) or ''} ".encode() for i in range(max(tokenizer.get_vocab().values()) + 1)]
    return np.frombuffer(b"".join(names), np.uint8), np.append(0, np.cumsum([len(n) for n in names]))


class LexiconEncoder:
    """Ids of whole columns of text, by a lexicon where it has the term."""

    def __init__(self, path: str, lexicon: Lexicon):
        self.path, self.lexicon = path, lexicon
        self.cache = PieceCache(self._encode_new)

    def _encode_new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ranks = self.lexicon.ranks(data, starts, ends)
        held = ranks >= 0
        sizes = np.zeros(len(starts), np.int64)
        sizes[held] = np.diff(self.lexicon.bounds)[ranks[held]]
        merged = self._merge([data[a:b].tobytes().decode() for a, b in zip(starts[~held].tolist(), ends[~held].tolist(), strict=True)])
        sizes[~held] = [len(ids) for ids in merged]
        at = np.cumsum(sizes) - sizes
        out = np.empty(int(sizes.sum()), np.uint32)
        out[ragged(at[held], sizes[held])] = self.lexicon.ids[ragged(self.lexicon.bounds[:-1][ranks[held]], sizes[held])]
        out[ragged(at[~held], sizes[~held])] = [i for ids in merged for i in ids]
        return out, sizes

    def _merge(self, terms: list[str]) -> list[list[int]]:
        """Ids of terms that the lexicon doesn't hold."""
        tokenizer = _tokenizer(self.path)
        return [tokenizer.encode([term], is_pretokenized=True, add_special_tokens=False).ids for term in terms]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the bounds of each text in them."""
        terms = split_terms(texts)
        ids, sizes = self.cache.encode(terms.data, terms.starts, terms.ends, terms.hashes())
        return ids, np.append(0, np.cumsum(sizes))[terms.first]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of the ids' names joined by spaces, and where each text begins and ends in them."""
        names, at = _names(self.path)
        sizes = np.diff(at)[ids]
        cuts = np.append(0, np.cumsum(sizes))[bounds]
        return names[ragged(at[ids], sizes)], cuts[:-1], np.maximum(cuts[:-1], cuts[1:] - 1)


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Number and SHA-256 of every text's ids, and SHA-256 of what they decode to."""
    file = share_file(docs.sparkSession, build_lexicon(docs, path).to_bytes(), "lexicon")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path, SparkFiles.get(file))
        digest = lambda data, starts, ends: pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.string())
        for batch in chunks(batches):
            ids, bounds = encoder.encode(batch.column("text"))
            columns = [pa.array(np.diff(bounds)), digest(ids.astype("<u4"), bounds[:-1], bounds[1:]), digest(*encoder.decode(ids, bounds))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


@functools.cache
def _encoder(path: str, lexicon: str) -> LexiconEncoder:
    return LexiconEncoder(path, Lexicon.open(lexicon))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the lower-case word vocabulary."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
