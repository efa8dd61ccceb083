"""Pack tokenised documents into training sequences of a fixed size.

Documents are cut into pieces of at most one sequence.  Packing itself sees only
the histogram of piece lengths: it places lengths longest first, each into the pack
that is shortest so far, and keeps counts of equal packing patterns.  Pieces then
find their places by rank among the pieces of their length, so no step handles all
pieces in one task, however many share a length.

A null or empty text is packed as its end id alone.  An empty table gives no rows.
"""

from __future__ import annotations

import functools
import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.runtime import cut_lineage

from .pieces import PieceCache
from .words import chunks, slice_hashes, split_words

SEQUENCE = 2048
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
_PARTS = np.array([1 if chr(b).isalnum() else 2 if chr(b).isprintable() and b != 32 else 0 for b in range(128)] + [0] * 128, np.uint8)
_GROUPS = 64  # parts in which pieces of one length are ranked side by side


@functools.cache
def _word_cache(path: str) -> PieceCache:
    """Ids of words under a tokenizer that treats white space as a boundary."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode_new(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text, ids, words = data.tobytes(), [], []
        bounds = list(zip(starts.tolist(), ends.tolist(), strict=True))
        for first in range(0, len(bounds), 1000):
            found = tokenizer.encode([text[a:b].decode() for a, b in bounds[first : first + 1000]], is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            words.append(np.array(found.word_ids, np.int64) + first)
        return np.concatenate(ids), np.bincount(np.concatenate(words), minlength=len(bounds))

    return PieceCache(encode_new, 2_000_000)


def _encode(cache: PieceCache, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in order, and the bounds of each text in them.

    The tokenizer ignores case and always parts a letter or digit from the
    punctuation after it, so words are cut there and hashed without case.  Words
    that may hold a special token's name, such as ``<|endoftext|>``, stay as they are.
    """
    words = split_words(texts)
    data, starts, ends = words.data, words.starts, words.ends
    marked = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    special = np.zeros(len(data) + 1, bool)
    for word in np.unique(np.searchsorted(starts, marked, "right") - 1):
        special[starts[word] : ends[word]] = True
    kind = _PARTS[data]
    cuts = np.flatnonzero((kind[:-1] == 1) & (kind[1:] == 2) & ~special[:-2]) + 1
    starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    hashes = slice_hashes(data, starts, ends, fold_case=True)
    exact = np.flatnonzero(special[starts])
    if len(exact):
        hashes[exact] = ~slice_hashes(data, starts[exact], ends[exact])
    ids, sizes = cache.encode(data, starts, ends, hashes)
    return ids, np.append(0, np.cumsum(sizes))[np.searchsorted(starts, words.texts)]


def token_pieces(docs: DataFrame, path: str, size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts and cut each document's ids, end id included, every ``size`` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _word_cache(path)
        for batch in chunks(batches):
            ids, cuts = _encode(cache, batch.column("text"))
            ids = np.insert(ids, cuts[1:], end_id).astype("<u4")
            totals = np.diff(cuts) + 1
            bounds = np.append(0, np.cumsum(totals))
            n_pieces = -(-totals // size)
            doc = np.repeat(np.arange(len(totals)), n_pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)) * size
            length = np.minimum(size, totals[doc] - start)
            at = (bounds[doc] + start).tolist()
            crcs = [zlib.crc32(ids[a : a + n]) for a, n in zip(at, length.tolist(), strict=True)]
            columns = [batch.column("doc_id").take(pa.array(doc)), *map(pa.array, (start, length, np.array(crcs, np.int64), totals[doc]))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def packing_patterns(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, tuple[int, ...]]]:
    """How often to use which pack of lengths, so that every counted length has a place."""
    open_packs: list[tuple[int, int, tuple[int, ...]]] = []  # filled, count, lengths
    full = []
    for length in sorted(histogram, reverse=True):
        left, grown = histogram[length], []
        while left:
            if open_packs and open_packs[0][0] + length <= size:
                filled, count, lengths = heapq.heappop(open_packs)
                used = min(count, left)
                if count > used:
                    heapq.heappush(open_packs, (filled, count - used, lengths))
            else:
                filled, lengths = 0, ()
                used = max(1, left // max(1, size // length)) if 2 * length <= size else left
            left -= used
            pack = (filled + length, used, (*lengths, length))
            if pack[0] == size:
                full.append(pack[1:])
            else:
                heapq.heappush(open_packs, pack)
    return full + [pack[1:] for pack in open_packs]


def _places(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """For each slot of each pattern: its length, the ranks that it takes, the first sequence and the offset."""
    taken: dict[int, int] = {}
    places, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            places.append((length, rank, rank + count, sequence, offset))
            taken[length] = rank + count
            offset += length
        sequence += count
    return places


def packed(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces."""
    spark = pieces.sparkSession
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(_GROUPS)))
    counts = pieces.groupBy("length", "_group").count().collect()  # at most size * _GROUPS rows
    histogram: dict[int, int] = {}
    before = []
    for row in sorted(counts):
        before.append((row["length"], row["_group"], histogram.get(row["length"], 0)))
        histogram[row["length"]] = histogram.get(row["length"], 0) + row["count"]
    places = spark.createDataFrame(_places(packing_patterns(histogram, size)), "length long, _low long, _high long, _sequence long, offset long")
    before = spark.createDataFrame(before, "length long, _group long, _before long")
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "start", "ids_crc32")
    ranked = pieces.withColumn("_rank", F.row_number().over(order) - 1).join(F.broadcast(before), ["length", "_group"])
    rank = F.col("_rank") + F.col("_before")
    found = ranked.withColumn("_rank", rank).join(F.broadcast(places), "length").where("_rank >= _low and _rank < _high")
    return found.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", F.expr("_sequence + _rank - _low").alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Tokenise documents once, store their pieces and give each its place."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packed(cut_lineage(token_pieces(docs, path), "pieces"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document's pieces in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
