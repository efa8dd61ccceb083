"""Byte-level BPE: encode whole columns of text to token ids and back.

Pre-tokenisation works on arrays of character classes.  Each character is a
function on the few states a tokeniser can be in, so the state before every
character is a prefix product of such functions.  They form a small finite set,
closed under composition, and the product is an associative scan over codes of one
byte: blocks of characters are scanned side by side, without regular expressions.

Texts are cut as by::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A null text encodes like an empty one, to no ids.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .pieces import PieceCache
from .words import chunks, ragged, text_bytes

RANKS = "byte_bpe_multi_50k.tiktoken"

# character classes; the last four are white space and apostrophes told apart by what follows
LETTER, NUMBER, OTHER, SPACE, GAP, JOINER, LONE, SHORT, LONG = range(9)
# states: nothing open, inside a run of one class, after a joining space, one or two letters of a contraction to come
OPEN, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_GAP, JOINED, ONE_MORE, TWO_MORE = range(8)

#: White space outside ASCII and Latin-1, as Unicode's White_Space property has it.
WHITE_SPACE = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: Letters and numbers that Unicode 16 added; Python's own tables may be older.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
]


@functools.cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    for kind, ranges in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in ranges:
            table[first : last + 1] = kind
    table[WHITE_SPACE] = SPACE
    return table


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after one character, and whether the character begins a piece."""
    if kind == LETTER and state in (ONE_MORE, TWO_MORE):
        return (OPEN if state == ONE_MORE else ONE_MORE), False
    if kind == GAP:
        return IN_GAP, state != IN_GAP
    if kind == JOINER:
        return JOINED, True
    if kind == LONE:
        return OPEN, True
    if kind in (SHORT, LONG) and state not in (IN_OTHERS, JOINED):
        return (ONE_MORE if kind == SHORT else TWO_MORE), True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(kind, IN_OTHERS)
    return run, state not in (run, JOINED)


@functools.cache
def _scan_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the characters' functions, of all products, what each makes of OPEN, and where pieces begin."""
    kinds = range(9)
    functions = [tuple(_step(s, k)[0] for s in range(8)) for k in kinds]
    functions += [(f[OPEN],) * 8 for f in functions]  # a text's first character forgets the text before
    known = {f: i for i, f in enumerate(dict.fromkeys(functions))}
    queue = list(known)
    while queue:
        f = queue.pop()
        for g in list(known):
            for h in (tuple(g[s] for s in f), tuple(f[s] for s in g)):
                if h not in known:
                    known[h] = len(known)
                    queue.append(h)
    every = list(known)
    product = np.array([[known[tuple(g[s] for s in f)] for g in every] for f in every], np.uint16)
    return (
        np.array([known[f] for f in functions], np.uint16),
        product,
        np.array([f[OPEN] for f in every], np.uint8),
        np.array([[_step(s, k)[1] for k in kinds] for s in range(8)]),
    )


def _scan(codes: np.ndarray, product: np.ndarray, width: int = 64) -> np.ndarray:
    """Prefix products of function codes: blocks side by side, then the blocks' own products."""
    if len(codes) <= width:
        out = codes.copy()
        for i in range(1, len(out)):
            out[i] = product[out[i - 1], codes[i]]
        return out
    n, flat, size = len(codes), product.ravel(), np.int32(product.shape[1])
    rows = -(-n // width)
    block = np.resize(codes, rows * width).reshape(rows, width).T.copy()
    for i in range(1, width):
        block[i] = flat[block[i - 1] * size + block[i]]
    before = _scan(block[-1], product)
    block[:, 1:] = flat[before[:-1] * size + block[:, 1:]]
    return block.T.reshape(-1)[:n]


def piece_bounds(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Byte offsets at which pieces begin; ``texts`` bounds the texts in ``data``."""
    if not len(data):
        return np.zeros(0, np.int64)
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = _classes()[chars]
    heads = np.searchsorted(at, np.unique(texts[:-1][np.diff(texts) > 0]))
    last = np.zeros(len(chars), bool)
    last[heads[1:] - 1] = last[-1] = True
    spaces = np.flatnonzero(kinds == SPACE)
    inner = last[spaces] | (kinds[np.minimum(spaces + 1, len(kinds) - 1)] == SPACE)
    quotes = np.flatnonzero(chars == ord("'"))
    follow = []
    for k in (1, 2):  # letters after an apostrophe, none beyond the text's end
        there = np.minimum(quotes + k, len(chars) - 1)
        ended = last[quotes] if k == 1 else last[quotes] | last[np.minimum(quotes + 1, len(chars) - 1)]
        follow.append(np.where(ended, 0, chars[there]))
    pairs = follow[0] << 8 | np.minimum(follow[1], 255)
    kinds[spaces] = np.where(inner, GAP, np.where(chars[spaces] == 32, JOINER, LONE))
    short = np.isin(follow[0], [ord(c) for c in "stmd"])
    long = np.isin(pairs, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
    kinds[quotes] = np.where(short, SHORT, np.where(long, LONG, OTHER))

    functions, product, from_open, begins = _scan_tables()
    symbols = kinds.copy()
    symbols[heads] += 9
    state = np.zeros(len(chars), np.uint8)
    state[1:] = from_open[_scan(functions[symbols], product)[:-1]]
    state[heads] = OPEN
    return at[begins.ravel()[state * np.uint8(9) + kinds]]


class ByteBPE:
    """Ranks of a byte-level vocabulary; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.at = np.cumsum(self.sizes) - self.sizes
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.none = np.int64(len(tokens))
        self.cache = PieceCache(self._encode_new)

    @classmethod
    @functools.cache
    def load(cls, path: str) -> ByteBPE:
        """Read a rank file: one base64 token and its rank a line."""
        with open(path, "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})

    @functools.cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that join, sorted, and what each makes; only encoding needs them."""
        ranks = self.ranks
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        keys = np.array(sorted(pairs), np.int64)
        return keys, np.array([pairs[p] for p in keys.tolist()], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of joined neighbours; ``none`` where they don't join."""
        pairs, merged = self.merges
        pair = (left << 32) | right
        where = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
        return np.where(pairs[where] == pair, merged[where], self.none)

    def _merge_rows(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rows of equally many tokens, each time the leftmost pair of lowest rank."""
        rows, width = tokens.shape
        done, sizes = np.zeros((rows, width), np.int64), np.full(rows, width)
        ranks, row = self._rank(tokens[:, :-1], tokens[:, 1:]), np.arange(rows)
        while width > 1 and len(row):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(row)), at]
            live = best < self.none
            done[row[~live], :width], sizes[row[~live]] = tokens[~live], width
            tokens, ranks, row, at, best = tokens[live], ranks[live], row[live], at[live], best[live]
            tokens[np.arange(len(row)), at] = best
            width -= 1
            column = np.arange(width)
            tokens = np.take_along_axis(tokens, column + (column > at[:, None]), 1)
            ranks = np.take_along_axis(ranks, column[:-1] + (column[:-1] >= at[:, None]), 1)
            for shift in (-1, 0):  # the merged token's new neighbours
                i = np.flatnonzero((at + shift >= 0) & (at + shift < width - 1))
                j = at[i] + shift
                ranks[i, j] = self._rank(tokens[i, j], tokens[i, j + 1])
        done[row, :width], sizes[row] = tokens, width
        return done, sizes

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one long piece with a heap, in about linear time."""
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (joined := parts[i] + parts[after[i]]) in self.ranks:
                heapq.heappush(heap, (self.ranks[joined], i, joined))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, joined = heapq.heappop(heap)
            if parts[i] is None or after[i] >= len(parts) or parts[i] + parts[after[i]] != joined:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = joined, None, after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [self.ranks[p] for p in parts if p is not None]

    def _encode_new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes, counts = ends - starts, np.zeros(len(starts), np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for width in np.unique(sizes):
            rows = np.flatnonzero(sizes == width)
            if width <= 64:
                done, counts[rows] = self._merge_rows(self.single[data[starts[rows][:, None] + np.arange(width)]])
                found.append((rows, done))
            else:
                for row in rows:
                    ids = self._merge_long(data[starts[row] : ends[row]].tobytes())
                    counts[row] = len(ids)
                    found.append((np.array([row]), np.array([ids])))
        at = np.cumsum(counts) - counts
        out = np.zeros(int(counts.sum()), np.uint32)
        for rows, done in found:
            there = np.arange(done.shape[1]) < counts[rows][:, None]
            out[(at[rows][:, None] + np.arange(done.shape[1]))[there]] = done[there]
        return out, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the bounds of each text in them."""
        data, bounds = text_bytes(texts)
        starts = piece_bounds(data, bounds)
        ids, sizes = self.cache.encode(data, starts, np.append(starts[1:], len(data)))
        ends = np.append(0, np.cumsum(sizes))
        return ids, ends[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts in order, and the bounds of each text in them."""
        sizes = self.sizes[ids]
        ends = np.append(0, np.cumsum(sizes))
        return self.bytes[ragged(self.at[ids], sizes)], ends[bounds]


def vocabulary_path(folder: str | None = None, name: str = RANKS) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded(docs: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids`` (array<int>) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBPE.load(path)
        for batch in chunks(batches):
            ids, bounds = bpe.encode(batch.column("text"))
            values = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(key), values], [key, "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(run, f"{key} {kind}, ids array<int>")


def digests(docs: DataFrame, path: str) -> DataFrame:
    """Number and SHA-256 of every text's ids, and SHA-256 of what they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBPE.load(path)
        for batch in chunks(batches):
            ids, bounds = bpe.encode(batch.column("text"))
            back, ends = bpe.decode(ids, bounds)
            hashed = lambda data, cuts: [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
            columns = [np.diff(bounds), hashed(ids.astype("<u4"), bounds), hashed(back, ends)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary."""
    return digests(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary_path())
