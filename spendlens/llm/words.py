"""Whole Arrow columns of text as numpy arrays: words, their hashes and ragged gathers.

A word is a run of bytes other than space and \\t \\n \\v \\f \\r.  All functions
here work on many texts at once inside one Spark task; :func:`chunks` bounds how
much text that is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
#: For counts of what is common, which show only in larger samples.
COUNT_BYTES = 4 << 20

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15 | 2)  # odd, and 3 mod 4: neighbouring powers stay far apart
_BACK = _U(pow(int(_STEP), -1, 1 << 64))
IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False
#: ASCII letters and digits, and all characters beyond ASCII: words without punctuation.
IN_TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_LETTERS = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
_FOLDED = _LETTERS.copy()
_FOLDED[65:91] = _LETTERS[97:123]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[:1] = 1
    return np.multiply.accumulate(out)


_cache: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_cache.get(name, ())) < n:
        table = _powers(base, max(n, CHUNK_BYTES + 1))
        if n > CHUNK_BYTES + 1:
            return table
        _cache[name] = table
    return _cache[name][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the bounds of each text in them (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(bounds):
        bounds = np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` bytes of text, or one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """Words of many texts: byte ranges into ``data``, and where each text's words begin."""

    data: np.ndarray
    texts: np.ndarray  # byte bounds of the texts, one more than texts
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, one more than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        return slice_hashes(self.data, self.starts, self.ends, fold_case)


def running_hash(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Sums from which the hash of any byte range follows."""
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum((_FOLDED if fold_case else _LETTERS)[data] * _power_table("up", _STEP, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    rolled = (sums[ends] - sums[starts]) * _power_table("down", _BACK, len(sums))[starts]
    return mix(rolled + (ends - starts).astype(_U) * _U(0xD6E8FEB86659FD93))


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of each byte range; equal bytes hash alike wherever they stand."""
    return range_hashes(running_hash(data, fold_case), starts, ends)


def split_words(texts: pa.Array, inside_word: np.ndarray = IN_WORD) -> Words:
    """Cut texts into runs of the bytes that ``inside_word`` marks."""
    data, bounds = text_bytes(texts)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = inside_word[data]
    edges = np.diff(inside)
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    if len(cuts):  # a text's end also ends its last word
        cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if len(cuts):
        cuts = np.unique(cuts)
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive entries; shorter input gives none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, _U)
    factor, out, done, part, width = np.full(1, _STEP), None, 0, hashes, 1
    while True:
        if size & width:  # append the next ``width`` entries to what is covered
            piece = part[done : done + n]
            out = piece.copy() if out is None else out * factor + piece
            done += width
        if done == size:
            return mix(out)
        part = part[:-width] * factor + part[width:]
        factor = np.multiply(factor, factor, dtype=_U)
        width *= 2


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of many ranges, one after the other."""
    total = int(lengths.sum())
    ends = np.cumsum(lengths)
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
