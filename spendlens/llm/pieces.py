"""Encode each distinct piece of text once and reuse its ids wherever it recurs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from .words import ragged, slice_hashes

#: Takes bytes and piece bounds; returns all ids and the number of ids of each piece.
Encoder = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class PieceCache:
    """Ids of the pieces seen by this Python worker, keyed by 64-bit hash.

    The cache starts afresh beyond ``limit`` pieces, which bounds its memory and
    changes no result.
    """

    def __init__(self, encode_new: Encoder, limit: int = 1_000_000):
        self.encode_new, self.limit = encode_new, limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _add(self, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        order = np.argsort(keys)
        at = len(self.pool) + np.cumsum(sizes) - sizes
        where = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, where, keys[order])
        self.at = np.insert(self.at, where, at[order])
        self.sizes = np.insert(self.sizes, where, sizes[order])
        self.pool = np.concatenate([self.pool, ids.astype(np.uint32)])

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each piece.

        ``hashes`` may name pieces that encode alike by one hash.
        """
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        codes, keys = pd.factorize(slice_hashes(data, starts, ends) if hashes is None else hashes)
        if len(self.keys) > self.limit:
            self._clear()
        where = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = where < len(self.keys)
        new[inside] = self.keys[where[inside]] != keys[inside]
        if new.any():
            first = np.empty(len(keys), np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            first = first[new]
            self._add(keys[new], *self.encode_new(data, starts[first], ends[first]))
            where = np.searchsorted(self.keys, keys)
        sizes = self.sizes[where][codes]
        return self.pool[ragged(self.at[where][codes], sizes)], sizes
