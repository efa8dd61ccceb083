"""Fingerprints of documents from short chains of content words after common words.

Common words anchor the signatures: each is followed by the next two content words, and
the three make one signature.  Edits elsewhere leave a signature as it is, and lists,
menus and headings, which have few common words, hardly count.

A fingerprint holds the sorted set of 32-bit signatures as hexadecimal text.  Every text
adds its pairs of neighbouring words, so that texts with few common words can be compared
too, and always by the same rule.  A text without any adds all its bytes; null and empty
texts have the empty fingerprint.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .quality import STOP_WORDS
from .words import IN_TERM, chunks, mix, slice_hashes, split_words, windows

CHAIN = 2


def _anchors() -> np.ndarray:
    words = split_words(pa.array([" ".join(STOP_WORDS)]))
    return np.unique(words.hashes(fold_case=True))


_ANCHORS = _anchors()


def signature_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct signatures of all texts, and the bounds of each text in them."""
    words = split_words(texts, IN_TERM)
    hashes, doc = words.hashes(fold_case=True), words.doc_of_word()
    common = _ANCHORS[np.minimum(np.searchsorted(_ANCHORS, hashes), len(_ANCHORS) - 1)] == hashes
    anchors, content = np.flatnonzero(common), np.flatnonzero(~common)
    chains = windows(hashes[content], CHAIN)
    after = np.searchsorted(content, anchors)
    whole = after < len(chains)
    anchors, after = anchors[whole], after[whole]
    inside = doc[content[after + CHAIN - 1]] == doc[anchors]
    anchors, after = anchors[inside], after[inside]
    signatures, owner = mix(hashes[anchors] ^ chains[after]) >> np.uint64(32), doc[anchors]
    pairs = np.flatnonzero(doc[1:] == doc[:-1])
    signatures, owner = np.append(signatures, windows(hashes, 2)[pairs] >> np.uint64(32)), np.append(owner, doc[pairs])
    without = np.flatnonzero((np.bincount(owner, minlength=len(texts)) == 0) & (np.diff(words.texts) > 0))
    alone = slice_hashes(words.data, words.texts[without], words.texts[without + 1]) >> np.uint64(32)
    keys = np.unique(np.concatenate([owner, without]).astype(np.uint64) << np.uint64(32) | np.concatenate([signatures, alone]))
    return keys.astype(np.uint32), np.searchsorted(keys >> np.uint64(32), np.arange(len(texts) + 1))


def likeness(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], least: float = 0.0) -> np.ndarray:
    """Jaccard similarity of the sets that stand at the same place in both; two empty sets are alike.

    Pairs whose set lengths alone rule out ``least`` are not compared and count as 0.
    """
    (a, a_bounds), (b, b_bounds) = one, other
    a_sizes, b_sizes = np.diff(a_bounds), np.diff(b_bounds)
    open_ = np.minimum(a_sizes, b_sizes) >= least * np.maximum(a_sizes, b_sizes)
    key = lambda values, sizes: np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64) << np.uint64(32) | values
    first, second = key(a, a_sizes)[np.repeat(open_, a_sizes)], key(b, b_sizes)[np.repeat(open_, b_sizes)]
    shared = np.intersect1d(first, second, assume_unique=True) >> np.uint64(32)
    both = np.bincount(shared.astype(np.int64), minlength=len(a_sizes))
    union = a_sizes + b_sizes - both
    return np.where(open_, np.where(union > 0, both / np.maximum(union, 1), 1.0), 0.0)


def fingerprint_text(sets: tuple[np.ndarray, np.ndarray]) -> list[str]:
    values, bounds = sets
    data = values.astype(">u4").tobytes().hex()
    return [data[8 * a : 8 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fingerprint_text(signature_sets(batch.column("text"))), pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def compared(docs: DataFrame, others: tuple[str, ...]) -> DataFrame:
    """Fingerprints of ``text`` and of each other text column, and how like ``text`` each is; all else is kept."""
    columns = [*(f"{c}_fingerprint" for c in others), *(f"{c}_likeness" for c in others)]
    kept = [c for c in docs.columns if c not in ("text", *others)]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), "fingerprint string", *(f"`{c}` {'string' if c.endswith('print') else 'double'}" for c in columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            own = signature_sets(batch.column("text"))
            sets = [signature_sets(batch.column(c)) for c in others]
            prints = [pa.array(fingerprint_text(s), pa.string()) for s in (own, *sets)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *prints, *(pa.array(likeness(own, s)) for s in sets)], [*kept, "fingerprint", *columns])

    return docs.mapInArrow(run, schema)
