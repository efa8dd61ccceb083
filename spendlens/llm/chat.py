"""Format conversations as token ids with a loss mask, and read them back.

Each segment of a turn is encoded on its own and framed by reserved ids, which no text
encodes to.  In the text form those ids are control strings such as ``[INST]``; where
a turn's own text holds one, a backslash after its first character keeps it apart,
and reading back takes exactly that backslash away.

Turns stand in order of ``turn``, then role and text; null role and text are empty.
Conversations are read as a stream in that order, so one of any length fits in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .byte_bpe import ByteBPE
from .words import chunks, ragged

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Control strings; their ids follow the vocabulary's last in this order.
CONTROLS = ["[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[/ROLE]"]
#: What stands before and after a turn's text; other roles are named between the first two.
FRAMES = {"user": (0, 1), "assistant": (2, 3)}
NAMED, NAME_END, TURN_END = 4, 5, 3

_CONTROL = "(?:" + "|".join(re.escape(c[1:]) for c in CONTROLS) + ")"
_ESCAPE = re.compile(rf"([\[<])(\\*{_CONTROL})")
_UNESCAPE = re.compile(rf"([\[<])\\(\\*{_CONTROL})")


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def assemble(bpe: ByteBPE, roles: list[str], texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns' ids and loss mask, and the bounds of each turn."""
    first = len(bpe.sizes)
    segments, framed = [], []  # a segment is a control id, or text to encode
    for role, text in zip(roles, texts, strict=True):
        before = [first + FRAMES[role][0]] if role in FRAMES else [first + NAMED, escape(role), first + NAME_END]
        turn = [*before, escape(text), first + (FRAMES[role][1] if role in FRAMES else TURN_END)]
        segments += turn
        framed.append(len(turn))
    control = np.array([not isinstance(s, str) for s in segments])
    ids, bounds = bpe.encode(pa.array(["" if c else s for c, s in zip(control, segments, strict=True)]))
    sizes = np.where(control, 1, np.diff(bounds))
    starts = np.append(0, np.cumsum(sizes))
    out = np.zeros(int(starts[-1]), np.int64)
    out[starts[:-1][control]] = [s for s in segments if not isinstance(s, str)]
    out[ragged(starts[:-1][~control], sizes[~control])] = ids
    turns = np.append(0, np.cumsum(framed))
    answers = turns[1:][np.array([r == "assistant" for r in roles], bool)] - 2
    edges = np.zeros(len(out) + 1, np.int64)
    np.add.at(edges, starts[answers], 1)
    np.add.at(edges, starts[answers + 1], -1)
    return out, np.cumsum(edges[:-1]) > 0, starts[turns]


def format_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """``conv_id``, ``ids`` and ``loss_mask`` of every turn."""
    bpe = ByteBPE.load(path)
    for batch in chunks(batches):
        column = lambda name: pc.fill_null(batch.column(name), "").to_pylist()
        ids, mask, bounds = assemble(bpe, column("role"), column("text"))
        lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x)) for x in (ids.astype(np.int32), mask)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *lists], ["conv_id", "ids", "loss_mask"])


def _in_order(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def formatted(turns: DataFrame, path: str) -> DataFrame:
    """Formatted turns as :func:`format_batches` gives them; each conversation's turns follow each other."""
    return _in_order(turns).mapInArrow(lambda batches: format_batches(batches, path), "conv_id long, ids array<int>, loss_mask array<boolean>")


def read_turns(bpe: ByteBPE, ids: np.ndarray, mask: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[str, str, str, int]]:
    """Of every turn: role, text, text under the loss mask, and the characters of the text form."""
    first = len(bpe.sizes)
    control = np.flatnonzero(ids >= first)
    spoken = np.append(0, np.cumsum(ids < first))
    data, at = bpe.decode(ids[ids < first], spoken[np.append(control, len(ids))])
    data, at, codes = data.tobytes(), at.tolist(), (ids[control] - first).tolist()
    loss, loss_at = bpe.decode(ids[mask], np.append(0, np.cumsum(mask))[bounds])
    loss, loss_at = loss.tobytes(), loss_at.tolist()
    starts = {frame[0]: role for role, frame in FRAMES.items()}
    turns = np.searchsorted(control, bounds).tolist()
    for turn, (a, b) in enumerate(zip(turns[:-1], turns[1:], strict=True)):
        parts = [data[at[i] : at[i + 1]].decode() for i in range(a, b - 1)]  # between one control id and the next
        role = unescape(parts[0]) if codes[a] == NAMED else starts[codes[a]]
        size = sum(map(len, parts)) + sum(len(CONTROLS[c]) for c in codes[a:b])
        yield role, unescape(parts[-1]), unescape(loss[loss_at[turn] : loss_at[turn + 1]].decode()), size


def digest_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Read formatted conversations back and digest their turns and what the loss covers."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    bpe = ByteBPE.load(path)
    current: list[Any] = []

    def closed() -> list[Any]:
        return [x.hexdigest() if hasattr(x, "hexdigest") else x for x in current]

    for batch in batches:
        rows = []
        lists = [batch.column(name) for name in ("ids", "loss_mask")]
        bounds = lists[0].offsets.to_numpy()
        ids, mask = (x.values.to_numpy(zero_copy_only=False)[bounds[0] : bounds[-1]] for x in lists)
        turns = read_turns(bpe, ids, mask, bounds - bounds[0])
        for conv, (role, text, loss, size) in zip(batch.column("conv_id").to_pylist(), turns, strict=True):
            if not current or current[0] != conv:
                rows += [closed()] if current else []
                current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            current[2].update(f"{role}\n{text}\n".encode())
            current[4].update(loss.encode())
            current[1] += 1
            current[3] += len(loss)
            current[5] += size
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in closed()], names)


def digests(turns: DataFrame, path: str) -> DataFrame:
    """Format conversations, read the ids back and digest them, in the same task."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return _in_order(turns).mapInArrow(lambda batches: digest_batches(format_batches(batches, path), path), schema)
