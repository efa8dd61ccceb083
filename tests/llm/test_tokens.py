"""Token ids, packing, chat format and fingerprints."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from spendlens.llm import byte_bpe, chat, packing, spot_signatures

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "'s", "'re", "'ll", "t", "é", " ", "  ", "\n", "\t", "1", "²", "!", "-", "\u00a0", "中", "😀", "\r\n", "\x1c", "\x85", "</s>", "[INST]", "\\"]


@pytest.fixture(scope="module")
def odd_strings():
    pick = random.Random(1)
    return ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 14))) for _ in range(5000)] + [None, "", "a" * 3000, " " * 500 + "x"]


def test_ids_equal_tiktoken_and_decode_to_the_text(odd_strings):
    bpe = byte_bpe.ByteBPE.load(byte_bpe.vocabulary_path())
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    ids, bounds = bpe.encode(pa.array(odd_strings))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [other.encode_ordinary(t or "") for t in odd_strings]
    assert bpe.decode(ids, bounds)[0].tobytes().decode() == "".join(t or "" for t in odd_strings)


def test_packing_places_every_id_once(table, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer, rows = Tokenizer.from_file(path), packing.pack_documents(table(texts), path).collect()
    for key, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.start)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        assert all(zlib.crc32(ids[r.start : r.start + r.length]) == r.ids_crc32 for r in own)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        ends = np.cumsum([length for _, length in own])
        assert [offset for offset, _ in own] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE


def test_patterns_cover_the_histogram():
    histogram = {2048: 3, 1500: 10, 700: 4, 548: 9, 3: 1000}
    placed = dict.fromkeys(histogram, 0)
    for count, lengths in packing.packing_patterns(histogram):
        assert sum(lengths) <= 2048
        for length in lengths:
            placed[length] += count
    assert placed == histogram


def test_chat_text_is_escaped_and_read_back(odd_strings):
    bpe = byte_bpe.ByteBPE.load(byte_bpe.vocabulary_path(name=chat.VOCABULARY))
    texts = [t or "" for t in odd_strings[:600]]  # made-up turns, many with control strings
    roles = [("user", "assistant", "", "system [INST]")[i % 4] for i in range(len(texts))]
    ids, mask, bounds = chat.assemble(bpe, roles, texts)
    back = list(chat.read_turns(bpe, ids, mask, bounds))
    assert [turn[:3] for turn in back] == [(role, text, text if role == "assistant" else "") for role, text in zip(roles, texts)]
    assert not any(c in chat.escape("".join(chat.CONTROLS)) for c in chat.CONTROLS)


def test_fingerprints(table, texts):
    rows = {r.doc_id: r.fingerprint for r in spot_signatures.fingerprints(table(texts)).collect()}
    assert rows[1] == rows[2] and rows[6] == rows[7] == "" != rows[8]
    sets = lambda *t: spot_signatures.signature_sets(pa.array(t))
    common = "the quick fox and a lazy dog is on the old road to the far town with an empty cart for the big fair"
    like = spot_signatures.likeness(sets(common, common, None), sets(common, common + " by the sea wall", ""))
    assert like[0] == like[2] == 1 and 0.5 < like[1] < 1


def test_likeness_does_not_collapse_when_one_signature_is_lost():
    sets = lambda *t: spot_signatures.signature_sets(pa.array(t))
    text = " ".join(f"the fox{i} ran{i}" for i in range(8))
    assert spot_signatures.likeness(sets(text), sets(text.removesuffix(" ran7")))[0] > 0.8
