"""Subword ids by lexicon, against the tokenizer."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spendlens.llm import lexicon

PARTS = ["'", "'s", "'RE", "t", "É", "é", "̸", "Σ", " ", "\n", "12", "²", "!", "<", "<|", "<|endoftext|>", "|>", " ", "中", "😀", "\x1c", "\x85", "The", "fox", "-", "İ"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], lexicon.TOKENIZER)


def test_automaton_ranks_words_and_shares_endings():
    words = sorted(f"{a}{b}{c}".encode() for a in ("", "un", "re") for b in ("do", "tie", "load") for c in ("", "ing", "s", "able"))
    automaton = lexicon.Lexicon.compile(words, [[i, i + 1] for i in range(len(words))])
    texts = [*words, b"undo!", b"un", b"loadable", b"UNDO", b"x"]
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    ranks = automaton.ranks(np.frombuffer(b"".join(texts), np.uint8), bounds[:-1], bounds[1:])
    assert ranks.tolist() == [*range(len(words)), -1, -1, words.index(b"loadable"), words.index(b"undo"), -1]
    assert len(automaton.final) < 20  # a tree of all beginnings has over 100


def test_ids_equal_the_tokenizers(path, tmp_path):
    pick = random.Random(4)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 12))) for _ in range(5000)] + [None, "", "a" * 3000, " \n"]  # made up
    words = sorted({b"the", b"fox", b"t", b"!", "é".encode()})
    tokenizer = Tokenizer.from_file(path)
    compiled = lexicon.Lexicon.compile(words, [tokenizer.encode(w.decode(), add_special_tokens=False).ids for w in words])
    (tmp_path / "lexicon").write_bytes(compiled.to_bytes())
    encoder = lexicon.LexiconEncoder(path, lexicon.Lexicon.open(str(tmp_path / "lexicon")))
    ids, bounds = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == expected
    data, starts, ends = encoder.decode(ids, bounds)
    assert [data[a:b].tobytes().decode() for a, b in zip(starts, ends, strict=True)] == [tokenizer.decode(e, skip_special_tokens=False) for e in expected]


def test_documents(table, texts, path):
    tokenizer = Tokenizer.from_file(path)
    rows = {r.doc_id: r for r in lexicon.token_digests(table(texts), path).collect()}
    assert rows.keys() == texts.keys()
    for key, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        back = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(rows[key])[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(back.encode()).hexdigest())


def test_empty_table_and_repeated_rows(table, path):
    assert lexicon.token_digests(table({}), path).count() == 0
    twice = table({1: "The fox"}).union(table({1: "The fox"}))
    assert [r.n_tokens for r in lexicon.token_digests(twice, path).collect()] == [2, 2]
