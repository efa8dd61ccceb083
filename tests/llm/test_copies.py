"""Near copies and repeated passages against brute force."""

import hashlib
import re
import tracemalloc

import numpy as np
import pytest

from spendlens.llm import  substring_dedup
from spendlens.llm.automaton import SuffixAutomaton

words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_components(texts):
    sets = {}
    for key, text in texts.items():
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    label = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    label[a] = min(label[a], label[b])
    return {key: (len(sets[key]), label[key]) for key in sets}


def brute_removal(texts):
    own, first, out = {k: words(t) for k, t in texts.items()}, {}, {}
    for key in sorted(own):
        for i in range(len(own[key]) - 12):
            first.setdefault(tuple(own[key][i : i + 13]), key)
    for key, w in own.items():
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < key for j in range(i, i + 13)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[key] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.mark.parametrize("common", [256, 2])  # 2: passages go through the automata
def test_removed_passages_match_brute_force(table, texts, monkeypatch, common):
    monkeypatch.setattr(substring_dedup, "COMMON", common)
    texts = texts | {20 + i: texts[4] for i in range(5)}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substring_dedup.removal_report(table(texts)).collect()}
    assert got == brute_removal(texts)


def test_only_texts_with_repeats_change(table, texts):
    rows = {r.doc_id: r for r in substring_dedup.without_repeats(table(texts)).collect()}
    assert rows[2].text == "" and rows[1].text == texts[1] and rows[8].text == texts[8] and rows[6].text is None
    assert rows[5].text == " ".join(words(texts[5])[30:]) and rows[5].note == "n5"


def test_automaton_matches_every_factor():
    passage = [1, 2, 1, 2, 3, 1, 2, 1]
    automaton = SuffixAutomaton([(5, passage), (6, [9, 1, 2, 3, 3])])
    text = [2, 1, 2, 3, 3, 1, 2, 1, 9, 1, 2]
    factors = {tuple(p[i : i + 3]) for p in (passage, [9, 1, 2, 3, 3]) for i in range(len(p) - 2)}
    assert [at for at, _ in automaton.matches(text, 3)] == [i for i in range(2, len(text)) if tuple(text[i - 2 : i + 1]) in factors]
