"""Quality, toxicity, URL rules and the language model."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from spendlens.llm import language_model, quality, recurrent, toxicity, url_rules
from spendlens.llm.words import split_words

words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures_match_brute_force(table, texts):
    texts = texts | {30: "a b c a b c\n\na b c a b c\n x", 31: "# * <b> & | % $ >\n# * <b> & | % $ >"}
    rows = {r.doc_id: r for r in quality.judged(table(texts)).collect()}
    for key, text in texts.items():
        own = words(text)
        grams = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        counts = Counter(grams)
        covered = {j for i, g in enumerate(grams) if counts[g] > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        expected = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        row = rows[key]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(own) < 50 or 100 * len(covered) > 50 * len(own))


def test_toxic_documents_are_told_from_clean_ones(spark, small_dir, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.learn(docs, labels.where(~toxicity.held_out()))
    rows = toxicity.scored(docs, model).join(labels.where(toxicity.held_out()), "doc_id").select("toxic", "score").collect()
    toxic, clean = ([r.score >= toxicity.THRESHOLD for r in rows if r.toxic == t] for t in (1, 0))
    assert sum(toxic) > 0.9 * len(toxic) and sum(clean) < 0.03 * len(clean)


def test_every_maximal_passage_is_found():
    """Made-up words and weights that never cancel out; the best passage is taken first, then the best on either side of it."""
    scale = {"bad": 5.0, "poor": 1.0037, "dull": 0.0317}
    keys = split_words(pa.array([" ".join(scale)])).hashes(fold_case=True)
    order = np.argsort(keys)
    model = toxicity.Model(keys[order], np.array([*scale.values()])[order])
    random = np.random.default_rng(3)
    texts = [["bad"] * 3 + ["fine"] * 100 + ["poor"], [], *(random.choice([*scale, "fine"], 200, p=[0.01, 0.02, 0.2, 0.77]).tolist() for _ in range(20))]

    def best(weights, start, end):
        sums = np.append(0, np.cumsum(weights[start:end]))
        heights = [(round(sums[j] - sums[i], 9), i - j, start + i, start + j) for i in range(end - start) for j in range(i + 1, end - start + 1)]
        height, _, a, b = max(heights, default=(0, 0, 0, 0))
        return [*best(weights, start, a), (a, b - 1, height), *best(weights, b, end)] if height > 0 else []

    _, doc, first, last, height = model.rises(pa.array(map(" ".join, texts)))
    for at, text in enumerate(texts):
        found = [(a, b, round(h, 9)) for d, a, b, h in zip(doc, first, last, height, strict=True) if d == at]
        assert found == best([scale.get(word, toxicity.OTHERS) for word in text], 0, len(text))


def test_toxicity_without_labels_keeps_everything(table, texts, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(table(texts), labels).count() == len(texts)


def test_url_rules(spark):
    rules = url_rules.RULES
    urls = ["http://www.Example.com/en/1?q", "https://a.example.com/en/", "http://example.com/fr", "x://net/es/", "http://b.net/fr/#", "http://notnet/fr/", "no scheme", None, "http://", "http://a.org/en/", "http://a.net?/fr/"]
    rows = url_rules.judged(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).orderBy("page_id").collect()
    found = ["www.example.com/en/", "example.com/en/", "com/", "net/es/", "net/fr/", None, None, None, None, None, None]
    assert [r.rule for r in rows] == found
    assert [r.verdict for r in rows] == [rules.get(rule, "allow") for rule in found]


def test_hosts_of_very_many_labels_are_judged(spark):
    url = "http://" + "a." * 50_000 + "example.com/en/x"  # made up
    row = url_rules.judged(spark.createDataFrame([(1, url)], "page_id int, url string")).first()
    assert (row.rule, row.verdict, len(row.host)) == ("example.com/en/", "block", 100_011)
    assert url_rules.judged(spark.createDataFrame([], "page_id int, url string")).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where(F.crc32(F.col("key").cast("binary")) % 9 == 0)
    levels = url_rules.cascade(listed, universe)
    wrong = universe.where(url_rules.member(F.col("key"), levels) != (F.crc32(F.col("key").cast("binary")) % 9 == 0))
    assert len(levels) > 1 and wrong.isEmpty()


def test_language_model(table, texts):
    out = language_model.scored(table(texts), F.col("doc_id") % 5 == 0).collect()
    own = {k: words(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for k, t in texts.items()}
    counts = Counter(w for k, ws in own.items() if k % 5 for w in ws)
    total = sum(counts.values())
    assert len(out) == len(texts)
    for row in out:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own[row.doc_id]), sum(w in counts for w in own[row.doc_id]), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and -math.inf < row.score < 0


def test_language_model_learns_word_order_from_all_documents(spark, table):
    """Made-up texts with equal word counts: only documents late in hash order differ in the order of their words."""
    ids = [r.id for r in spark.range(1, 2_601).orderBy(F.xxhash64("id"), "id").collect()]
    scores = []
    for phrase in ("x y z ", "z y x "):
        docs = table({0: "x y z " * 20} | dict.fromkeys(ids[:2_000], "one two") | dict.fromkeys(ids[2_000:], phrase * 100))
        scores.append(language_model.scored(docs, F.col("doc_id") == 0).where("doc_id = 0").first().score)
    assert scores[0] > scores[1] + 1


def test_vocabulary_grows_with_the_text(table):
    docs = table({k: " ".join(f"w{i}" for i in range(3_000)) for k in range(50)})
    assert len(language_model._commonest(docs)) == 3_000


def test_language_model_of_repeated_rows_and_empty_tables(table):
    twice = table({1: "one two", 2: "two"}).union(table({1: "one two"}))
    rows = {r.doc_id: r for r in language_model.scored(twice, F.col("doc_id") == 2).collect()}
    assert (rows[1].n_tokens, rows[1].train_tokens, rows[2].n_tokens) == (6, 6, 2)
    assert len(rows) == 2
    assert language_model.scored(table({}), F.col("doc_id") == 2).count() == 0


def test_lines_of_unusual_line_ends_are_not_blank(table):
    for mark in ("\x85", "\u2028", "\u2029"):
        assert quality.measured(table({1: f"a\n{mark}\n{mark}"})).first().n_dup_lines == 1


def test_recurrent_probabilities_and_slopes():
    """Probabilities of all next tokens sum to one; slopes equal differences of the loss."""
    model, random = recurrent.GatedModel.fresh(12), np.random.default_rng(5)
    start = random.integers(2, 12, 9)
    chances = [np.exp(model.score(np.append(start, last), np.array([0, 10]))[0] - model.score(start, np.array([0, 9]))[0]) for last in range(12)]
    assert math.isclose(sum(chances), 1, rel_tol=1e-4)
    states, targets = random.normal(0, 0.5, (40, recurrent.STATE)).astype(np.float32), random.integers(0, 12, 40)
    gradient = {k: np.zeros_like(v) for k, v in model.weights.items()}
    _, slopes = model.outputs(states, targets, gradient)
    loss = lambda: -float(model.outputs(states, targets)[0].astype(float).sum())
    for array, slope in [(states, slopes), *((model.weights[k], gradient[k]) for k in ("kind", "member"))]:
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        array[at] += 0.01
        above = loss()
        array[at] -= 0.02
        below = loss()
        array[at] += 0.01
        assert math.isclose((above - below) / 0.02, slope[at], rel_tol=0.02)


def test_recurrent_slopes_through_time(monkeypatch):
    """The slopes that training follows, for weights that act through the state, equal differences of the loss."""
    tokens, model = np.array([2, 3, 4, 2, 3, 5, 0, 4, 4, 3, 2, 2, 3, 4, 5, 0]), recurrent.GatedModel.fresh(6)
    for weights in model.weights.values():
        weights *= 5
    found = {}
    monkeypatch.setattr(model, "_move", lambda name, rows, slope, *_: found.update({name: (rows, slope * len(tokens))}))
    model.train(tokens, recurrent.Moments(), lanes=1)
    loss = lambda: -float(model.score(tokens[:7], np.array([0, 7]))[0] + model.score(tokens[7:], np.array([0, 9]))[0])
    for name in ("input", "given", "state"):
        rows, slope = found[name]
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        place = (rows[at[0]], at[1]) if name == "input" else at
        model.weights[name][place] += 0.01
        above = loss()
        model.weights[name][place] -= 0.02
        assert math.isclose((above - loss()) / 0.02, slope[at], rel_tol=0.03)
        model.weights[name][place] += 0.01
