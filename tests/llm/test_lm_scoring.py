"""Scores against a direct unigram calculation, and held-out accuracy of the mixed model."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import bit_mixing, lm_scoring
from quarry.llm.word_context import CLASSES, ContextModel, code_of


def test_probabilities_sum_to_one():
    """Over all continuations of a byte the model gives no more than is there."""
    model = bit_mixing.Model()
    seen = ["the", "then", "to", "a"]
    kinds = np.zeros(4, np.int64)
    bit_mixing.count(model, seen, kinds, np.array([50, 5, 20, 9]))
    bit_mixing.refine(model, bit_mixing.learn(model, seen, kinds, np.array([50, 5, 20, 9])))
    single = [chr(i) for i in range(128)] + [""]
    assert 0 < (10 ** bit_mixing.log10_probability(model, single, np.zeros(129, np.int64))).sum() <= 1


def test_weights_are_learned_from_every_word():
    words, seen = [f"w{i}" for i in range(20_000)], np.arange(20_000) % 7 + 1
    seen[5] = 10**6
    hits = bit_mixing.learn(bit_mixing.Model(), words, np.zeros(len(words), np.int64), seen)
    assert hits[0].sum() == pytest.approx(8 * sum((len(w) + 1) * int(n) for w, n in zip(words, seen)))


def test_class_shares_add_up_every_training_word(spark):
    words, kinds = [f"w{i}" for i in range(20_000)], np.zeros(20_000, np.int64)
    model = bit_mixing.Model()
    bit_mixing.count(model, words, kinds, kinds + 1)
    known = spark.createDataFrame([(w, 1) for w in words], "word string, c long")
    known = known.select("*", F.col("c").alias("0"), *(F.lit(None).cast("long").alias(str(k)) for k in range(1, 8)))
    sent = spark.sparkContext.broadcast(model)
    got = 10 ** lm_scoring.class_shares(known, sent, 10**9)
    spelled = np.bincount([code_of(w) % CLASSES for w in words], 10 ** bit_mixing.log10_probability(model, words, kinds), CLASSES)
    assert got[0] == pytest.approx(spelled + max(1 - spelled.sum(), 1e-3) / CLASSES)
    assert got[1] == pytest.approx(np.full(CLASSES, 1 / CLASSES))


@pytest.mark.parametrize("block_tokens", [3000, 8_000_000])
def test_scores(spark, block_tokens):
    rng = random.Random(9)
    parts = {"en": ["th", "er", "ing", "an", "on"], "de": ["sch", "ei", "ung", "ich", "en"]}
    word = lambda lang: "".join(rng.choice(parts[lang]) for _ in range(rng.choice([1, 1, 2, 3, 5])))
    rows = []
    for i in range(600):
        lang = "en" if i % 3 else "de"
        rows.append((i, " ".join(word(lang) for _ in range(60)), lang, 1.0))
    rows += [(600, None, "en", 1.0), (601, "", None, 1.0), (None, "ÉA Ing\x0bing", "en", 1.0), (5, rows[5][1], "en", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").repartition(3)
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    got = lm_scoring.score(docs, held, block_tokens=block_tokens, words_per_task=500).collect()
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", lower(r[1])) + ["\n"] for r in rows}
    is_held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2
    seen = Counter(t for r in rows if not is_held(r[0]) for t in tokens[r[0]])
    n, v = seen.total(), len(seen)
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    for r in got:
        own = tokens[r.doc_id]
        base = sum(math.log10((seen[t] + 1) / (n + v + 1)) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (is_held(r.doc_id), len(own), sum(t in seen for t in own), n)
        assert r.base_score == pytest.approx(base) and -math.inf < r.score < 0
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_no_rows_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")
    assert lm_scoring.score(docs.limit(0), F.lit(False)).count() == 0
    (row,) = lm_scoring.score(docs, F.lit(True)).collect()
    assert row.train_tokens == row.n_known == 0 and row.n_tokens == 3 and math.isfinite(row.score)


def test_classes_after_a_context_sum_to_one():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 32, 50)[rng.integers(0, 50, 5000)]
    first = np.arange(5000) % 40 == 0
    model = ContextModel()
    model.learn(codes, np.zeros(5000, np.int64), first)
    for before in ([], [codes[7]], [codes[7], codes[8]]):
        texts = np.array([[*before, c] for c in range(CLASSES)], np.int64)
        start = np.zeros(texts.shape, bool)
        start[:, 0] = True
        found = model.log10_probability(texts.ravel(), np.zeros(texts.size, np.int64), start.ravel())
        assert (10 ** found.reshape(texts.shape)[:, -1]).sum() == pytest.approx(1)


def test_the_order_of_words_counts(spark):
    """Made-up sentences of a few fixed phrases: in order they are likelier than shuffled, and than single words."""
    rng = random.Random(5)
    phrases = [[f"{chr(97 + i)}{chr(97 + j)}x" for j in range(6)] for i in range(20)]
    text = lambda: [w for _ in range(12) for w in rng.choice(phrases)]
    rows = [(i, " ".join(text()), "en") for i in range(900)]
    for i in range(900, 1000):
        own = text()
        rows += [(i, " ".join(own), "en"), (i + 1000, " ".join(rng.sample(own, len(own))), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    got = {r.doc_id: r for r in lm_scoring.score(docs, F.col("doc_id") >= 900).collect()}
    assert all(got[i].score > got[i + 1000].score for i in range(900, 1000))
    assert all(got[i].score > got[i].base_score for i in range(900, 1000))
    assert got[900].base_score == pytest.approx(got[1900].base_score)
