"""The stages one after another on small rows with odd ones among them.  The key below is made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

import corpus_pipeline
from quarry.llm import mixing, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus():
    rng = random.Random(11)
    prose = lambda: " ".join(rng.choice("abcdefgh") + str(rng.choice("aeiou")) * rng.randrange(1, 4) + rng.choice("klmnrst") for _ in range(150))
    texts = [prose() for _ in range(60)]
    texts[7] = texts[3]
    texts[9] = "AKIA" + "Z5" * 8 + " " + texts[9]
    texts += [None, "", "short", "spam spam spam " * 60]
    return [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)] + [(None, prose(), "en", None, 1)]


def test_stages_keep_clean_documents_and_the_schema(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows + [rows[0]], SCHEMA)
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        after[name] = docs.collect()
        assert docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes
    good = set(range(60)) | {None}
    assert Counter(r.doc_id for r in after["quality rules"]) == Counter([*good, 0])
    assert Counter(r.doc_id for r in after["near copies"]) == Counter(good - {7})
    clean = {r.doc_id: r for r in after["secrets"]}
    assert clean.keys() == good - {7} and clean[9].text == "[secret]" + rows[9][1][20:]
    assert clean[9].n_chars == len(clean[9].text) and clean[8].text == rows[8][1]
    assert max(Counter(r.doc_id for r in after["source mix"]).values()) <= 2
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sum(len(np.frombuffer(r.ids, "<u4")) for r in packed) == sum(r.length for r in packed) > 0


def test_copies_of_repeated_rows(spark):
    rows = [(1, "a b c", "s"), (1, "a b c", "s"), (2, "d e", "s"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs)
    got = Counter(r.doc_id for r in mixing.apply_mix(docs, mixed).collect())
    want = Counter()
    for r in mixed.collect():
        want[r.doc_id] += r.copies
    assert got == +want
    assert simhash.keep_one(docs).count() == 3


def test_run_over_files(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    assert out.count() > 0 and "sequence_id" in out.columns
