"""Repeated strings against a table of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from quarry.llm import repeats


def removed(texts, length):
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if windows[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_table_of_all_windows(spark, seed):
    rng = random.Random(seed)
    make = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [make(n) for n in (150, 185, 199, 200, 203, 260, 420, 900)]
    texts = [None, "", make(90), "ab" * 400, "ab" * 130 + "c" + "ab" * 99, "x" * 199, "x" * 200]
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            part = rng.choice(shared) if rng.random() < 0.6 else make(rng.randrange(400))
            cut = rng.randrange(len(part) + 1) if rng.random() < 0.3 else 0
            parts.append(part[cut:])
        texts.append("".join(parts))
    texts += [texts[20], texts[21]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(30, texts[30], "x"), (None, texts[31], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, data string").repartition(3)
    got = sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(docs).collect())
    assert got == sorted((str(r[0]), *x) for r, x in zip(rows, removed([r[1] for r in rows], 200)))


def test_no_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
