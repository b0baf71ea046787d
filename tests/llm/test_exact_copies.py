"""Exact copies against grouping whole texts in plain Python and in SQL."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import duckdb

from quarry.llm import exact_copies


def expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc is None, doc))
    out = []
    for body, own in groups.items():
        own.sort(key=lambda r: (r[0], r[1], r[2] or 0))
        digest = hashlib.sha256(body.encode()).hexdigest()
        out += [(doc, own[0][2], len(own), i == 0, digest) for i, (_, _, doc) in enumerate(own)]
    return sorted(out, key=str)


def test_groups_equal_whole_texts(spark):
    rng = random.Random(4)
    bodies = ["", "a b", "é 漢字 🙂", "long words " * 4000, "same head " * 20 + "x", "same head " * 20 + "y", "A b", "a b"]
    space = lambda: rng.choice([" ", "  ", "\t", "\n\n", "\x0b", "\r"])
    texts = [re.sub(" ", lambda _: space(), rng.choice(bodies)) for _ in range(300)]
    # One text holds over a third of the rows, so its rows are dealt into slices.
    texts += ["hot text" + " " * rng.randrange(4) for _ in range(400)] + [None, None]
    rows = list(enumerate(texts)) + [(None, "hot text"), (None, "no id"), (None, "no id"), (7, texts[7]), (7, texts[7])]
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, mark string, slice int").repartition(5)
    got = [tuple(r) for r in exact_copies.find(docs).collect()]
    assert sorted(got, key=str) == expected(rows)


def test_no_rows(spark):
    assert exact_copies.find(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_agrees_with_sql(spark, sf0001):
    path = f"{sf0001}/documents.parquet"
    got = sorted(map(tuple, exact_copies.find(spark.read.parquet(path)).collect()), key=str)
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
        assert got == sorted(db.execute(exact_copies.EXACT_COPIES_SQL).fetchall(), key=str)
