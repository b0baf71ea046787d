"""The manifest against a tree built row by row."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import merkle

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    texts = [None if v is None else str(v) for v in row]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def grow(nodes):
    """The last node, and each first node's siblings on the way."""
    proofs, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(above):
            run = at - at % 16
            proofs[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 16])))
            above[i] = at // 16
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def expected(rows):
    sources = defaultdict(list)
    for r in rows:
        sources[r[1]].append((r[0] is not None, r[0] or 0, leaf(r)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [grow([x[2] for x in sorted(sources[s])]) for s in order]
    root, tops = grow([t[0] for t in trees])
    out = []
    for s, (subroot, proofs), top in zip(order, trees, tops):
        out += [(x[2], subroot, p + top) for x, p in zip(sorted(sources[s]), proofs)]
    return root, sorted(out)


@pytest.mark.parametrize("sources", [1, 2, 40])
def test_equals_a_tree_built_row_by_row(spark, sources):
    rng = random.Random(sources)
    names = [None, "", "é", "b", "漢", *(f"s{i}" for i in range(40))][:sources]
    hot = lambda: names[0] if rng.random() < 0.5 else rng.choice(names)
    rows = [(i * 3, hot(), rng.choice([None, "", "a", "text é", "long " * 300])) for i in range(700)]
    rows += [(None, names[0], "no id"), (None, names[0], "no id"), (5, names[0], "x"), (5, names[0], "y")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, text string, node string, n int")
    made = merkle.build(docs.repartition(3), COLUMNS, carry={"twice": F.col("doc_id") * 2})
    root, want = expected(rows)
    assert made.root == root
    folded = made.rows.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).withColumn("digest", merkle.proof_digest(F.col("proof")))
    got = folded.collect()
    assert sorted((r.leaf, r.subroot, [tuple(s) for s in r.proof]) for r in got) == want
    assert {r.folded for r in got} == {root}
    assert sorted((r.twice for r in got if r.twice is not None)) == sorted(2 * r[0] for r in rows if r[0] is not None)
    assert all(r.digest == digest(*(a + b for a, b in r.proof)) for r in got)


def test_other_content_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "a", f"text {i}") for i in range(40)], "doc_id long, source string, text string")
    other = merkle.leaf(F.col("doc_id"), F.col("source"), F.upper("text"))
    made = merkle.build(docs, COLUMNS, carry={"other": other})
    assert made.rows.where(merkle.fold(F.col("other"), F.col("proof")) == made.root).count() == 0


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, None)], "doc_id long, source string, text string")
    made = merkle.build(one, COLUMNS)
    assert [tuple(r) for r in made.rows.collect()] == [(made.root, made.root, [])] and made.root == leaf((1, None, None))
    made = merkle.build(one.limit(0), COLUMNS)
    assert made.root is None and made.rows.count() == 0
