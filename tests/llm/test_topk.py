"""Exact top-k against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import topk

SCHEMA = "vec_id long, embedding array<float>, score string"


def best(rows, every, k):
    whole = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, (i, v) in enumerate(whole):
        if i % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for n, (j, w) in enumerate(whole) if n != q and len(v) == len(w))
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_size,lists", [(60, 2), (8192, 3)])
def test_equals_all_products(spark, shard_size, lists):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=12).tolist(), "x") for i in range(300)]
    rows += [(i, rows[7][1], "x") for i in range(300, 340)]  # ties
    rows += [(20, rows[3][1], "x"), (None, rows[3][1], "x"), (341, None, "x"), (342, [1.0, None] * 6, "x"), (343, [math.nan] * 12, "x")]
    rows += [(344, [math.inf] * 12, "x"), (360, [1.0, 2.0], "x"), (361, [3.0, 1.0], "x"), (380, [], "x"), (400, [3e30] + [0.0] * 11, "x")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = topk.top_k(vectors, F.col("vec_id") % 20 == 0, k=9, shard_size=shard_size, lists=lists).collect()
    want = best(rows, 20, 9)
    small = lambda rs: sorted((q, r, v, s) for q, r, v, s in rs if abs(s) < 1 << 53)
    assert small(tuple(r) for r in got) == small(want)
    assert len(got) == len(want) 


def test_fewer_than_k_and_none(spark):
    vectors = spark.createDataFrame([(0, [1.0], ""), (1, [2.0], "")], SCHEMA)
    assert [tuple(r) for r in topk.top_k(vectors, F.col("vec_id") % 20 == 0).collect()] == [(0, 1, 1, 64 * 128)]
    assert topk.top_k(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_scores_up_to_the_ends_of_a_long(spark):
    """Products that doubles would round, or a long can't hold."""
    big = [2.0**30 + 1024 * i for i in range(5)] + [-(2.0**31), 2.0**60, 3.0]
    rows = [(i, [x, 1.0], "") for i, x in enumerate(big)]
    got = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string"), F.col("vec_id") < 8, k=9, scale=1.0)
    scores = {(r.query_id, r.vec_id): r.score for r in got.collect()}
    hold = lambda x: max(-(1 << 63), min((1 << 63) - 1, x))
    assert scores == {(i, j): hold(int(a) * int(b) + 1) for i, a in enumerate(big) for j, b in enumerate(big) if i != j}
