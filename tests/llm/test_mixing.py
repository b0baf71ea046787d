"""Mix targets against a direct calculation, and the balance of the draws."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import mixing


def targets(sizes, weights, share, most):
    """Deal the mix by weight again and again, stopping sources at their cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, out, open_ = share * sum(sizes.values()), {}, set(names)
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return out


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    p, sizes = rng.random(500), rng.integers(1, 900, 500)
    flown = mixing.fly(p, sizes, rng)
    assert ((flown > 0) & (flown < 1)).sum() <= 2
    assert flown.sum() == pytest.approx(p.sum()) and flown @ sizes == pytest.approx(p @ sizes)


def test_flight_draws_by_probability():
    rng = np.random.default_rng(2)
    p, sizes = np.array([0.2, 0.5, 0.7, 0.4, 0.9, 0.3]), np.array([3, 9, 4, 4, 7, 1])
    mean = np.mean([mixing.fly(p, sizes, rng) for _ in range(4000)], axis=0)
    assert np.abs(mean - p).max() < 0.03


@pytest.mark.parametrize("group_size", [40, 2000])
def test_mix_meets_its_targets(spark, group_size):
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        source = rng.choice(["a", "a", "a", "a", "b", "c", "é", "", None])
        rows.append((i, " w\t" * rng.randrange(1, 200), source, 5))
    rows += [(None, "no id", "b", 5), (2000, None, "a", 5), (2001, "", "only empty", 5), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixing.mix(docs, group_size=group_size).collect()
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    want = targets(sizes, (5, 2, 1), 1.5, 2)
    of = {(r[0], r[1]): r[2] for r in rows}
    by_id = {r[0]: r for r in rows}
    taken = defaultdict(int)
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    for r in got:
        source = by_id[r.doc_id][2]
        assert r.size == len((by_id[r.doc_id][1] or "").split()) and r.source_size == sizes[source]
        assert r.target == pytest.approx(want[source]) and r.taken == r.copies * r.size <= 2 * r.size
        taken[source] += r.taken
    assert of and all(abs(taken[s] - want[s]) <= 12 for s in want)
    again = mixing.mix(docs.repartition(7), group_size=group_size).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_mix_of_an_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
