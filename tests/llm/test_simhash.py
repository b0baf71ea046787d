"""SimHash components against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.llm import simhash
from quarry.llm.components import connected_components


def components(n, links):
    """Least member of each node's component, by repeated minimum."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_connected_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(60, 99)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(35)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components(100, links)
    assert got == {x: want[x] for a, b in links if a != b for x in (a, b)}


def test_fingerprint_bits():
    import xxhash

    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c É", "c É b")]
    want = sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) >= 2)
    assert simhash.fingerprint("A b\tC É b", 3) == want
    assert simhash.fingerprint("Two\x0bwords", 3) == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


def test_tree_search_equals_all_distances():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 40).astype(np.uint64)
    near = np.repeat(base, 20) ^ (np.uint64(1) << rng.integers(0, 64, 800).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 800).astype(np.uint64))
    values = np.unique(near)
    tree = simhash.BKTree(values)
    for v in values[::7]:
        assert sorted(tree.within(v, 3)) == np.flatnonzero(np.bitwise_count(values ^ v) <= 3).tolist()


@pytest.mark.parametrize("tree_size", [5, 4096])
def test_components_equal_all_pairs(spark, tree_size):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n ", "one", "ONE"]
    for _ in range(25):
        own = [rng.choice(vocabulary) for _ in range(120)]
        for _ in range(8):
            copy = list(own)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(120)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(9, texts[9], 1), (None, texts[10], 1)], "doc_id long, text string, fingerprint int")
    got = simhash.near_duplicates(docs, tree_size=tree_size).collect()
    prints = [simhash.fingerprint(t, 3) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    root = components(len(texts), links)
    assert len(got) == len(rows) + 2
    for r in got:
        i = 10 if r.doc_id is None else r.doc_id
        assert (r.fingerprint, r.component_id) == (f"{prints[i]:016x}", root[i])
    assert sorted({r.doc_id for r in got if r.keep}) == sorted(set(root))


def test_rows_without_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert [r.component_id for r in simhash.near_duplicates(docs).collect()] == [None, None]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
