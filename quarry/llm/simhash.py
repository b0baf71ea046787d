"""SimHash near-duplicates found with BK-trees.

A text's fingerprint has a bit set where over half of its shingles' hashes have
it.  Two texts are linked if their fingerprints differ in at most ``radius``
bits; linked texts, directly or through others, form a component.

Distinct fingerprints are dealt into shards: the 64 bits are cut into
``radius + 2`` blocks, and two fingerprints within the radius agree on at least
two of them, so a shard for every pair of blocks and their bits brings every
link together.  A shard's fingerprints form BK-trees of at most ``tree_size``
nodes, whose children are keyed by their distance to the parent: a search
follows only edges within the radius of its own distance.  Larger shards have
several trees, and each is searched for the fingerprints of the others.  A task
returns a link to one member of each linked part of a tree, not all pairs.

Null texts and texts without a word have fingerprint 0 and are linked like any
other.  Rows without an id take part but can't name a component unless it holds
no other row; it is null then.  Extra columns are ignored, an empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.words import lower_ascii, words
from quarry.session import new_work_dir

_SEED = 42
_LEAF = 24


def fingerprint(text: str | None, shingle: int) -> int:
    """The unsigned 64-bit fingerprint of a text."""
    import xxhash

    own = words(lower_ascii(text or ""))
    if not own:
        return 0
    joined = [" ".join(own)] if len(own) < shingle else map(" ".join, zip(*(own[i:] for i in range(shingle))))
    hashes = np.array([xxhash.xxh64_intdigest(s, _SEED) for s in joined], ">u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


class BKTree:
    """A BK-tree over distinct 64-bit fingerprints, with small subtrees kept as lists."""

    def __init__(self, values: np.ndarray, places: np.ndarray | None = None):
        self._values = values
        self._places = np.arange(len(values)) if places is None else places
        self._children: list[BKTree | None] = []
        if len(values) > _LEAF:
            away = np.bitwise_count(values ^ values[0])
            self._children = [None] * 65
            for d in np.unique(away[1:]).tolist():
                at = np.flatnonzero(away == d)
                at = at[at > 0]
                self._children[d] = BKTree(values[at], self._places[at])
            self._values, self._places = values[:1], self._places[:1]

    def within(self, value: np.uint64, radius: int) -> list[int]:
        """Places of the fingerprints at most ``radius`` bits from ``value``."""
        found, open_ = [], [self]
        while open_:
            node = open_.pop()
            away = np.bitwise_count(node._values ^ value)
            found += node._places[away <= radius].tolist()
            if node._children:
                d = int(away[0])
                open_ += [c for c in node._children[max(0, d - radius) : d + radius + 1] if c]
        return found


def _parts(tree: BKTree, values: np.ndarray, radius: int) -> list[int]:
    """For each fingerprint of a tree, the first one of its linked part."""
    part = [-1] * len(values)
    for first in range(len(values)):
        if part[first] < 0:
            part[first], open_ = first, [first]
            while open_:
                for x in tree.within(values[open_.pop()], radius):
                    if part[x] < 0:
                        part[x] = first
                        open_.append(x)
    return part


def _search(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of rows sorted by (shard, tree, is a query, fingerprint)."""
    shard, members, tree, part, values = None, [], None, [], None
    out: tuple[list[int], list[int]] = ([], [])

    def plant() -> None:
        nonlocal tree, part, values, members
        values = np.array(members, np.int64).view(np.uint64)
        tree = BKTree(values)
        part = _parts(tree, values, radius)
        for x, first in enumerate(part):
            if x != first:
                out[0].append(members[x])
                out[1].append(members[first])

    for batch in batches:
        for *key, query, value in zip(*(c.to_pylist() for c in batch.columns)):
            if key != shard:
                if members and tree is None:
                    plant()
                shard, members, tree = key, [], None
            if not query:
                members.append(value)
                continue
            if tree is None:
                plant()
            for first in {part[x] for x in tree.within(np.array(value, np.int64).view(np.uint64), radius)}:
                out[0].append(value)
                out[1].append(members[first])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["a", "b"])
        out = ([], [])
    if members and tree is None:
        plant()
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["a", "b"])


def fingerprint_links(prints: DataFrame, *, radius: int = 3, tree_size: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fingerprint`` values within the radius, without listing all pairs."""
    n = radius + 2
    cuts = [64 * i // n for i in range(n + 1)]
    masks = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in (masks[i] | masks[j] for i, j in combinations(range(n), 2))]
    value = F.col("fingerprint")
    keys = F.array(*(F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    keyed = prints.select("fingerprint", F.explode(keys).alias("shard"))
    sizes = keyed.groupBy("shard").count().where("count > 1")
    trees = F.ceil(F.col("count") / tree_size).cast("int")
    dealt = keyed.join(sizes, "shard").select("shard", value, F.pmod(F.xxhash64(value), trees).cast("int").alias("own"))
    # A fingerprint belongs to its own tree and is looked up in those before it.
    rows = dealt.select("shard", F.explode(F.sequence(F.lit(0), "own")).alias("tree"), (F.col("tree") < F.col("own")).alias("query"), value)
    order = ["shard", "tree", "query", "fingerprint"]
    return (
        rows.repartition("shard", "tree")
        .sortWithinPartitions(*order)
        .mapInArrow(lambda batches: _search(batches, radius), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    *,
    shingle: int = 3,
    radius: int = 3,
    tree_size: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint``, ``component_id`` and ``keep``.

    ``component_id`` is the least id that links reach.  ``row_key`` hashes id and
    text; the one row key marked ``keep`` in a component names the document
    that stays when near copies go.
    """
    spark = docs.sparkSession

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), bits], ["doc_id", "row_key", "fingerprint"])

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(id_col, text).alias("row_key"), text.alias("text"))
    path = new_work_dir(spark, "fingerprints")
    rows.mapInArrow(prints, "doc_id long, row_key long, fingerprint long").write.parquet(path)
    rows = spark.read.parquet(path)
    # The least id with a value first, then the least key.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")).alias("first")
    distinct = rows.groupBy("fingerprint").agg(first)
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius=radius, tree_size=tree_size))
    placed = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    placed = placed.withColumn("root", F.coalesce("root", "fingerprint"))
    best = placed.groupBy("root").agg(F.min("first").alias("first"))
    of = placed.select("fingerprint", "root").join(best, "root").select("fingerprint", "first")
    return rows.join(of, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        "row_key",
        (F.col("row_key") == F.col("first.row_key")).alias("keep"),
    )


def keep_one(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without near copies: of each component the one with the least id stays, with all its columns."""
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    kept = found.where("keep").select(F.col("row_key").alias("_row_key")).distinct()
    rows = docs.withColumn("_row_key", F.xxhash64(id_col, text_col))
    # Repeated rows share a key; one of them stays.
    return rows.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(docs.columns)
