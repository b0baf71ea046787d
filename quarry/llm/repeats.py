"""Repeated byte strings by a depth-limited radix sort of suffixes.

A string of ``length`` bytes that starts in two places anywhere in the corpus is
a repeated window; every byte that one covers is removed.  Suffixes are sorted
no deeper than ``length`` bytes, most significant digit first, and a pass sends
on only what its digit leaves open:

* Pass 1: suffixes that start close together share a digit, the string of
  ``GRAM`` bytes with the least hash within the window.  Equal windows have it in
  the same place, so a digit that occurs once ends its suffixes: none repeats.
* Pass 2: the next digit is the whole text under the run of windows that share
  the first.  Runs that are equal repeat throughout.  What differs goes on, with
  one run for each set of equal ones to compare with.
* Pass 3: the same for eight windows at a time.
* Pass 4: single windows; equal groups are exactly the repeated ones.

Digits are compared by 64-bit hashes of their bytes.  A null text is an empty
one; matches never cross documents; repeated rows repeat each other; an empty
table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_work_dir

GRAM = 64
_GROUP = 8
_BASE = 0x9E3779B97F4A7C15
_SPAN = "struct<first:int,last:int>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(27))


@functools.lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    n = 1 << bits
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)])) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


class Hashes:
    """Hashes of any substring of some bytes in constant time."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _powers(max(16, len(data).bit_length()))
        values = _mixed(np.arange(256, dtype=np.uint64) + np.uint64(1)) | np.uint64(1)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers[: len(data)])])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[stop] - self._sums[start]) * self._inverse[start])


def _runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First digit of all windows, as runs: its hash, that of the run's text, its place, first and last window."""
    hashes = Hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    # The least hash, leftmost if it ties, of every window: its upper half above its place.
    least = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    width, have = length - GRAM + 1, 1
    while 2 * have <= width:
        least = np.minimum(least[:-have], least[have:])
        have *= 2
    rest = width - have
    least = np.minimum(least[: len(least) - rest], least[rest:])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.append(first[1:], len(place)) - 1
    place = place[first]
    whole = _mixed(hashes.of(first, last + length) + (place - first).astype(np.uint64))
    return grams[place], whole, place, first, last


def _digits(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[np.ndarray, ...]] = []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else b""
                if len(data) >= length:
                    found = _runs(data, length)
                    out.append((*found, np.full(len(found[0]), key)))
            if out:
                digit, whole, place, first, last, key = (np.concatenate(c) for c in zip(*out))
                columns = [digit.view(np.int64), whole.view(np.int64), key, *(c.astype(np.int32) for c in (place, first, last))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["digit", "whole", "key", "place", "first", "last"])

    return docs.mapInArrow(run, "digit long, whole long, key long, place int, first int, last int")


def _expand(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers repeated ``n`` times each, and the count within each row."""
    row = np.repeat(np.arange(len(n)), n)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)


def _context_hashes(batch: pa.RecordBatch) -> tuple[Hashes, np.ndarray, np.ndarray, np.ndarray]:
    texts = batch.column("context").to_pylist()
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    place, last = (batch.column(c).to_numpy().astype(np.int64) for c in ("place", "last"))
    return Hashes(np.frombuffer(b"".join(texts), np.uint8)), starts, place, last


def _groups(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass 3: eight windows by their distance to the first digit; what they share, and all of their text."""
    for batch in batches:
        if not len(batch):
            continue
        hashes, base, place, last = _context_hashes(batch)
        low, high = (place - last) // _GROUP, place // _GROUP
        row, no = _expand(high - low + 1)
        group = low[row] + no
        newest = place[row] - group * _GROUP  # the last window of the group
        shared = hashes.of(base[row] + newest, base[row] + newest - _GROUP + 1 + length)
        full = (newest <= last[row]) & (newest >= _GROUP - 1)
        start = np.where(full, newest - _GROUP + 1, 0)
        whole = hashes.of(base[row] + start, base[row] + np.where(full, newest + length, length))
        # Groups that a run holds in part differ from all others.
        own = batch.column("id").to_numpy()[row]
        whole = np.where(full, whole, _mixed(own.astype(np.uint64) * np.uint64(64) + group.astype(np.uint64)))
        columns = [_mixed(shared + group.astype(np.uint64)).view(np.int64), whole.view(np.int64), own, group.astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["digit", "whole", "id", "group"])


def _singles(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass 4: the windows of the groups that are still open."""
    for batch in batches:
        if not len(batch):
            continue
        hashes, base, place, last = _context_hashes(batch)
        groups = batch.column("groups")
        row, _ = _expand(np.diff(groups.offsets.to_numpy()))
        newest = place[row] - groups.flatten().to_numpy().astype(np.int64) * _GROUP
        start = (newest[:, None] - np.arange(_GROUP)).ravel()
        row = np.repeat(row, _GROUP)
        own = (start >= 0) & (start <= last[row])
        start, row = start[own], row[own]
        found = hashes.of(base[row] + start, base[row] + start + length)
        columns = [found.view(np.int64), batch.column("id").to_numpy()[row], start.astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["digit", "id", "start"])


def _result(doc_id: int | None, data: bytes, spans: list[tuple[int, int]], length: int) -> tuple:
    """Remove the bytes under all windows from ``first`` to ``last`` of the spans."""
    kept, at, removed, runs = hashlib.sha256(), 0, 0, 0
    for first, last in sorted(spans):
        if not runs or first > at:
            kept.update(data[at:first])
            runs, at = runs + 1, first
        if last + length > at:
            removed, at = removed + last + length - at, last + length
    kept.update(data[at:])
    return doc_id, len(data), removed, runs, kept.hexdigest()


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])
_RESULT_DDL = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _open_runs(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish documents that pass 2 settles; the others keep their text and the text under their open runs."""
    task, row, number = TaskContext.get().partitionId() << 33, 0, 0
    context = pa.struct([("id", pa.int64()), ("first", pa.int32()), ("place", pa.int32()), ("last", pa.int32()), ("context", pa.binary())])
    schema = pa.schema(
        [("row", pa.int64()), *_RESULT, ("data", pa.binary()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), ("open", pa.list_(context))]
    )
    for batch in batches:
        out = []
        for doc_id, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs"))):
            data, row = (text or "").encode(), row + 1
            runs = {(r["first"], r["last"], r["place"], r["settled"], r["open"]) for r in runs or ()}
            spans = [(a, b) for a, b, _, settled, _ in runs if settled]
            open_ = []
            for a, b, place, _, is_open in sorted(runs):
                if is_open:
                    open_.append({"id": task + number, "first": a, "place": place - a, "last": b - a, "context": data[a : b + length]})
                    number += 1
            result = (doc_id, len(data), None, None, None) if open_ else _result(doc_id, data, spans, length)
            held = [{"first": a, "last": b} for a, b in spans]
            out.append((task + row, *result, data if open_ else None, held if open_ else None, open_))
        for i in range(0, len(out), 2000):
            columns = zip(*out[i : i + 2000])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def remove_repeats(docs: DataFrame, *, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its size, the bytes removed, the runs they form, and the SHA-256 of what is kept."""
    spark = docs.sparkSession

    def stored(frame: DataFrame, label: str) -> str:
        path = new_work_dir(spark, label)
        frame.write.parquet(path)
        return path

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    digits = stored(_digits(rows.select("key", "text"), length), "digits")
    often = spark.read.parquet(digits).groupBy("digit").count().where("count > 1").select("digit")
    runs = stored(spark.read.parquet(digits).join(often, "digit"), "runs")
    same = spark.read.parquet(runs).groupBy("digit", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "first")).alias("one"))
    same = stored(same, "same-runs")
    kinds = spark.read.parquet(same).groupBy("digit").agg((F.count("*") > 1).alias("differ"))
    same = spark.read.parquet(same).join(kinds, "digit")
    settled = F.col("n") > 1
    open_ = F.col("differ") & (~settled | (F.struct("key", "first") == F.col("one")))
    run = F.struct("first", "last", "place", settled.alias("settled"), open_.alias("open"))
    of_doc = spark.read.parquet(runs).join(same, ["digit", "whole"]).where(settled | F.col("differ")).groupBy("key").agg(F.collect_list(run).alias("runs"))
    states = "row long, " + _RESULT_DDL + f", data binary, spans array<{_SPAN}>, open array<struct<id:long,first:int,place:int,last:int,context:binary>>"
    joined = rows.join(of_doc, "key", "left").select("doc_id", "text", "runs")
    states = stored(joined.mapInArrow(functools.partial(_open_runs, length), states), "settled")

    contexts = lambda: spark.read.parquet(states).select("row", F.inline("open"))
    keys = "digit long, whole long, id long, group int"
    groups = stored(contexts().select("id", "place", "last", "context").mapInArrow(functools.partial(_groups, length), keys), "groups")
    same = spark.read.parquet(groups).groupBy("digit").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("differ")).where("n > 1")
    groups = stored(spark.read.parquet(groups).join(same, "digit").groupBy("id").agg(
        F.collect_set(F.when(~F.col("differ"), F.col("group"))).alias("whole"), F.collect_set(F.when(F.col("differ"), F.col("group"))).alias("groups")
    ), "open-groups")
    newest = lambda g: F.col("first") + F.col("place") - g * _GROUP
    placed = contexts().select("id", "row", "first", "place")
    full = placed.join(spark.read.parquet(groups), "id").select("row", F.explode("whole").alias("g"), "first", "place")
    full = full.select("row", (newest(F.col("g")) - _GROUP + 1).alias("a"), newest(F.col("g")).alias("b"))

    rest = spark.read.parquet(groups).where(F.size("groups") > 0).select("id", "groups")
    rest = contexts().select("id", "place", "last", "context").join(rest, "id")
    singles = stored(rest.mapInArrow(functools.partial(_singles, length), "digit long, id long, start int"), "windows")
    often = spark.read.parquet(singles).groupBy("digit").count().where("count > 1").select("digit")
    found = spark.read.parquet(singles).join(often, "digit").join(placed.select("id", "row", "first"), "id")
    found = found.select("row", (F.col("first") + F.col("start")).alias("a"), (F.col("first") + F.col("start")).alias("b"))
    more = full.union(found).groupBy("row").agg(F.collect_list(F.struct(F.col("a").alias("first"), F.col("b").alias("last"))).alias("more"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, data, *spans in zip(*(c.to_pylist() for c in batch.columns)):
                out.append(_result(doc_id, data, [(s["first"], s["last"]) for part in spans for s in part or ()], length))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _RESULT)], schema=_RESULT)

    waiting = spark.read.parquet(states).where("data is not null").select("row", "doc_id", "data", "spans")
    finished = waiting.join(more, "row", "left").select("doc_id", "data", "spans", "more").mapInArrow(finish, _RESULT_DDL)
    return spark.read.parquet(states).where("data is null").select(*_RESULT.names).union(finished)
