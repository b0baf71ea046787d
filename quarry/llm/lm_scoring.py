"""Language-model scores of whole texts by logistic mixing of bit predictors.

A word's probability has two factors.  How likely its class is after the words
before it comes from :mod:`quarry.llm.word_context`; how likely its letters are
among those of its class from :mod:`quarry.llm.bit_mixing`, which spells it.  Both
learn from the training documents only.  Spelling depends on the word and the kind
of text alone, so each distinct word is spelled once for the whole corpus:

1. Tasks cut their input into blocks and write each text as places in its
   block's own word list, and the list with its training counts.  They learn which
   classes follow which words from all of their training texts.
2. The lists are summed to the corpus's vocabulary, from which the spelling
   predictors' counts, then their mixing weights are learned.  These have a fixed
   size.  A word keeps its places, one for each block that holds it.
3. The vocabulary is spelled, the scores return to those places, and every text
   adds up its own, word after word.

The share that a class has of all spellings is that of its training words, which
are all added up, and an equal part of what they leave, since classes are hashes.

The kind is a column such as the language, hashed to eight kinds; a score holds
the probability of the text's kind as well, so it is that of the text with it.

A null text is an empty one: its end alone.  A null id counts as an empty text
for the choice of training documents.  Repeated rows are scored as they are; an
empty table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

import itertools
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import bit_mixing
from quarry.llm.bit_mixing import Model
from quarry.llm.word_context import CLASSES, KINDS, ContextModel, code_of
from quarry.llm.words import lower_ascii, words
from quarry.session import new_work_dir

#: Closes a text; no word holds white space.
_END = "\n"
_BLOCKS = "block long, kind int, doc_id long, held_out boolean, ids binary, word string, place int, seen long, part int, learned binary"
#: Words that are one token in so many are likely in every kind of text, others in those that hold them.
_COMMON = 1 << 16
#: What a block gets back for each of its words.
_RETURNED = np.dtype([("place", "<i4"), ("code", "<u4"), ("c", "<i8"), ("score", "<f8")])
#: Words scored at a time.
_TOKENS = 1 << 19
_SLICE = 1 << 16
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _sequence(codes: np.ndarray, texts: list[np.ndarray], kinds: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The codes of all texts' words, one after another, their kinds, and which of them begin a text."""
    sizes = np.array([*map(len, texts)])
    first = np.zeros(sizes.sum(), bool)
    first[np.cumsum(sizes) - sizes] = True
    return codes[np.concatenate(texts)], np.repeat(np.array(kinds, np.int64), sizes), first


def _packed(part: np.ndarray) -> bytes:
    return zlib.compress(part.astype(np.float64).tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed))


def _add_models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of models, added up as they come."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, packed in zip(batch.column("part").to_pylist(), batch.column("learned")):
            total[part] = total.get(part, 0) + _unpacked(packed.as_py())
    for part, added in total.items():
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "block": pa.array([0], pa.int64()), "learned": [_packed(added)]})


def learned_context(blocks: DataFrame) -> ContextModel:
    """The sum of what the tasks learned; models are added in two steps, so none meets them all."""
    kinds = "part int, block long, learned binary"
    rows = blocks.where("learned is not null").select("part", "block", "learned")
    some = rows.repartition("part", F.xxhash64("block") % 64).mapInArrow(_add_models, kinds)
    added = some.repartition("part").mapInArrow(_add_models, kinds).collect()
    return ContextModel.of({r["part"]: _unpacked(r["learned"]) for r in added})


def class_shares(vocabulary: DataFrame, model: Broadcast[Model], total: int) -> np.ndarray:
    """By kind and class, the log10 share of all spellings, from ``(word, c)`` and the counts by kind of all words."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares = np.zeros(KINDS * CLASSES)
        for b in batches:
            found = b.column("word").to_pylist()
            own = np.array([code_of(w) % CLASSES for w in found], np.int64)
            seen = np.stack([b.column(str(k)).fill_null(0).to_numpy() for k in range(KINDS)])
            kind, word = np.nonzero((seen > 0) | (b.column("c").to_numpy() * _COMMON >= total))
            spelled = 10 ** bit_mixing.log10_probability(model.value, [found[w] for w in word.tolist()], kind)
            shares += np.bincount(kind * CLASSES + own[word], spelled, len(shares))
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(shares)), pa.int32()), "share": shares})

    shares = np.zeros(KINDS * CLASSES)
    for row in vocabulary.where("c > 0").mapInArrow(add, "at int, share double").groupBy("at").agg(F.sum("share").alias("share")).collect():
        shares[row["at"]] = row["share"]
    shares = shares.reshape(KINDS, CLASSES)
    return np.log10(shares + np.maximum(1 - shares.sum(axis=1, keepdims=True), 1e-3) / CLASSES)


def _blocks(docs: DataFrame, block_tokens: int) -> DataFrame:
    """Rows ``(doc_id, held_out, kind, text)`` as blocks: documents have ``ids``, word lists have ``word``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 11
        schema = pa.schema(
            [("block", pa.int64()), ("kind", pa.int32()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("ids", pa.binary())]
            + [("word", pa.string()), ("place", pa.int32()), ("seen", pa.int64())]
            + [("part", pa.int32()), ("learned", pa.binary())]
        )
        context = ContextModel()

        def fresh() -> tuple:
            number = itertools.count()
            return [defaultdict(number.__next__) for _ in range(KINDS)], number, []

        def flush() -> Iterator[pa.RecordBatch]:
            size = next(number)
            train = [np.frombuffer(r[3], np.int32) for r in rows if not r[1]]
            seen = np.bincount(np.concatenate(train), minlength=size) if train else np.zeros(size, np.int64)
            empty = lambda n: {c: pa.nulls(n, schema.field(c).type) for c in schema.names} | {"block": pa.array([block] * n, pa.int64())}
            if train:
                codes = np.zeros(size, np.int64)
                for places in lists:
                    codes[np.fromiter(places.values(), np.int64, len(places))] = [*map(code_of, places)]
                context.learn(*_sequence(codes, train, [r[2] for r in rows if not r[1]]))
            if rows:
                doc_id, held_out, kind, ids = zip(*rows)
                own = {"doc_id": doc_id, "held_out": held_out, "kind": kind, "ids": ids}
                yield pa.RecordBatch.from_pydict(empty(len(rows)) | own, schema=schema)
            for kind, places in enumerate(lists):
                at = np.fromiter(places.values(), np.int32, len(places))
                own = {"kind": np.full(len(at), kind, np.int32), "word": list(places), "place": at, "seen": seen[at]}
                yield pa.RecordBatch.from_pydict(empty(len(at)) | own, schema=schema)

        lists, number, rows = fresh()
        tokens = 0
        for batch in batches:
            for doc_id, held_out, kind, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = words(lower_ascii(text or ""))
                own.append(_END)
                ids = np.fromiter(map(lists[kind].__getitem__, own), np.int32, len(own))
                rows.append((doc_id, held_out, kind, ids.tobytes()))
                tokens += len(own)
                if tokens >= block_tokens:
                    yield from flush()
                    (lists, number, rows), tokens, block = fresh(), 0, block + 1
        yield from flush()
        if context.learned:
            parts = context.parts()
            own = {"part": pa.array(range(len(parts)), pa.int32()), "learned": [_packed(p) for p in parts]}
            others = {c: pa.nulls(len(parts), schema.field(c).type) for c in schema.names if c not in own}
            yield pa.RecordBatch.from_pydict(others | own | {"block": pa.array([block] * len(parts), pa.int64())}, schema=schema)

    return docs.mapInArrow(run, _BLOCKS)


def _training(batches: Iterator[pa.RecordBatch]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words, kinds and counts of a part of the vocabulary, as far as training documents hold them."""
    parts = [b.filter(pa.compute.greater(b.column("seen"), 0)) for b in batches]
    found = [w for p in parts for w in p.column("word").to_pylist()]
    kinds, seen = (np.concatenate([np.zeros(0, np.int64), *(p.column(c).to_numpy() for p in parts)]) for c in ("kind", "seen"))
    return found, kinds, seen


def train(vocabulary: DataFrame, parts: int) -> Model:
    """Learn a model from ``(word, kind, seen)``, in ``parts`` tasks."""
    spark = vocabulary.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model()
        bit_mixing.count(model, *_training(batches))
        slices = model.counts.reshape(-1, _SLICE)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(len(slices)), pa.int32()), "counts": [s.tobytes() for s in slices]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.float32).astype(np.float64) for c in group["counts"])
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "counts": [total.astype(np.float32).tobytes()]})

    kinds = "slice int, counts binary"
    share = vocabulary.select("word", "kind", "seen").coalesce(parts)
    # As many bytes as the model's tables, whatever the corpus.
    rows = share.mapInArrow(count, kinds).groupBy("slice").applyInPandas(add, kinds).collect()
    model = Model()
    for row in rows:
        model.counts.reshape(-1, _SLICE)[row["slice"]] = np.frombuffer(row["counts"], np.float32)
    sent = spark.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(sent.value.counts)
        found, kinds, seen = _training(batches)
        hits = bit_mixing.learn(own, found, kinds, seen)
        total = float(seen.sum())
        yield pa.RecordBatch.from_pydict({"n": [total], "weights": [(own.weights * total).tobytes()], "hits": [hits.tobytes()]})

    parts_learned = share.mapInArrow(learn, "n double, weights binary, hits binary").collect()
    sent.destroy()  # its copies would stay on every executor's disk
    total = sum(r["n"] for r in parts_learned)
    if total:
        model.weights = sum(np.frombuffer(r["weights"]) for r in parts_learned).reshape(model.weights.shape) / total
        bit_mixing.refine(model, sum(np.frombuffer(r["hits"]) for r in parts_learned).reshape(2, -1))
    return model


def score(
    docs: DataFrame,
    held_out: Column,
    *,
    block_tokens: int = 8_000_000,
    words_per_task: int = 1 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    kind_col: str = "lang",
) -> DataFrame:
    """One row per document: token counts, the score of a smoothed unigram model, and the log10 probability of the text."""
    spark = docs.sparkSession
    kind = F.pmod(F.xxhash64(kind_col), F.lit(KINDS)).cast("int")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), held_out.alias("held_out"), kind.alias("kind"), F.col(text_col).alias("text"))
    blocks = new_work_dir(spark, "blocks")
    _blocks(rows, block_tokens).write.parquet(blocks)
    lists = spark.read.parquet(blocks).where("word is not null").select("block", "kind", "word", "place", "seen")
    path = new_work_dir(spark, "vocabulary")
    by_kind = [F.sum(F.when(F.col("kind") == k, F.col("seen"))).alias(str(k)) for k in range(KINDS)]
    place = F.struct("kind", F.col("block"), F.col("place"))
    lists.groupBy("word").agg(*by_kind, F.sum("seen").alias("c"), F.collect_list(place).alias("places")).write.parquet(path)
    known = spark.read.parquet(path)
    total, distinct, size = known.agg(F.sum("c"), F.count_if(F.col("c") > 0), F.count("*")).first()
    total = total or 0
    seen = F.posexplode(F.array(*(F.col(str(k)) for k in range(KINDS)))).alias("kind", "seen")
    vocabulary = known.select("word", seen).where("seen is not null")
    model = train(vocabulary, max(1, -(-size // words_per_task)))
    ends = known.where(F.col("word") == _END).drop("places").first()
    texts = np.array([(ends[str(k)] or 0) if ends else 0 for k in range(KINDS)])
    of_kind = np.log10((texts + 1) / (texts.sum() + KINDS))
    sent = spark.sparkContext.broadcast(model)
    shares = class_shares(known.drop("places"), sent, total)
    follows = spark.sparkContext.broadcast([*map(_packed, learned_context(spark.read.parquet(blocks)).parts())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            places, found = b.column("places"), b.column("word").to_pylist()
            word = np.repeat(np.arange(len(b)), np.diff(places.offsets.to_numpy()))
            kind, block, place = places.flatten().flatten()
            pairs, at = np.unique(word * KINDS + kind.to_numpy(), return_inverse=True)
            scores = bit_mixing.log10_probability(sent.value, [found[p // KINDS] for p in pairs.tolist()], pairs % KINDS)
            codes = np.array([*map(code_of, found)], np.int64)
            scores -= shares[pairs % KINDS, codes[pairs // KINDS] % CLASSES]
            back = np.zeros(len(word), _RETURNED)
            back["place"], back["code"] = place.to_numpy(), codes[word]
            back["c"], back["score"] = b.column("c").to_numpy()[word], scores[at]
            # One row for each block, not for each of its words.
            order = np.argsort(block.to_numpy(), kind="stable")
            own, starts = np.unique(block.to_numpy()[order], return_index=True)
            parts = [p.tobytes() for p in np.split(back[order], starts[1:])] if len(own) else []
            yield pa.RecordBatch.from_pydict({"block": pa.array(own, pa.int64()), "words": pa.array(parts, pa.binary())})

    returned = known.select("word", "c", "places").mapInArrow(judge, "block long, words binary")

    def add_up(texts_of: pa.Table, words_of: pa.Table) -> pa.Table:
        back = np.frombuffer(b"".join(words_of.column("words").to_pylist()), _RETURNED)
        back = back[np.argsort(back["place"])]
        counts, scores, codes = back["c"], back["score"], back["code"].astype(np.int64)
        base = np.log10((counts + 1) / (total + distinct + 1))
        ids = [np.frombuffer(i, np.int32) for i in texts_of.column("ids").to_pylist()]
        kinds = texts_of.column("kind").to_pylist()
        context = ContextModel.of(dict(enumerate(map(_unpacked, follows.value))))
        ends, total_scores = np.cumsum([0, *map(len, ids)]), []
        at = 0
        while at < len(ids):  # texts of about as many words at a time
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + _TOKENS, side="right")) - 1)
            some = ids[at:stop]
            after = context.log10_probability(*_sequence(codes, some, kinds[at:stop]))
            total_scores.append(np.add.reduceat(after + scores[np.concatenate(some)], ends[at:stop] - ends[at]))
            at = stop
        total_scores = np.concatenate([np.zeros(0), *total_scores]) + of_kind[np.array(kinds, np.int64)]
        return pa.table(
            {
                "doc_id": texts_of.column("doc_id"),
                "held_out": texts_of.column("held_out"),
                "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                "n_known": pa.array([int((counts[i] > 0).sum()) for i in ids], pa.int64()),
                "train_tokens": pa.array([total] * len(ids), pa.int64()),
                "base_score": pa.array([float(base[i].sum()) for i in ids], pa.float64()),
                "score": pa.array(total_scores, pa.float64()),
            }
        )

    own = spark.read.parquet(blocks).where("ids is not null").select("block", "doc_id", "held_out", "kind", "ids")
    return own.groupBy("block").cogroup(returned.groupBy("block")).applyInArrow(add_up, _SCORES)
