"""Where the tokens of two tokenizers end together.

A byte-level tokenizer (``a``) and a sentencepiece model (``b``) cut the same
bytes differently.  The byte offsets at which tokens of both end slice a text
into groups of tokens that cover the same bytes.  They are found by galloping:
every end of the shorter list is sought in the longer one by doubling steps, then
by bisection within the last step.  The ranks of two neighbouring common ends
give the range of tokens between them in either list.

The two tokens that end a group are linked.  One of them is a suffix of the
other, so however large the corpus is, there are no more different links than the
tokens of both vocabularies have bytes.  Their counts over all documents are
collected and sent to the tasks, where they score each document's links.

Special tokens' strings are plain text.  A text whose tokens do not spell it, or
that is null or empty, has no tokens.  Rows are taken as they are, repeated ones
included; extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import functools
import hashlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import PieceEncoder
from quarry.session import new_work_dir

#: Texts aligned at a time, and ends that gallop from the place that the one before them found.
_TEXTS, _STRIDE = 1024, 32
_CACHE_PIECES = 500_000


def _seek(ends: np.ndarray, longer: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each of ``ends`` the first place in ``longer``, from ``place`` on, whose value is no less."""
    place, step = place.copy(), np.ones(len(ends), np.int64)
    open_ = np.arange(len(ends))
    while len(open_):
        ahead = place[open_] + step[open_]
        open_ = open_[(ahead <= len(longer)) & (longer[np.minimum(ahead, len(longer)) - 1] < ends[open_])]
        place[open_] += step[open_]
        step[open_] *= 2
    stop = np.minimum(place + step - 1, len(longer))
    while (wide := place < stop).any():
        middle = (place + stop) // 2
        less = wide & (longer[np.minimum(middle, len(longer) - 1)] < ends)
        stop = np.where(wide & ~less, middle, stop)
        place = np.where(less, middle + 1, place)
    return place


def common_ends(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the values that two ascending lists share."""
    if len(one) > len(two):
        return common_ends(two, one)[::-1]
    if not len(one):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    marks = _seek(one[::_STRIDE], two, np.zeros(-(-len(one) // _STRIDE), np.int64))
    place = _seek(one, two, np.repeat(marks, _STRIDE)[: len(one)])
    shared = np.flatnonzero(two[np.minimum(place, len(two) - 1)] == one)
    return shared, place[shared]


class _ModelPieces(PieceEncoder):
    """Encodes texts with a sentencepiece model, whose pieces do not cross a space between two characters either."""

    def __init__(self, path: str, cache_pieces: int):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self._specials, self._folds = [], False
        self._start(self.model.get_piece_size(), cache_pieces)

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        return self._ids(pieces)  # the model itself puts a space before a text

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array(self._code, ids).tobytes() for ids in self.model.encode(texts, num_threads=1)]


def _byte_chars() -> dict[str, int]:
    """The characters that spell bytes in a byte-level vocabulary: printable ones themselves, the others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Aligned:
    """Texts aligned together: token counts, groups (``a1,a2|b1;a3|b2``) and links of each."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[bytes]
    links: list[np.ndarray]


class Aligner:
    """Aligns texts; a link is ``a * n_b_ids + b`` for the ids of two tokens."""

    def __init__(self, a_file: str, b_file: str):
        self._a = PieceEncoder(a_file, plain_specials=True, cache_pieces=_CACHE_PIECES)
        self._b = _ModelPieces(b_file, _CACHE_PIECES)
        chars, model = _byte_chars(), self._b.model
        vocabulary = sorted(self._a.vocabulary().items(), key=lambda x: x[1])
        a_bytes = [bytes(chars.get(c, 0) for c in token) for token, _ in vocabulary]
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        b_bytes = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.n_b_ids = len(b_bytes)
        self.link_type = np.dtype("<u4" if len(a_bytes) * len(b_bytes) <= 1 << 32 else "<u8")
        self._spelled = [pa.array(x, pa.large_binary()) for x in (a_bytes, b_bytes)]
        self._sizes = [np.array([*map(len, x)], np.int64) for x in (a_bytes, b_bytes)]
        # Every id as text, followed by what may follow it in a group.
        n, m = len(a_bytes), len(b_bytes)
        self._text = pa.array([f"{i}{end}" for size, marks in ((n, ",|"), (m, ",;")) for end in marks for i in range(size)], pa.large_string())
        self._at = n, 2 * n, m

    def _spells(self, side: int, ids: list[np.ndarray], texts: list[bytes]) -> list[bool]:
        joined = self._spelled[side].take(pa.array(np.concatenate(ids).astype(np.int32))).buffers()[2]
        joined, at, out = bytes(joined or b""), 0, []
        for own, text in zip(ids, texts):
            size = int(self._sizes[side][own].sum())
            out.append(size == len(text) and joined.startswith(text, at))
            at += size
        return out

    def align(self, texts: list[str | None]) -> Aligned:
        # A word before each text makes its first token one that follows a space.
        a = [ids[1:-1] for ids in self._a.encode([f"a {t or ''}" for t in texts], 0)]
        b = [ids[:-1] for ids in self._b.encode(texts, 0)]
        spelled = [f" {t}".encode() if t else b"" for t in texts]
        for i, right in enumerate(zip(spelled, self._spells(0, a, spelled), self._spells(1, b, spelled))):
            if not all(right):
                a[i], b[i] = a[i][:0], b[i][:0]
        n_a, n_b = (np.array([*map(len, x)], np.int64) for x in (a, b))
        a, b = (np.concatenate(x).astype(np.int64) for x in (a, b))

        # Tokens of either side cover the same bytes, so all texts are intersected as one.
        a_cut, b_cut = common_ends(np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b]))
        links = (a[a_cut] * self.n_b_ids + b[b_cut]).astype(self.link_type)
        a_last, b_last = (np.concatenate([[-1], x]) for x in (a_cut, b_cut))
        a_at = np.arange(len(a)) + np.repeat(b_last[:-1] + 1, np.diff(a_last))
        b_at = np.arange(len(b)) + np.repeat(a_last[1:] + 1, np.diff(b_last))
        order = np.empty(len(a) + len(b), np.int64)
        pipe, b_text, semicolon = self._at
        order[a_at], order[b_at] = a, b + b_text
        order[a_at[a_cut]] += pipe
        order[b_at[b_cut]] += semicolon
        text = self._text.take(pa.array(order))
        ends = np.concatenate([[0], np.cumsum(n_a + n_b)])
        offsets = np.frombuffer(text.buffers()[1], np.int64)[ends] if len(order) else ends
        joined = memoryview(text.buffers()[2] or b"")
        groups = [bytes(joined[x : max(x, y - 1)]) for x, y in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        upto = np.concatenate([[0], np.searchsorted(a_cut, np.cumsum(n_a))])
        return Aligned(n_a, n_b, np.diff(upto), groups, [links[x:y] for x, y in zip(upto[:-1].tolist(), upto[1:].tolist())])


@functools.lru_cache(maxsize=1)
def aligner(a_file: str, b_file: str) -> Aligner:
    """The worker's aligner; later tasks find its pieces still there."""
    return Aligner(a_file, b_file)


def groups(docs: DataFrame, a_file: str, b_file: str, *, id_col: str = "doc_id", text_col: str = "text", with_groups: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256``, ``links`` (binary) and, if asked for, ``groups``."""
    kinds = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary" + ", groups string" * with_groups

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(a_file, b_file)
        for batch in batches:
            for i in range(0, len(batch), _TEXTS):
                part = batch.slice(i, _TEXTS)
                found = own.align(part.column(1).to_pylist())
                columns = {
                    "doc_id": part.column(0), "n_a": found.n_a, "n_b": found.n_b, "n_groups": found.n_groups,
                    "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in found.groups],
                    "links": pa.array([x.tobytes() for x in found.links], pa.binary()),
                }
                if with_groups:
                    columns["groups"] = pa.array([g.decode() for g in found.groups], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, kinds)


def _counted(links: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(links, return_inverse=True)
    return found, np.bincount(at, counts, len(found)).astype(np.int64)


def link_counts(aligned: DataFrame, link_type: np.dtype) -> DataFrame:
    """``link`` and how often the corpus has it; each task adds up its own links first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for i in range(0, len(batch), _TEXTS):
                more = np.frombuffer(b"".join(batch.column(0).slice(i, _TEXTS).to_pylist()), link_type)
                found, times = np.unique(more, return_counts=True)
                links, counts = _counted(np.concatenate([links, found.astype(np.int64)]), np.concatenate([counts, times]))
        yield pa.RecordBatch.from_pydict({"link": links, "count": counts})

    return aligned.select("links").mapInArrow(run, "link long, count long").groupBy("link").agg(F.sum("count").alias("count"))


def align(docs: DataFrame, a_file: str, b_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align every document and score its links by their counts in the corpus.

    Columns: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links that are the most frequent of their ``b`` token),
    ``count_sum`` (their counts, added up) and ``groups_sha256``.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "alignment")
    groups(docs, a_file, b_file, id_col=id_col, text_col=text_col, with_groups=False).write.parquet(path)
    aligned = spark.read.parquet(path)
    own = aligner(a_file, b_file)
    link_type, n_b_ids = own.link_type, own.n_b_ids
    table = link_counts(aligned, link_type).toArrow().sort_by("link")
    links, counts = (table.column(c).to_numpy() for c in ("link", "count"))
    most = np.zeros(n_b_ids, np.int64)
    np.maximum.at(most, links % n_b_ids, counts)
    known = spark.sparkContext.broadcast((links.astype(link_type), counts, counts == most[links % n_b_ids]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = known.value
        for batch in batches:
            n, n_best, total = [], [], []
            for own in batch.column("links").to_pylist():
                at = np.searchsorted(links, np.frombuffer(own, link_type))
                n.append(len(at))
                n_best.append(int(best[at].sum()))
                total.append(int(counts[at].sum()))
            named = {c: batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")}
            yield pa.RecordBatch.from_pydict(named | {"n_links": n, "n_best": n_best, "count_sum": total, "groups_sha256": batch.column("groups_sha256")})

    kinds = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return aligned.mapInArrow(score, kinds)
