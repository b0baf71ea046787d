"""Cost-balanced packing of documents into training sequences.

A sequence of pieces of ``n`` tokens each costs ``sum(linear * n + quadratic *
n * n)``: the feed-forward part grows with a piece's length, attention within
it with the square.  Whole sequences are cut from long documents first.  What
is left is taken in descending length, each piece into the sequence of least
cost that has room for it; the few pieces that fit nowhere are cut over the
remaining gaps.  So at most ``length - 1`` tokens of padding are needed for a
block of ``block_tokens`` tokens.

Each task packs the blocks of its own input, so nothing is shuffled and memory
is bounded by a block and the longest document.

A null text is an empty document and holds the end token alone.  Rows are
packed as they are, repeated ones and those without an id included; an empty
table gives no pieces.  Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import encoder

_SCHEMA = pa.schema(
    [("doc_id", pa.int64())]
    + [(c, pa.int64()) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
)


def place(lengths: np.ndarray, size: int, linear: float, quadratic: float) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Pieces ``(document, start, length, sequence, offset)`` for documents of these lengths, and the sequence count."""
    pieces, used = [], 0
    for doc in np.flatnonzero(lengths >= size).tolist():
        for start in range(0, int(lengths[doc]) // size * size, size):
            pieces.append((doc, start, size, used, 0))
            used += 1
    rest = lengths % size
    n = -(-int(rest.sum()) // size)
    cost, room = np.zeros(n), np.full(n, size)
    gaps = []

    def put(doc: int, start: int, length: int, at: int) -> None:
        pieces.append((doc, start, length, used + at, size - int(room[at])))
        room[at] -= length
        cost[at] += linear * length + quadratic * length * length
        if not room[at]:
            cost[at] = np.inf

    for doc in np.argsort(-rest, kind="stable").tolist():
        length, start = int(rest[doc]), int(lengths[doc] - rest[doc])
        if not length:
            break
        at = int(np.argmin(cost))
        if room[at] < length:
            fits = np.where(room >= length, cost, np.inf)
            at = int(np.argmin(fits))
            if fits[at] == np.inf:
                gaps.append((doc, start, length))
                continue
        put(doc, start, length, at)
    for doc, start, length in gaps:
        while length:
            at = int(np.argmin(cost))
            part = min(length, int(room[at]))
            put(doc, start, part, at)
            start, length = start + part, length - part
    return pieces, used + n


def pack(
    docs: DataFrame,
    tokenizer: str,
    *,
    end_id: int = 0,
    length: int = 1024,
    linear: float = 1.0,
    quadratic: float = 1 / 1024,
    block_tokens: int = 1 << 22,
    with_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece.

    ``start`` is the piece's place in its document, ``offset`` that in its
    sequence, ``doc_tokens`` the document's length with ``end_id``, and
    ``ids_crc32`` the checksum of the piece's ids as little-endian unsigned
    32-bit integers, which ``ids`` holds if asked for.
    """
    schema = _SCHEMA.append(pa.field("ids", pa.binary())) if with_ids else _SCHEMA

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of, ids, held, total = encoder(tokenizer), [], [], 0
        sequence = TaskContext.get().partitionId() << 33

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            lengths = np.array([len(t) for t in held], np.int64)
            pieces, n = place(lengths, length, linear, quadratic)
            for i in range(0, len(pieces), 4096):
                some = pieces[i : i + 4096]
                own = [held[d][a : a + k].astype("<u4").tobytes() for d, a, k, _, _ in some]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[p[0]] for p in some], pa.int64()),
                        pa.array([p[1] for p in some], pa.int64()),
                        pa.array([p[2] for p in some], pa.int64()),
                        pa.array([zlib.crc32(o) for o in own], pa.int64()),
                        pa.array(lengths[[p[0] for p in some]], pa.int64()),
                        pa.array([sequence + p[3] for p in some], pa.int64()),
                        pa.array([p[4] for p in some], pa.int64()),
                        *([pa.array(own, pa.binary())] if with_ids else []),
                    ],
                    schema=schema,
                )
            sequence += n

        for batch in batches:
            for i in range(0, len(batch), 1024):
                part = batch.slice(i, 1024)
                ids += part.column(0).to_pylist()
                new = tokens_of.encode(part.column(1).to_pylist(), end_id)
                held += new
                total += sum(map(len, new))
                if total >= block_tokens:
                    yield from flush()
                    ids, held, total = [], [], 0
        if held:
            yield from flush()

    kinds = ", ".join(f"{f.name} {'binary' if f.name == 'ids' else 'long'}" for f in schema)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, kinds)
