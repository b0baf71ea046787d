"""Exact top-k inner products by a three-phase uniform threshold.

The dimensions are cut into ``lists`` blocks; a block's partial products are a
score list, and a vector's score is the sum of its entries over all lists.

1. A query meets one shard of the vectors.  The exact scores of each list's best
   entries bound its ``k``-th best score from below: that is its first cutoff.
2. The cutoff goes with the query to every other shard.  A vector whose score
   reaches it has an entry of at least ``cutoff / lists`` in some list; only such
   entries are collected.
3. The scores of the collected vectors are resolved exactly and those that reach
   the cutoff join the best ``k``, ties to the smaller id, which raises the cutoff.

Each task holds a bounded block of queries and reads the table of vectors shard by
shard, so it ends with its queries' results: no candidate is shuffled, however many
shards there are.  Components are scaled and rounded down to integers first, so
scores are exact; one that a long can't hold stands at the end of its range.  A query
never finds its own row.  Rows that are null, hold a null or a non-finite component,
or have no id, take no part.  Vectors of different lengths are compared only with
vectors of their own.  An empty table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import dataset
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import new_work_dir
from quarry.sinks.fs import arrow_filesystem

_ROW = "row long, vec_id long, vector binary"
_BEST = "query_id long, rank int, vec_id long, score long"
#: Queries that one task holds at most, and those that meet a shard together.
_TASK_QUERIES, _BLOCK_QUERIES = 8192, 512
_LONG = np.iinfo(np.int64)


def _whole(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """Complete vectors with integer components, numbered by row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            out: dict[str, list] = {"row": [], "vec_id": [], "vector": []}
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                row += 1
                if vec_id is not None and vector.is_valid:
                    x = np.floor(vector.values.cast(pa.float64()).to_numpy(zero_copy_only=False) * scale)
                    if np.isfinite(x).all():
                        out["row"].append(row)
                        out["vec_id"].append(vec_id)
                        out["vector"].append(x.tobytes())
            yield pa.RecordBatch.from_pydict(
                {"row": pa.array(out["row"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()), "vector": pa.array(out["vector"], pa.binary())}
            )

    return vectors.select(F.col(id_col).cast("long"), F.col(vector_col)).mapInArrow(run, _ROW)


def _by_length(batch: pa.RecordBatch | pa.Table) -> dict[int, tuple[np.ndarray, ...]]:
    """Rows, ids, vectors and any further columns, by the vectors' length."""
    sizes = np.array([len(v) for v in batch.column("vector").to_pylist()], np.int64)
    out = {}
    for size in np.unique(sizes).tolist():
        part = batch.filter(pa.array(sizes == size))
        matrix = np.frombuffer(b"".join(part.column("vector").to_pylist()), np.float64).reshape(len(part), -1)
        others = (part.column(c).to_numpy(zero_copy_only=False) for c in part.schema.names if c != "vector")
        out[size] = (matrix, *others)
    return out


def _is_small(vectors: np.ndarray) -> np.ndarray:
    """Vectors whose products with each other are exact in doubles."""
    return np.abs(vectors).max(axis=1, initial=0) <= np.sqrt((1 << 53) / max(1, vectors.shape[1])) // 1


class _Best:
    """The best ``k`` vectors so far for a block of queries, and the cutoffs that follow from them."""

    def __init__(self, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, lists: int):
        self._queries, self._rows, self.ids, self._k = queries, rows, ids, k
        self._small = _is_small(queries)
        self._cuts = np.linspace(0, queries.shape[1], lists + 1).astype(int)
        self._cutoff = np.full(len(ids), _LONG.min)
        #: Query, score, id and row of each vector found, best ones first within a query.
        self.found = tuple(np.zeros(0, np.int64) for _ in range(4))

    def meet(self, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> None:
        small = _is_small(vectors)
        asked, other = np.flatnonzero(self._small), np.flatnonzero(~self._small)
        parts = [self._by_lists(asked, vectors[small], rows[small], ids[small])]
        parts.append(self._by_integers(asked, vectors[~small], rows[~small], ids[~small]))
        parts.append(self._by_integers(other, vectors, rows, ids))
        self._keep(*(np.concatenate(c) for c in zip(self.found, *parts)))

    def _by_lists(self, asked: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        entries = [self._queries[asked, a:b] @ vectors[:, a:b].T for a, b in zip(self._cuts, self._cuts[1:])]
        cutoff = self._cutoff[asked]
        if len(vectors) > self._k and (cutoff == _LONG.min).any():
            for own in entries:
                top = np.argpartition(-own, self._k, axis=1)[:, : self._k + 1]
                score = sum(np.take_along_axis(e, top, 1) for e in entries)
                score[rows[top] == self._rows[asked, None]] = -np.inf
                cutoff = np.maximum(cutoff, np.sort(score, axis=1)[:, 1].astype(np.int64))
        enough = (cutoff // len(entries))[:, None]
        query, at = np.nonzero(np.logical_or.reduce([e >= enough for e in entries]))
        score = sum(e[query, at] for e in entries).astype(np.int64)
        kept = (score >= cutoff[query]) & (rows[at] != self._rows[asked[query]])
        query, at = query[kept], at[kept]
        return asked[query], score[kept], ids[at], rows[at]

    def _by_integers(self, asked: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Scores of any size, one by one."""
        if not len(asked) or not len(vectors):
            return tuple(np.zeros(0, np.int64) for _ in range(4))
        whole = np.frompyfunc(int, 1, 1)
        score = np.clip(whole(self._queries[asked]) @ whole(vectors).T, int(_LONG.min), int(_LONG.max)).astype(np.int64)
        query, at = np.nonzero((score >= self._cutoff[asked, None]) & (rows != self._rows[asked, None]))
        return asked[query], score[query, at], ids[at], rows[at]

    def _keep(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        order = np.lexsort((rows, ids, ~score, query))  # ~score falls as the score rises, without overflow
        place = self.places(query[order])
        order = order[place < self._k]
        self.found = query[order], score[order], ids[order], rows[order]
        last = place[place < self._k] == self._k - 1
        self._cutoff[self.found[0][last]] = self.found[1][last]

    @staticmethod
    def places(query: np.ndarray) -> np.ndarray:
        """Each one's place among those of its query."""
        return np.arange(len(query)) - np.searchsorted(query, query)


def top_k(
    vectors: DataFrame,
    queries: Column,
    *,
    k: int = 20,
    scale: float = 64.0,
    lists: int = 2,
    shard_size: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best vectors for every row that ``queries`` selects by ``vec_id``."""
    spark = vectors.sparkSession
    path = new_work_dir(spark, "vectors")
    _whole(vectors, id_col, vector_col, scale).write.parquet(path)
    asked = spark.read.schema(_ROW).parquet(path).where(queries)
    count = asked.count()
    tasks = max(1, -(-count // _TASK_QUERIES), min(spark.sparkContext.defaultParallelism, count // 64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        blocks: dict[int, list[_Best]] = {}
        for size, (own, rows, ids) in (_by_length(pa.Table.from_batches(held)) if held else {}).items():
            parts = (slice(i, i + _BLOCK_QUERIES) for i in range(0, len(ids), _BLOCK_QUERIES))
            blocks[size] = [_Best(own[p], rows[p], ids[p], k, lists) for p in parts]
        filesystem, folder = arrow_filesystem(path)
        source = dataset.dataset(folder, format="parquet", filesystem=filesystem)
        for shard in source.to_batches(batch_size=shard_size) if blocks else ():
            for size, (own, rows, ids) in _by_length(shard).items():
                for block in blocks.get(size, ()):
                    block.meet(own, rows, ids)
        for block in (b for own in blocks.values() for b in own):
            query, score, ids, _ = block.found
            columns = [block.ids[query], (block.places(query) + 1).astype(np.int32), ids, score]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "rank", "vec_id", "score"])

    return asked.repartition(tasks).mapInArrow(run, _BEST)
