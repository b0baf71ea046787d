"""Token-id files with Elias-Fano document boundaries.

A corpus is written as shards in ascending document order.  A shard is one
binary file: the ids of its documents back to back at the tokenizer's width,
then the Elias-Fano codes of the document ends and of the document ids.  An
offset is found with select, in about ``2 + log2(mean length)`` bits a document
instead of a table of 64-bit offsets.  ``index`` is a Parquet table with one
row a shard; only shards that it lists count, so a retried or lost task leaves
no trace in the corpus.

Null texts are empty documents.  Rows without a document id come first, then
ids in ascending order; rows of one id are ordered by their text's hash.  An
empty table gives an empty corpus.  Other columns are ignored.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.elias_fano import EliasFano, encode
from quarry.llm.tokens import encoder
from quarry.sinks.fs import arrow_filesystem

_MAGIC = b"EFTOKEN1"
#: Magic, bytes per id, ids, documents, rows without an id, least id, bytes of either code.
_FOOT = "<8sBQQQqQQ"
_FOOT_SIZE = struct.calcsize(_FOOT)
_INDEX = "shard int, path string, n_docs long, n_tokens long"
_BLOCK_DOCS = 2048


def write_corpus(
    docs: DataFrame, tokenizer: str, out: str, *, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text and write the shards and their index under ``out``, a new folder."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    run = uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of, shard = encoder(tokenizer), TaskContext.get().partitionId()
        filesystem, folder = arrow_filesystem(f"{out}/ids")
        filesystem.create_dir(folder, recursive=True)
        # Every attempt writes a file of its own; the index names the one that counts.
        name = f"{shard:05d}-{run[:8]}-{uuid.uuid4().hex[:8]}.tok"
        lengths, ids, nulls = [], [], 0
        with filesystem.open_output_stream(f"{folder}/{name}") as file:
            for batch in batches:
                nulls += batch.column(0).null_count
                ids.append(batch.column(0).drop_null().to_numpy(zero_copy_only=False))
                texts = batch.column(1)
                for i in range(0, len(texts), 1024):
                    for tokens in tokens_of.encode(texts.slice(i, 1024).to_pylist(), end_id):
                        file.write(tokens.tobytes())
                        lengths.append(len(tokens))
            if not lengths:
                return
            ends = np.cumsum(np.array(lengths, np.uint64))
            known = np.concatenate(ids)
            least = int(known[0]) if len(known) else 0
            codes = encode(ends), encode(known.astype(np.uint64) - np.array(least).astype(np.uint64))
            size = tokens_of.dtype.itemsize
            file.write(b"".join(codes))
            file.write(struct.pack(_FOOT, _MAGIC, size, int(ends[-1]), len(ends), nulls, least, *map(len, codes)))
        yield pa.RecordBatch.from_pydict(
            {"shard": pa.array([shard], pa.int32()), "path": [f"{out}/ids/{name}"], "n_docs": [len(ends)], "n_tokens": [int(ends[-1])]}
        )

    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, _INDEX).write.parquet(f"{out}/index")


class Shard:
    """One token file: ids of any document without reading the others."""

    def __init__(self, path: str):
        filesystem, name = arrow_filesystem(path)
        self._file = filesystem.open_input_file(name)
        size = self._file.size()
        magic, width, self.n_tokens, self.n_docs, self._nulls, self._least, a, b = struct.unpack(
            _FOOT, self._file.read_at(_FOOT_SIZE, size - _FOOT_SIZE)
        )
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.dtype = np.dtype(f"<u{width}")
        codes = self._file.read_at(a + b, size - _FOOT_SIZE - a - b)
        self._ends, self._ids = EliasFano(codes[:a]), EliasFano(codes[a:])

    def doc_ids(self, start: int, stop: int) -> list[int | None]:
        missing = max(0, min(stop, self._nulls) - start)
        found = self._ids.slice(max(0, start - self._nulls), stop - self._nulls)
        return [None] * missing + (found + np.array(self._least).astype(np.uint64)).astype(np.int64).tolist()

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Where documents ``start`` to ``stop - 1`` begin, and where the last one ends."""
        ends = self._ends.slice(max(0, start - 1), stop).astype(np.int64)
        return ends if start else np.concatenate([[0], ends])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids by their place in the file."""
        size = self.dtype.itemsize
        return np.frombuffer(self._file.read_at((stop - start) * size, start * size), self.dtype)


def read_corpus(spark: SparkSession, path: str, *, with_ids: bool = True) -> DataFrame:
    """One row per document, read from the token files.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers) and, if asked for, ``ids``.
    """
    index = spark.read.schema(_INDEX).parquet(f"{path}/index")
    shards = index.count()
    # One row a shard, a few hundred bytes each.
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = index.withColumn("start", before).repartitionByRange(max(1, shards), "shard")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
    if with_ids:
        schema = schema.append(pa.field("ids", pa.list_(pa.int32())))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                shard = Shard(name)
                for i in range(0, shard.n_docs, _BLOCK_DOCS):
                    stop = min(i + _BLOCK_DOCS, shard.n_docs)
                    at = shard.bounds(i, stop)
                    docs = [shard.tokens(a, b) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                    out = {
                        "doc_id": shard.doc_ids(i, stop),
                        "start": at[:-1] + first,
                        "n_tokens": np.diff(at),
                        "ids_crc32": [zlib.crc32(d.astype("<u4").tobytes()) for d in docs],
                    }
                    if with_ids:
                        out["ids"] = [d.astype(np.int32) for d in docs]
                    yield pa.RecordBatch.from_pydict(out, schema=schema)

    kinds = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return placed.mapInArrow(read, kinds)
