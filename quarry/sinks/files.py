"""Output sinks: typed Parquet, sharded all-string Parquet and delimited text.

Each writer counts the rows it stores on the write itself, through an
``Observation``, so the data is read once for writing and counting.  Every
output is written to a fresh staging folder and published by a rename, so an
earlier output of the same name is replaced whole and a failed write leaves
nothing half-written in its place.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions.render import text_safe
from quarry.sinks import fs

# The delimited text dialect: header row, LF line ends, fields quoted with '"'
# only when they hold the separator, a quote, LF or CR, inner quotes doubled,
# white space kept, null and empty string both written as an empty field.
TEXT_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}
TEXT_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
BOM = "﻿"


@dataclass(frozen=True)
class WriteResult:
    """Where an output was published and how many rows the write stored."""

    path: str
    rows: int


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0) or 0)


def write_parquet(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    *,
    compression: str = "snappy",
    max_records_per_file: int | None = None,
) -> WriteResult:
    """Write ``df`` as Parquet at ``path``, replacing an earlier output there."""
    parent, name = os.path.split(path.rstrip("/"))
    staged = fs.staging_path(parent, name)
    counted, obs = _observed(df)
    w = counted.write.mode("errorifexists").option("compression", compression)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    w.parquet(staged)
    rows = _rows(obs)
    fs.publish(spark, staged, path)
    return WriteResult(path, rows)


SPLIT_FLAG = "quarry_accepted"


def write_split(
    spark: SparkSession, df: DataFrame, accepted: str, accepted_path: str, rejected_path: str
) -> tuple[WriteResult, WriteResult]:
    """Write the rows of ``df`` to two Parquet outputs by the boolean column ``accepted``.

    Both outputs come from one pass over ``df``: a single write partitioned
    by the flag, whose two parts are then published (a part with no rows is
    written empty, with the schema).  Both outputs keep every other column.
    """
    parent, name = os.path.split(accepted_path.rstrip("/"))
    staged = fs.staging_path(parent, name)
    flag = F.coalesce(F.col(f"`{accepted}`"), F.lit(False))
    obs = Observation()
    counted = df.withColumn(SPLIT_FLAG, flag).drop(accepted).observe(
        obs, F.count_if(F.col(SPLIT_FLAG)).alias("yes"), F.count_if(~F.col(SPLIT_FLAG)).alias("no")
    )
    counted.write.mode("errorifexists").partitionBy(SPLIT_FLAG).option("compression", "snappy").parquet(staged)
    got = obs.get
    empty = df.drop(accepted).limit(0)
    results = []
    for value, path, key in ((True, accepted_path, "yes"), (False, rejected_path, "no")):
        part = f"{staged}/{SPLIT_FLAG}={str(value).lower()}"
        if fs.exists(spark, part):
            fs.publish(spark, part, path)
            results.append(WriteResult(path, int(got.get(key, 0) or 0)))
        else:
            results.append(write_parquet(spark, empty, path))
    fs.delete(spark, staged)
    return results[0], results[1]


def write_sharded_strings(
    spark: SparkSession, df: DataFrame, path: str, *, max_rows_per_shard: int, compression: str = "snappy"
) -> WriteResult:
    """Parallel all-string Parquet shards of at most ``max_rows_per_shard`` rows.

    ``df`` must already be conformed to strings; this is checked, not assumed.
    """
    bad = [f.name for f in df.schema.fields if not isinstance(f.dataType, StringType)]
    if bad:
        raise TypeError(f"sharded string output holds non-string fields: {bad}")
    return write_parquet(spark, df, path, compression=compression, max_records_per_file=max_rows_per_shard)


def _check_first_name(name: str, sep: str) -> None:
    if any(ch in name for ch in (sep, '"', "\n", "\r")):
        raise ValueError(f"first column name {name!r} needs quoting; a byte-order mark cannot precede it")


def text_frame(df: DataFrame, sep: str, bom: bool) -> DataFrame:
    """Columns ready for the text writer: nested and binary values rendered, mark in the header."""
    cols = [text_safe(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields]
    out = df.select(*cols)
    if bom and out.columns:
        _check_first_name(out.columns[0], sep)
        out = out.toDF(BOM + out.columns[0], *out.columns[1:])
    return out


def write_text(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    *,
    sep: str = "\t",
    bom: bool = True,
    compression: str | None = None,
    max_records_per_file: int | None = None,
) -> WriteResult:
    """Write ``df`` as delimited ``.txt`` parts, each with its own mark and header."""
    if sep is None or len(sep) != 1:
        raise ValueError(f"separator must be one character, got {sep!r}")
    parent, name = os.path.split(path.rstrip("/"))
    staged = fs.staging_path(parent, name)
    counted, obs = _observed(text_frame(df, sep, bom))
    w = counted.write.mode("errorifexists").options(**TEXT_WRITE_OPTIONS).option("sep", sep).option("extension", "txt")
    if compression:
        w = w.option("compression", compression)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    w.csv(staged)
    rows = _rows(obs)
    fs.publish(spark, staged, path)
    return WriteResult(path, rows)


def read_text(spark: SparkSession, path: str, *, sep: str = "\t", schema: StructType | None = None) -> DataFrame:
    """Read delimited text of this dialect; every field as text, an empty field as null.

    The mark is dropped from the first header name.  Quoted fields may span
    lines, so rows are never counted by lines.
    """
    r = spark.read.options(**TEXT_READ_OPTIONS).option("sep", sep)
    if schema is not None:
        r = r.schema(StructType([StructField(f.name, StringType(), True) for f in schema.fields]))
    df = r.csv(path)
    if df.columns and df.columns[0].startswith(BOM):
        df = df.withColumnRenamed(df.columns[0], df.columns[0][len(BOM):])
    return df


def _head_bytes(batches, n: int):
    import pandas as pd

    for pdf in batches:
        out = []
        for p in pdf["path"]:
            filesystem, path = fs.arrow_filesystem(p)
            with filesystem.open_input_stream(path, compression=None) as f:
                out.append(f.read(n).hex().upper())
        yield pd.DataFrame({"path": pdf["path"], "first_bytes": out})


# File tables up to this many files (one short row each) are broadcast to joins.
BROADCAST_FILES_MAX = 200_000


def first_bytes(spark: SparkSession, output: str, n: int = 3) -> DataFrame:
    """``path, first_bytes``: upper-case hex of the first ``n`` bytes of each data file.

    One row per data file; the table is marked for broadcast when the
    listing shows it holds at most ``BROADCAST_FILES_MAX`` files.
    """
    parts = [e.path for e in fs.list_files(spark, output) if not e.path.rsplit("/", 1)[1].startswith(("_", "."))]
    df = spark.createDataFrame([(p,) for p in parts], "path string").repartition(max(1, min(len(parts), 64)))
    heads = df.mapInPandas(lambda it: _head_bytes(it, n), "path string, first_bytes string")
    return F.broadcast(heads) if len(parts) <= BROADCAST_FILES_MAX else heads
