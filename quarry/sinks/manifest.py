"""The run manifest: one ``name|count`` line per output in the run's summary file.

A repeated run must not add a second line for the same output.  So each
finished write stores a small record ``<run folder>/_manifest/<output>.json``,
replacing any earlier record of that output, and the summary file is then
rendered from all records of the run: headerless lines
``<output name>|<row count>`` ending in LF, in the order the outputs were
first recorded.  Records and summaries are a few bytes per output, so they
are written as metadata files from the driver; no table row is involved.

A record also lists the output's data files with their sizes, taken when the
output was complete.  So before a run leaves for delivery :func:`check_run` can
tell, for any kind of output and without reading rows, whether a file is gone or
another one came in, and whether the summary still says what was written.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.sinks import fs

RECORDS = "_manifest"
MANIFEST_SCHEMA = StructType([StructField("filename", StringType(), False), StructField("row_count", LongType(), False)])


# An output's state, the first that applies.
NO_RECORD, NO_MANIFEST_LINE, INCOMPLETE, COUNT_MISMATCH, MATCH = "no_record", "no_manifest_line", "incomplete", "count_mismatch", "match"


class DeliveryBlocked(RuntimeError):
    """A run that lacks rows or whose counts disagree must not be delivered."""


def data_files(spark: SparkSession, output: str) -> dict[str, int]:
    """Name and size of every data file of an output."""
    found = ((e.path.rsplit("/", 1)[1], e.size) for e in fs.list_files(spark, output))
    return {name: size for name, size in found if not name.startswith(("_", "."))}


def record_output(spark: SparkSession, run_folder: str, filename: str, row_count: int, output: str | None = None) -> None:
    """Store (or replace) the manifest record of one output of a run, with the files of the folder ``output``."""
    path = f"{run_folder}/{RECORDS}/{filename}.json"
    first = None
    if fs.exists(spark, path):
        first = json.loads(fs.read_small_text(spark, path)).get("first")
    seq = first if first is not None else len(fs.list_names(spark, f"{run_folder}/{RECORDS}"))
    fs.mkdirs(spark, f"{run_folder}/{RECORDS}")
    record = {"filename": filename, "row_count": int(row_count), "first": seq}
    if output is not None:
        record["files"] = data_files(spark, output)
    fs.write_small_text(spark, path, json.dumps(record))


def _records(spark: SparkSession, run_folder: str) -> list[dict]:
    """The records of a run's outputs, in recording order."""
    names = [n for n in fs.list_names(spark, f"{run_folder}/{RECORDS}") if n.endswith(".json") and not n.startswith(".")]
    found = [json.loads(fs.read_small_text(spark, f"{run_folder}/{RECORDS}/{n}")) for n in names]
    return sorted(found, key=lambda r: (r["first"], r["filename"]))


def manifest_lines(spark: SparkSession, run_folder: str) -> list[tuple[str, int]]:
    """The run's current ``(output name, row count)`` pairs, in recording order."""
    return [(r["filename"], r["row_count"]) for r in _records(spark, run_folder)]


@dataclass(frozen=True)
class OutputState:
    """What the summary says of an output, what was written, and whether the two and the files agree."""

    filename: str
    manifest_count: int | None
    written_count: int | None
    status: str


def _summary_counts(spark: SparkSession, run_folder: str) -> dict[str, int]:
    counts = {}
    for name in fs.list_names(spark, run_folder):
        if name.startswith("SUMMARY_") and name.endswith(".txt"):
            for line in fs.read_small_text(spark, f"{run_folder}/{name}").split("\n"):
                output, _, count = line.partition("|")
                if output and count.isascii() and count.isdigit():
                    counts[output] = int(count)  # a later line replaces an earlier one
    return counts


def check_run(spark: SparkSession, run_folder: str) -> list[OutputState]:
    """The state of every output that a run folder, its records or its summary name."""
    said, records = _summary_counts(spark, run_folder), {r["filename"]: r for r in _records(spark, run_folder)}
    stored = {n.rsplit(".", 1)[0]: f"{run_folder}/{n}" for n in fs.list_names(spark, run_folder) if n.endswith((".parquet", ".txt")) and not n.startswith(("SUMMARY_", "_", "."))}
    states = []
    for name in sorted({*said, *records, *stored}):
        record = records.get(name, {})
        if record.get("files") is None:
            status = NO_RECORD
        elif name not in said:
            status = NO_MANIFEST_LINE
        elif name not in stored or data_files(spark, stored[name]) != record["files"]:
            status = INCOMPLETE
        else:
            status = MATCH if said[name] == record["row_count"] else COUNT_MISMATCH
        states.append(OutputState(name, said.get(name), record.get("row_count"), status))
    return states


def assert_intact(spark: SparkSession, run_folder: str) -> None:
    """Raise unless the run has outputs and all of them are as they were written."""
    states = check_run(spark, run_folder)
    bad = [(s.filename, s.status) for s in states if s.status != MATCH]
    if bad or not states:
        raise DeliveryBlocked(f"run {run_folder} cannot be delivered: {bad or 'it has no outputs'}")


def render_summary(spark: SparkSession, run_folder: str, summary_name: str) -> str:
    """Write ``<run folder>/<summary name>`` from the run's records; return its path."""
    text = "".join(f"{name}|{count}\n" for name, count in manifest_lines(spark, run_folder))
    path = f"{run_folder}/{summary_name}"
    fs.write_small_text(spark, path, text)
    return path


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """A summary file as rows ``line, filename, row_count``."""
    raw = spark.read.option("lineSep", "\n").text(summary_path).withColumnRenamed("value", "line")
    parts = F.split(F.col("line"), r"\|", 2)
    return raw.select(
        "line",
        parts.getItem(0).alias("filename"),
        parts.getItem(1).try_cast("bigint").alias("row_count"),
    )
