"""Extract jobs: one table entry, a whole specification, a range of run days.

A job checks its specification before it reads any data, then for each
entry builds the extract plan, writes it into the run folder, counts it on
the write and records its manifest line.  Runs are independent: each writes
only inside its own folder ``<datadir>/raw/<source>_<run id>``, so earlier
runs stay as snapshots and a failed run can be repeated alone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.functions.runs import RunContext
from quarry.operators.extract import extract_frame
from quarry.sinks import files, manifest
from quarry.spec import BAD_FORMAT, JobSpec, SourceSpec, SpecError, TableSpec, check_source

# Rows per output file; bounds part sizes at scale and makes shards for the
# distributed engine.
DEFAULT_MAX_RECORDS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class OutputRecord:
    filename: str
    path: str
    row_count: int


@dataclass(frozen=True)
class RunResult:
    run: RunContext
    folder: str
    summary_path: str
    outputs: tuple[OutputRecord, ...]

    def manifest_frame(self, spark: SparkSession) -> DataFrame:
        schema = StructType([StructField("filename", StringType()), StructField("row_count", LongType())])
        return spark.createDataFrame([(o.filename, o.row_count) for o in self.outputs], schema)


def run_folder(datadir: str, source: SourceSpec, run: RunContext) -> str:
    return f"{datadir.rstrip('/')}/raw/{run.folder_name(source.source_name)}"


def output_path(folder: str, source: SourceSpec, table: TableSpec, run: RunContext) -> str:
    ext = "txt" if source.output_format == "txt" else "parquet"
    return f"{folder}/{run.output_name(source.source_name, table.table_name)}.{ext}"


def check_entries(spark: SparkSession, job: JobSpec, tables_source, entries: Sequence[TableSpec]) -> None:
    """Raise before any data is read when an entry cannot be extracted."""
    from quarry.plans.validate import check_job_entries

    check_job_entries(spark, tables_source, job.source, job.tables, entries)
    check_source(job.source)
    if job.source.engine == "dataflow" and job.source.output_format != "parquet":
        raise SpecError("the distributed engine writes Parquet only", [BAD_FORMAT])


def write_extract(
    spark: SparkSession,
    df: DataFrame,
    source: SourceSpec,
    path: str,
    *,
    max_records_per_file: int | None = DEFAULT_MAX_RECORDS_PER_FILE,
) -> files.WriteResult:
    """Write an extract in the source's output format.

    A daily slice (``equal``) is a small part of its table spread over all
    of the table's files, so each scan task would write a file of a few
    rows.  It is rebalanced first: one shuffle of the slice only, which
    adaptive execution sizes to its advisory partition size, so the output
    gets files of that size.  Full, history and since extracts keep the
    scan's partitions, which are already sized.
    """
    if source.extract_type == "daily" and source.date_type == "equal":
        df = df.hint("rebalance")
    if source.output_format == "txt":
        return files.write_text(spark, df, path, sep=source.separator, bom=True, max_records_per_file=max_records_per_file)
    return files.write_parquet(spark, df, path, max_records_per_file=max_records_per_file)


def extract_table(
    spark: SparkSession,
    job: JobSpec,
    table_name: str,
    rundate: str,
    tables_source,
    *,
    datadir: str | None = None,
    order_key: str | Sequence[str] | None = None,
    max_records_per_file: int | None = DEFAULT_MAX_RECORDS_PER_FILE,
) -> RunResult:
    """Extract one entry, chosen by exact table name, for one run."""
    entry = job.entry(table_name)
    return extract_entries(
        spark, job, [entry], rundate, tables_source, datadir=datadir, order_key=order_key,
        max_records_per_file=max_records_per_file,
    )


def extract_run(
    spark: SparkSession,
    job: JobSpec,
    rundate: str,
    tables_source,
    *,
    datadir: str | None = None,
    max_records_per_file: int | None = DEFAULT_MAX_RECORDS_PER_FILE,
) -> RunResult:
    """Extract every entry of a specification into one run folder with one summary."""
    return extract_entries(
        spark, job, list(job.tables), rundate, tables_source, datadir=datadir,
        max_records_per_file=max_records_per_file,
    )


def extract_entries(
    spark: SparkSession,
    job: JobSpec,
    entries: Iterable[TableSpec],
    rundate: str,
    tables_source,
    *,
    datadir: str | None = None,
    order_key: str | Sequence[str] | None = None,
    max_records_per_file: int | None = DEFAULT_MAX_RECORDS_PER_FILE,
    concurrent_writes: int = 4,
    checked: bool = False,
) -> RunResult:
    """Extract ``entries`` of ``job`` for ``rundate``; the shared core of every job.

    ``checked`` entries have passed the checks of :func:`check_entries` before.
    A source on the distributed engine gets named all-string shards, any other
    typed Parquet or text.
    """
    from quarry.plans.sharded import write_shards

    entries = list(entries)
    run = RunContext.of(rundate)
    if not checked:
        check_entries(spark, job, tables_source, entries)
    source = job.source
    root = datadir or source.datadir
    if not root:
        raise SpecError("no output folder: the spec has no datadir and none was given")
    # Build every plan first: a select list or header that does not resolve
    # fails here, before anything is written.
    plans = []
    for t in entries:
        src = tables_source.table(spark, t.table_name, source.project, source.dataset)
        plans.append((t, extract_frame(spark, src, source, t, run, order_key=order_key)))
    folder = run_folder(root, source, run)

    def write(item: tuple[TableSpec, DataFrame]) -> OutputRecord:
        t, df = item
        if source.engine == "dataflow":
            return write_shards(spark, df, folder, run.output_name(source.source_name, t.table_name))
        path = output_path(folder, source, t, run)
        res = write_extract(spark, df, source, path, max_records_per_file=max_records_per_file)
        return OutputRecord(run.output_name(source.source_name, t.table_name), path, res.rows)

    # Outputs are independent, so their writes run as concurrent Spark jobs
    # (small tables then share the cluster instead of queueing).  Manifest
    # records follow in entry order, so the summary lists outputs as the
    # spec does; a failed write is raised after the others are recorded.
    names = [run.output_name(source.source_name, t.table_name) for t, _ in plans]
    # Table names that differ only in case share an output; those replace
    # one another in entry order, so they are written one at a time.
    workers = max(1, min(concurrent_writes, len(plans))) if len(set(names)) == len(names) else 1
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(write, p) for p in plans]
    outputs, failure = [], None
    for f in futures:
        try:
            outputs.append(f.result())
        except Exception as e:
            failure = failure or e
    for o in outputs:
        manifest.record_output(spark, folder, o.filename, o.row_count, o.path)
    summary = manifest.render_summary(spark, folder, run.summary_name(source.source_name))
    if failure is not None:
        raise failure
    return RunResult(run, folder, summary, tuple(outputs))


def read_output(spark: SparkSession, source: SourceSpec, path: str) -> DataFrame:
    """Read an output back in the format it was written in."""
    if source.output_format == "txt":
        return files.read_text(spark, path, sep=source.separator)
    return spark.read.parquet(path)
