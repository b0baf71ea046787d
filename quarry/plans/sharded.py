"""The distributed extract: all-string shards staged, delivered and counted.

For a source on the distributed engine the extract is conformed to the
declared all-string schema and written in parallel as Parquet shards of
bounded size, named ``<OUT>-NNNNN-of-MMMMM.parquet`` so a listing can tell
whether any is missing.  They are staged beside the output and moved into the
run's folder together.  The output is counted by adding up the shards' own row
counts, so the manifest agrees with what a reader will find.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.runs import RunContext
from quarry.operators.counts import shard_counts
from quarry.operators.extract import extract_frame
from quarry.plans.jobs import OutputRecord, RunResult, check_entries, run_folder
from quarry.sinks import files, fs, manifest
from quarry.spec import JobSpec, SpecError

DEFAULT_SHARD_ROWS = 1_000_000


# Shard renames (copies on object stores) issued at the same time.
RENAME_THREADS = 16


def write_shards(
    spark: SparkSession, df: DataFrame, folder: str, name: str, *, max_rows_per_shard: int = DEFAULT_SHARD_ROWS
) -> OutputRecord:
    """Write an all-string extract as shards of output ``name`` in ``folder``.

    Part files get their shard names inside the staging folder, which is then
    moved into place as a whole: each file is renamed once.
    """
    staging = fs.staging_path(folder, name)
    files.write_sharded_strings(spark, df, staging, max_rows_per_shard=max_rows_per_shard)
    parts = sorted(n for n in fs.list_names(spark, staging) if n.endswith(".parquet") and not n.startswith(("_", ".")))
    moves = [(f"{staging}/{p}", f"{staging}/{name}-{i:05d}-of-{len(parts):05d}.parquet") for i, p in enumerate(parts)]
    with ThreadPoolExecutor(max_workers=RENAME_THREADS) as pool:
        list(pool.map(lambda m: fs.rename(spark, *m), moves))
    out = f"{folder}/{name}.parquet"
    fs.publish(spark, staging, out)
    rows = int(shard_counts(spark, out).agg({"count": "sum"}).collect()[0][0] or 0)
    return OutputRecord(name, out, rows)


def extract_sharded(
    spark: SparkSession,
    job: JobSpec,
    table_name: str,
    rundate: str,
    tables_source,
    *,
    datadir: str | None = None,
    max_rows_per_shard: int = DEFAULT_SHARD_ROWS,
) -> RunResult:
    source = job.source
    if source.engine != "dataflow":
        raise SpecError("a sharded extract needs a source on the distributed engine")
    entry = job.entry(table_name)
    run = RunContext.of(rundate)
    check_entries(spark, job, tables_source, [entry])
    src = tables_source.table(spark, entry.table_name, source.project, source.dataset)
    df = extract_frame(spark, src, source, entry, run, schema_mode="string")
    folder = run_folder(datadir or source.datadir, source, run)
    output = write_shards(
        spark, df, folder, run.output_name(source.source_name, entry.table_name), max_rows_per_shard=max_rows_per_shard
    )
    manifest.record_output(spark, folder, output.filename, output.row_count, output.path)
    summary = manifest.render_summary(spark, folder, run.summary_name(source.source_name))
    return RunResult(run, folder, summary, (output,))
