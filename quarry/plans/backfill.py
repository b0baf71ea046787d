"""Backfill: the daily ``equal`` extract of one table for every day of a range.

Run day ``D`` delivers the rows whose date expression equals ``D - 1``.  Run
one extract per day and a 90-day backfill reads the source 90 times.  When
the select list works row by row (no aggregate, ``DISTINCT``, window, sort or
limit), each row's run is known from its own date.  Then the backfill is one
job: a single scan, every row stamped with its run's argument, and one write
partitioned by run id.  Each run's piece is then moved into its own run
folder and gets its own manifest and summary, as if the runs had been made
one by one.  Otherwise, or in the dev environment, the runs are made one by
one.  Either way a single run can be repeated alone with
:func:`~quarry.plans.jobs.extract_table`.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.runs import RunContext
from quarry.operators.extract import STAMP, StampCollisionError, project_select_list
from quarry.plans.jobs import OutputRecord, RunResult, check_entries, extract_table, output_path, run_folder
from quarry.sinks import files, fs, manifest
from quarry.spec import STAMP_COLLISION, JobSpec, SpecError

_NOT_ROW_WISE = ("Aggregate", "Window", "Distinct", "Deduplicate", "Sort", "GlobalLimit", "LocalLimit", "Generate")
_DAY = "__quarry_day"
_RUN = "__quarry_run"
# Runs whose folders are finished at the same time.
METADATA_THREADS = 8


def is_row_wise(df: DataFrame) -> bool:
    """True when the analyzed plan maps each input row to at most one output row."""
    plan = df._jdf.queryExecution().analyzed().toString()
    for line in plan.splitlines():
        node = line.lstrip(" :+-").split(" ", 1)[0]
        if node in _NOT_ROW_WISE:
            return False
    return True


def run_days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def backfill_daily(
    spark: SparkSession,
    job: JobSpec,
    table_name: str,
    first_day: dt.date,
    last_day: dt.date,
    tables_source,
    *,
    run_time: str = "02:30:00.000000",
    datadir: str | None = None,
    max_records_per_file: int | None = 1_000_000,
) -> list[RunResult]:
    """One run per day from ``first_day`` to ``last_day``, with rundate ``<day>T<run_time>``."""
    return backfill_days(
        spark, job, table_name, run_days(first_day, last_day), tables_source,
        run_time=run_time, datadir=datadir, max_records_per_file=max_records_per_file,
    )


def backfill_days(
    spark: SparkSession,
    job: JobSpec,
    table_name: str,
    days: Sequence[dt.date],
    tables_source,
    *,
    run_time: str = "02:30:00.000000",
    datadir: str | None = None,
    max_records_per_file: int | None = 1_000_000,
) -> list[RunResult]:
    """One run for each of ``days`` (in any order, repeats run once), all read in one pass.

    Each run's output and manifest line replace those an earlier run of the
    same run id left, so a run repeated here ends as if it had run once.
    """
    source = job.source
    entry = job.entry(table_name)
    days = sorted(set(days))
    if not days:
        return []
    rundates = [f"{d.isoformat()}T{run_time}" for d in days]
    if source.extract_type != "daily" or source.date_type != "equal":
        raise SpecError("a backfill needs a daily extract with date_type equal")
    check_entries(spark, job, tables_source, [entry])
    root = datadir or source.datadir
    src = tables_source.table(spark, entry.table_name, source.project, source.dataset)
    runs = [RunContext.of(r) for r in rundates]

    day_expr = F.expr(entry.date_column)
    in_runs = F.col(_DAY).between(F.lit(runs[0].cutoff), F.lit(runs[-1].cutoff))
    if len(days) != (days[-1] - days[0]).days + 1:
        in_runs = in_runs & F.col(_DAY).isin(*[F.lit(r.cutoff) for r in runs])
    with_day = src.withColumn(_DAY, day_expr).where(in_runs)
    probe = project_select_list(spark, src, entry.columns_query, alias=entry.table_name)
    if source.dev or source.output_format != "parquet" or source.schema_mode != "typed" or not is_row_wise(probe):
        return [
            extract_table(spark, job, table_name, r, tables_source, datadir=root, max_records_per_file=max_records_per_file)
            for r in rundates
        ]
    if any(c.lower() == STAMP for c in probe.columns):
        raise StampCollisionError(f"the result already has a column {STAMP!r}", [STAMP_COLLISION])

    view = f"quarry_src_{uuid.uuid4().hex}"
    with_day.createOrReplaceTempView(view)
    alias = f"`{entry.table_name.replace('`', '``')}`"
    try:
        projected = spark.sql(f"SELECT {entry.columns_query}, {_DAY} FROM {view} AS {alias}")
    finally:
        spark.catalog.dropTempView(view)
    run_day = F.date_add(F.col(_DAY), 1)
    hhmmss = runs[0].run_id.split("_", 1)[1]
    stamped = projected.select(
        *[F.col(f"`{c}`") for c in probe.columns],
        F.concat(F.date_format(run_day, "yyyy-MM-dd"), F.lit(f"T{run_time}")).alias(STAMP),
        F.concat(F.date_format(run_day, "yyyyMMdd"), F.lit(f"_{hhmmss}")).alias(_RUN),
    )
    staged = fs.staging_path(f"{root}/raw", f"backfill-{entry.table_name}")
    # Every scan task holds rows of many runs and would write a small file
    # per run; rebalancing by run gives each run files of the advisory size
    # (adaptive execution splits a large run over several tasks).
    w = stamped.hint("rebalance", _RUN).write.mode("errorifexists").partitionBy(_RUN).option("compression", "snappy")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    w.parquet(staged)
    counts = {
        r[_RUN]: int(r["count"])
        for r in spark.read.parquet(staged).groupBy(_RUN).count().collect()
    }
    empty = stamped.drop(_RUN).limit(0)

    def finish(run: RunContext) -> RunResult:
        folder = run_folder(root, source, run)
        path = output_path(folder, source, entry, run)
        piece = f"{staged}/{_RUN}={run.run_id}"
        fs.mkdirs(spark, folder)
        if run.run_id in counts:
            fs.publish(spark, piece, path)
            rows = counts[run.run_id]
        else:
            rows = files.write_parquet(spark, empty, path).rows
        name = run.output_name(source.source_name, entry.table_name)
        manifest.record_output(spark, folder, name, rows, path)
        summary = manifest.render_summary(spark, folder, run.summary_name(source.source_name))
        return RunResult(run, folder, summary, (OutputRecord(name, path, rows),))

    # Runs touch only their own folders, so their renames and manifest files
    # (metadata calls, slow on object stores) go out in parallel.
    with ThreadPoolExecutor(max_workers=METADATA_THREADS) as pool:
        results = list(pool.map(finish, runs))
    fs.delete(spark, staged)
    return results
