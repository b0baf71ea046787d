"""Ready-to-run extract runs that write outputs, over a folder of tables.

Each function takes a session and the folder holding the source tables and
the specification tables, runs real extracts into a fresh output root under
the session's shared work folder (``spark.checkpoint.dir``), and returns
what was delivered, read back from storage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.functions.runs import RunContext
from quarry.operators.extract import extract_frame
from quarry.plans import jobs
from quarry.plans.backfill import backfill_daily
from quarry.plans.history import CurrentTable, HistoryTable
from quarry.session import new_work_dir
from quarry.sinks import delivery, files, fs, manifest
from quarry.sources.tables import FolderSource
from quarry.spec import JobSpec, SourceSpec, TableSpec, job_from_mapping, load_job_spec

RUN = "2024-02-15T02:30:00.000000"


def _job(spark: SparkSession, data_dir: str, spec_id: int) -> JobSpec:
    return load_job_spec(
        spark.read.parquet(f"{data_dir}/source_specs.parquet"), spark.read.parquet(f"{data_dir}/table_specs.parquet"), spec_id
    )


def _manifest_schema() -> StructType:
    return StructType([StructField("filename", StringType()), StructField("row_count", LongType())])


def _counts(spark: SparkSession, pairs) -> DataFrame:
    return spark.createDataFrame([(a, int(b)) for a, b in pairs], _manifest_schema())


def extract_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spec 101, table ``src_ledger``, run 2024-02-15 02:30: the written output read back."""
    job = _job(spark, data_dir, 101)
    res = jobs.extract_table(spark, job, "src_ledger", RUN, FolderSource(data_dir), datadir=new_work_dir(spark, "extract"))
    return spark.read.parquet(res.outputs[0].path)


def sink_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary file of the spec-101 ledger extract, one row per line."""
    job = _job(spark, data_dir, 101)
    res = jobs.extract_table(spark, job, "src_ledger", RUN, FolderSource(data_dir), datadir=new_work_dir(spark, "manifest"))
    return manifest.read_summary(spark, res.summary_path)


def extract_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of spec 101 for one run; the summary file read back."""
    job = _job(spark, data_dir, 101)
    res = jobs.extract_run(spark, job, RUN, FolderSource(data_dir), datadir=new_work_dir(spark, "run"))
    return manifest.read_summary(spark, res.summary_path).select("filename", "row_count")


def rerun_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two entries of spec 101, then the whole spec again for the same run (a retry)."""
    job = _job(spark, data_dir, 101)
    tables = FolderSource(data_dir)
    root = new_work_dir(spark, "rerun")
    first = [e for e in job.tables if e.table_name in ("src_ledger", "events")]
    jobs.extract_entries(spark, job, first, RUN, tables, datadir=root)
    res = jobs.extract_run(spark, job, RUN, tables, datadir=root)
    return manifest.read_summary(spark, res.summary_path).select("filename", "row_count")


def run_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two consecutive runs of spec 101's ledger entry, each in its own folder."""
    job = _job(spark, data_dir, 101)
    tables = FolderSource(data_dir)
    root = new_work_dir(spark, "layout")
    results = [
        jobs.extract_table(spark, job, "src_ledger", r, tables, datadir=root)
        for r in ("2024-02-15T02:30:00.000000", "2024-02-16T02:30:00.999999")
    ]
    parts = []
    for res in results:
        o = res.outputs[0]
        parts.append(
            spark.read.parquet(o.path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(res.run.run_id).alias("run_id"),
                F.lit(f"raw/{res.run.folder_name(job.source.source_name)}").alias("folder"),
                F.lit(o.path.rsplit("/", 1)[1]).alias("output"),
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def backfill_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily runs of spec 101's ledger entry from 2024-01-02 to 2024-04-01."""
    job = _job(spark, data_dir, 101)
    results = backfill_daily(
        spark, job, "src_ledger", dt.date(2024, 1, 2), dt.date(2024, 4, 1), FolderSource(data_dir),
        datadir=new_work_dir(spark, "backfill"),
    )
    rows = [
        (r.run.run_id, r.run.folder_name(job.source.source_name), r.outputs[0].filename, r.outputs[0].row_count)
        for r in results
    ]
    return spark.createDataFrame(rows, "run_id string, folder string, filename string, row_count bigint")


def _daily_job(source_name: str, table: str, columns_query: str, date_column: str) -> JobSpec:
    src = SourceSpec(
        spec_id=0, source_name=source_name, project="adhoc", dataset="adhoc", extract_type="daily", date_type="equal",
    )
    return JobSpec(src, (TableSpec(0, 1, table, columns_query, (), date_column),))


def _apply_daily_runs(spark: SparkSession, data_dir: str, table, first: dt.date, last: dt.date, name: str, columns: str):
    """Daily extracts of table ``name`` by its version time, for every run day, applied in run order to a stored table."""
    root = new_work_dir(spark, "upsert")
    job = _daily_job(name, name, columns, f"DATE({table.order})")
    runs = backfill_daily(spark, job, name, first, last, FolderSource(data_dir), datadir=root)
    table = replace(table, path=f"{root}/stored/{name}")
    table.apply_runs(spark, [(r.run.run_id, r.outputs[0].path) for r in runs])
    return table


def _ledger_runs(spark: SparkSession, data_dir: str, ties: tuple[str, ...] = ()) -> CurrentTable:
    return _apply_daily_runs(
        spark, data_dir, CurrentTable("", ("entry_id",), "loaded_at", ties), dt.date(2024, 1, 2), dt.date(2024, 5, 1),
        "src_ledger", "entry_id, account_code, amount, booked_at, loaded_at",
    )


_ACCOUNT_RUNS = dt.date(2024, 1, 2), dt.date(2024, 4, 1), "src_accounts", "account_code, account_name, status, updated_at"


def upsert_ledger_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ledger by entry after daily runs 2024-01-02..2024-05-01 on ``DATE(loaded_at)``.

    Each run's extract is applied to the current table in run order; an
    entry keeps the delivered version with the latest ``loaded_at``, stamped
    with the run that delivered it.
    """
    return _ledger_runs(spark, data_dir).read(spark)


def upsert_ledger_runs_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored current ledger's state right after each daily run: its rows, and those that the run delivered."""
    states = _ledger_runs(spark, data_dir).states(spark)
    return spark.createDataFrame(states, "run_id string, row_count bigint, run_rows bigint")


def withdraw_ledger_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored current ledger after the runs made on Mondays were taken back out."""
    table = _ledger_runs(spark, data_dir, ties=("amount", "booked_at", "account_code"))
    mondays = [r for r in table.applied_runs(spark) if dt.datetime.strptime(r[:8], "%Y%m%d").weekday() == 0]
    table.withdraw_runs(spark, mondays)
    return table.read(spark)


def merge_run_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accounts after daily runs 2024-01-02..2024-04-01 on ``DATE(updated_at)``, applied in run order."""
    return _apply_daily_runs(spark, data_dir, CurrentTable("", ("account_code",), "updated_at"), *_ACCOUNT_RUNS).read(spark)


def keep_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account version that the same runs delivered, with the time span in which it held."""
    return _apply_daily_runs(spark, data_dir, HistoryTable("", ("account_code",), "updated_at"), *_ACCOUNT_RUNS).read(spark)


_LATE_FIRST, _LATE_LAST = dt.date(2024, 1, 2), dt.date(2024, 4, 1)


def _missed_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.plans.history import late_rows

    src = spark.read.parquet(f"{data_dir}/src_ledger.parquet")
    return late_rows(
        src, "DATE(booked_at)", "loaded_at", _LATE_FIRST, _LATE_LAST,
        columns=["entry_id", "account_code", "booked_at", "loaded_at"],
    )


def _rerun_missed_ledger_runs(spark: SparkSession, data_dir: str, missed: DataFrame):
    from quarry.plans.history import rerun_missed

    job = _job(spark, data_dir, 101)
    root = new_work_dir(spark, "recapture")
    return job, rerun_missed(spark, job, "src_ledger", missed, FolderSource(data_dir), datadir=root)


def recapture_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows spec 101's daily runs 2024-01-02..2024-04-01 missed because they arrived late.

    A row reaches the warehouse at ``loaded_at``; the run of the day after
    its booking day extracts that day at 02:30, so a row loaded later is
    missed.  Each run id that missed a row is run again once, which replaces
    its output with one holding the late rows.
    """
    missed = _missed_ledger_rows(spark, data_dir)
    _rerun_missed_ledger_runs(spark, data_dir, missed)
    return missed


def rerun_missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest line of every run repeated to take in late ledger rows.

    The runs are those :func:`recapture_late_rows` finds; each is repeated
    once, and its output and manifest line replace the first ones.
    """
    job, results = _rerun_missed_ledger_runs(spark, data_dir, _missed_ledger_rows(spark, data_dir))
    rows = [(r.run.run_id, r.outputs[0].filename, r.outputs[0].row_count) for r in results]
    return spark.createDataFrame(rows, "run_id string, filename string, row_count bigint")


def _adhoc_job(source_name: str, table: str, columns_query: str, **settings) -> JobSpec:
    src = SourceSpec(spec_id=0, source_name=source_name, project="adhoc", dataset="adhoc", **settings)
    return JobSpec(src, (TableSpec(0, 1, table, columns_query, (), settings.get("date_column")),))


def count_extracted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The since-extract of the ledger, written as LEDGERHUB_SRC_LEDGER_<run>, counted on the write."""
    src = SourceSpec(
        spec_id=0, source_name="LEDGERHUB", project="adhoc", dataset="adhoc",
        extract_type="daily", date_type="bigger_equal",
    )
    job = JobSpec(src, (TableSpec(0, 1, "src_ledger", "entry_id, booked_at", (), "DATE(booked_at)"),))
    res = jobs.extract_table(spark, job, "src_ledger", RUN, FolderSource(data_dir), datadir=new_work_dir(spark, "count"))
    return _counts(spark, [(o.filename, o.row_count) for o in res.outputs])


def dev_limit_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dev daily extract: at most 100 arbitrary rows of the cut-off day, written and counted."""
    src = SourceSpec(
        spec_id=0, source_name="Dev", project="adhoc", dataset="adhoc",
        environment="dev", extract_type="daily", date_type="equal",
    )
    job = JobSpec(src, (TableSpec(0, 1, "src_ledger", "entry_id, account_code, amount, booked_at", (), "DATE(booked_at)"),))
    res = jobs.extract_table(spark, job, "src_ledger", RUN, FolderSource(data_dir), datadir=new_work_dir(spark, "dev"))
    return spark.read.parquet(res.outputs[0].path)


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full stamped ledger written twice as typed Snappy Parquet; the second write replaces the first."""
    tables = FolderSource(data_dir)
    src = SourceSpec(spec_id=0, source_name="Shop", project="adhoc", dataset="adhoc")
    entry = TableSpec(0, 1, "src_ledger", "*")
    run = RunContext.of(RUN)
    path = f"{new_work_dir(spark, 'parquet')}/raw/{run.folder_name('Shop')}/{run.output_name('Shop', 'src_ledger')}.parquet"
    for _ in range(2):
        df = extract_frame(spark, tables.table(spark, "src_ledger"), src, entry, run)
        files.write_parquet(spark, df, path)
    return spark.read.parquet(path)


def _accounts_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = FolderSource(data_dir)
    cols = ("account_code", "country_code", "credit_limit", "opened_on", "updated_at")
    src = SourceSpec(spec_id=0, source_name="Acct", project="adhoc", dataset="adhoc", engine="dataflow")
    entry = TableSpec(0, 1, "src_accounts", ", ".join(cols), cols)
    return extract_frame(spark, tables.table(spark, "src_accounts"), src, entry, RunContext.of(RUN))


def sink_parquet_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """All accounts as all-string Parquet shards of at most 5,000 rows, read back."""
    path = f"{new_work_dir(spark, 'sharded')}/ACCT_SRC_ACCOUNTS_20240215_023000"
    files.write_sharded_strings(spark, _accounts_strings(spark, data_dir), path, max_rows_per_shard=5000)
    return spark.read.parquet(path)


def count_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the sharded accounts output, added up from each shard's own count."""
    from quarry.operators.counts import written_row_count

    name = "ACCT_SRC_ACCOUNTS_20240215_023000"
    path = f"{new_work_dir(spark, 'written')}/{name}"
    files.write_sharded_strings(spark, _accounts_strings(spark, data_dir), path, max_rows_per_shard=5000)
    return written_row_count(spark, path, name)


def sink_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` written as tab-separated text and parsed back by the same dialect."""
    df = extract_select_text(spark, data_dir, "documents", "doc_id, text, lang")
    path = f"{new_work_dir(spark, 'text')}/DOCS_DOCUMENTS_20240215_023000.txt"
    files.write_text(spark, df, path, sep="\t", bom=True)
    return files.read_text(spark, path, sep="\t")


def extract_select_text(spark: SparkSession, data_dir: str, table: str, columns_query: str) -> DataFrame:
    tables = FolderSource(data_dir)
    src = SourceSpec(spec_id=0, source_name="adhoc", project="adhoc", dataset="adhoc", output_format="txt")
    return extract_frame(spark, tables.table(spark, table), src, TableSpec(0, 1, table, columns_query), RunContext.of(RUN))


def sink_text_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """``nation`` as text with a byte-order mark; rows read back with their file's first bytes."""
    df = extract_select_text(spark, data_dir, "nation", "*")
    path = f"{new_work_dir(spark, 'bom')}/NATION_20240215_023000.txt"
    files.write_text(spark, df, path, sep="\t", bom=True)
    rows = files.read_text(spark, path, sep="\t").withColumn("_file", F.col("_metadata.file_path"))
    heads = files.first_bytes(spark, path, 3)
    return rows.join(heads, rows["_file"] == heads["path"], "left").select(
        "n_nationkey", "n_name", "n_regionkey", "load_date", "first_bytes"
    )


def extract_text_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spec 102's ledger entry as text with mark and header, parsed back as text fields."""
    job = _job(spark, data_dir, 102)
    res = jobs.extract_table(spark, job, "src_ledger", RUN, FolderSource(data_dir), datadir=new_work_dir(spark, "txt"))
    return files.read_text(spark, res.outputs[0].path, sep=job.source.separator)


def read_text_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spec 102's text output read back into declared types, by header name.

    One pass over the text stores the typed rows and, beside them, a
    quarantine of the rows where a field fails its type.
    """
    from quarry.sources.text import load_typed_text, stored_rows

    job = _job(spark, data_dir, 102)
    root = new_work_dir(spark, "typed")
    res = jobs.extract_table(spark, job, "src_ledger", RUN, FolderSource(data_dir), datadir=root)
    rows, _quarantined = load_typed_text(
        spark, res.outputs[0].path,
        "entry_id bigint, memo string, amount decimal(18,2), booked_at timestamp_ntz, load_date string",
        f"{root}/readback/rows", f"{root}/readback/quarantine", sep=job.source.separator,
    )
    return stored_rows(spark, rows.path)


def extract_sharded_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spec 103's ledger entry through staged all-string shards delivered into the run folder."""
    from quarry.plans.sharded import extract_sharded

    job = _job(spark, data_dir, 103)
    res = extract_sharded(spark, job, "src_ledger", RUN, FolderSource(data_dir), datadir=new_work_dir(spark, "shards"))
    return spark.read.parquet(res.outputs[0].path)


def package_reconciled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spec 103's sharded ledger run, packaged only if its manifest agrees with its shards.

    Per output of the run: the manifest count, the rows its shards hold,
    the reconciliation status, and whether the run was packaged.
    """
    from quarry.plans.gate import package_if_reconciled
    from quarry.plans.sharded import extract_sharded

    job = _job(spark, data_dir, 103)
    root = new_work_dir(spark, "gate")
    res = extract_sharded(spark, job, "src_ledger", RUN, FolderSource(data_dir), datadir=root)
    folder = res.run.folder_name(job.source.source_name)
    gate = package_if_reconciled(spark, root, folder, res.run.summary_name(job.source.source_name))
    return gate.reconciliation.withColumn("packaged", F.lit(gate.archive is not None))


def deliver_compressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spec 106's accounts entry in full as comma-separated text, delivered gzip-compressed to outbound/.

    The job sets mode, format and separator itself, whatever the specification has.
    """
    job = _job(spark, data_dir, 106)
    job = replace(job, source=replace(job.source, extract_type="full", output_format="txt", separator=","))
    root = new_work_dir(spark, "deliver")
    res = jobs.extract_table(spark, job, "src_accounts", RUN, FolderSource(data_dir), datadir=root)
    folder = res.run.folder_name(job.source.source_name)
    outputs = [(o.filename, job.source.output_format, job.source.separator) for o in res.outputs]
    out = delivery.deliver_compressed(spark, root, folder, outputs, res.run.summary_name(job.source.source_name))
    return files.read_text(spark, f"{out}/{res.outputs[0].filename}.txt", sep=job.source.separator)


def deliver_all_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly run of 2024-01-16 over every specification: what became of each table entry."""
    from quarry.plans.nightly import deliver_all

    specs, entries = (spark.read.parquet(f"{data_dir}/{t}_specs.parquet") for t in ("source", "table"))
    done = deliver_all(
        spark, specs, entries, "2024-01-16T02:30:00.000000", FolderSource(data_dir), datadir=new_work_dir(spark, "nightly"),
    )
    return done.drop("reason")


def archive_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spec 101's ledger run packed into tar.gz volumes, unpacked, and its output read back."""
    job = _job(spark, data_dir, 101)
    root = new_work_dir(spark, "archive")
    res = jobs.extract_table(spark, job, "src_ledger", RUN, FolderSource(data_dir), datadir=root)
    folder = res.run.folder_name(job.source.source_name)
    arch = delivery.archive_run(spark, root, folder, volume_bytes=64 * 1024)
    dest = new_work_dir(spark, "unpacked")
    delivery.unpack_volumes(spark, list(arch.volumes), dest)
    return spark.read.parquet(f"{dest}/{folder}/{res.outputs[0].filename}.parquet")


def package_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spec 101's whole run archived to outbound/; per item, the rows or lines read from the unpacked copy."""
    job = _job(spark, data_dir, 101)
    root = new_work_dir(spark, "package")
    res = jobs.extract_run(spark, job, RUN, FolderSource(data_dir), datadir=root)
    folder = res.run.folder_name(job.source.source_name)
    arch = delivery.archive_run(spark, root, folder)
    dest = new_work_dir(spark, "unpacked")
    delivery.unpack_volumes(spark, list(arch.volumes), dest)
    parts = [
        spark.read.parquet(f"{dest}/{folder}/{o.filename}.parquet").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(o.filename).alias("item"), "row_count")
        for o in res.outputs
    ]
    summary = res.run.summary_name(job.source.source_name)
    parts.append(
        spark.read.option("lineSep", "\n").text(f"{dest}/{folder}/{summary}")
        .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(summary).alias("item"), "row_count")
    )
    return reduce(DataFrame.unionByName, parts)


# --- the same results stated in plain SQL (DuckDB dialect) -------------------

_LEDGER_DAY = "CAST(booked_at AS DATE) = DATE '2024-02-14'"
_STAMP = "'2024-02-15T02:30:00.000000'"

EXTRACT_TABLE_SQL = f"""
SELECT CAST(entry_id AS VARCHAR) AS entry_id, account_code, amount, booked_at, {_STAMP} AS load_date
FROM src_ledger WHERE {_LEDGER_DAY}
"""

ARCHIVE_RUN_SQL = EXTRACT_TABLE_SQL

SINK_MANIFEST_SQL = f"""
SELECT 'SHOP_SRC_LEDGER_20240215_023000|' || count(*) AS line, 'SHOP_SRC_LEDGER_20240215_023000' AS filename,
       count(*) AS row_count
FROM src_ledger WHERE {_LEDGER_DAY}
"""

SPEC_101_COUNTS_SQL = f"""
SELECT 'SHOP_SRC_LEDGER_20240215_023000' AS filename, (SELECT count(*) FROM src_ledger WHERE {_LEDGER_DAY}) AS row_count
UNION ALL
SELECT 'SHOP_EVENTS_20240215_023000', (SELECT count(*) FROM events WHERE CAST(ts AS DATE) = DATE '2024-02-14')
UNION ALL
SELECT 'SHOP_SRC_ACCOUNTS_20240215_023000',
       (SELECT count(*) FROM src_accounts WHERE CAST(updated_at AS DATE) = DATE '2024-02-14')
"""

EXTRACT_RUN_SQL = SPEC_101_COUNTS_SQL
RERUN_EXTRACT_SQL = SPEC_101_COUNTS_SQL

PACKAGE_RUN_SQL = f"""
SELECT filename AS item, row_count FROM ({SPEC_101_COUNTS_SQL})
UNION ALL SELECT 'SUMMARY_SHOP_20240215_023000.txt', 3
"""

RUN_LAYOUT_SQL = """
SELECT '20240215_023000' AS run_id, 'raw/Shop_20240215_023000' AS folder,
       'SHOP_SRC_LEDGER_20240215_023000.parquet' AS output,
       (SELECT count(*) FROM src_ledger WHERE CAST(booked_at AS DATE) = DATE '2024-02-14') AS row_count
UNION ALL
SELECT '20240216_023000', 'raw/Shop_20240216_023000', 'SHOP_SRC_LEDGER_20240216_023000.parquet',
       (SELECT count(*) FROM src_ledger WHERE CAST(booked_at AS DATE) = DATE '2024-02-15')
"""

BACKFILL_DAILY_RUNS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-01-02', DATE '2024-04-01', INTERVAL 1 DAY) t(d))
SELECT strftime(day, '%Y%m%d') || '_023000' AS run_id, 'Shop_' || strftime(day, '%Y%m%d') || '_023000' AS folder,
       'SHOP_SRC_LEDGER_' || strftime(day, '%Y%m%d') || '_023000' AS filename,
       (SELECT count(*) FROM src_ledger WHERE CAST(booked_at AS DATE) = day - 1) AS row_count
FROM days
"""

COUNT_EXTRACTED_SQL = """
SELECT 'LEDGERHUB_SRC_LEDGER_20240215_023000' AS filename, count(*) AS row_count
FROM src_ledger WHERE CAST(booked_at AS DATE) >= DATE '2024-02-14'
"""

COUNT_WRITTEN_SQL = "SELECT 'ACCT_SRC_ACCOUNTS_20240215_023000' AS filename, count(*) AS row_count FROM src_accounts"

SINK_TEXT_SQL = f"""
SELECT CAST(doc_id AS VARCHAR) AS doc_id, NULLIF(text, '') AS text, NULLIF(lang, '') AS lang, {_STAMP} AS load_date
FROM documents
"""

SINK_TEXT_BOM_SQL = f"""
SELECT CAST(n_nationkey AS VARCHAR) AS n_nationkey, NULLIF(n_name, '') AS n_name,
       CAST(n_regionkey AS VARCHAR) AS n_regionkey, {_STAMP} AS load_date, 'EFBBBF' AS first_bytes
FROM nation
"""

EXTRACT_TEXT_FILE_SQL = f"""
SELECT CAST(entry_id AS VARCHAR) AS entry_id, NULLIF(memo, '') AS memo, CAST(amount AS VARCHAR) AS amount,
       strftime(booked_at, '%Y-%m-%d %H:%M:%S.%f') AS booked_at, {_STAMP} AS load_date
FROM src_ledger WHERE booked_day = DATE '2024-02-14'
"""

READ_TEXT_OUTPUT_SQL = f"""
SELECT entry_id, NULLIF(memo, '') AS memo, amount, booked_at, {_STAMP} AS load_date
FROM src_ledger WHERE booked_day = DATE '2024-02-14'
"""

EXTRACT_SHARDED_STRINGS_SQL = f"""
SELECT CAST(entry_id AS VARCHAR) AS id, account_code AS acct, CAST(amount AS VARCHAR) AS amount,
       CAST(loaded_at AS VARCHAR) AS loaded_at, {_STAMP} AS load_date
FROM src_ledger WHERE CAST(loaded_at AS DATE) >= DATE '2024-02-14'
"""

PACKAGE_RECONCILED_RUN_SQL = """
SELECT 'LEDGERHUB_20240215_023000' AS run_folder, 'LEDGERHUB_SRC_LEDGER_20240215_023000' AS output_name,
       count(*) AS manifest_count, count(*) AS written_count, 'match' AS status, true AS packaged
FROM src_ledger WHERE CAST(loaded_at AS DATE) >= DATE '2024-02-14'
"""

DELIVER_COMPRESSED_SQL = f"""
SELECT NULLIF(account_code, '') AS account_code, NULLIF(trim(account_name, ' '), '') AS account_name,
       NULLIF(country_code, '') AS country_code, CAST(opened_on AS VARCHAR) AS opened_on, {_STAMP} AS load_date
FROM src_accounts
"""

RECAPTURE_LATE_ROWS_SQL = """
SELECT entry_id, account_code, booked_at, loaded_at,
       strftime(CAST(booked_at AS DATE) + 1, '%Y%m%d') || '_023000' AS missed_run_id
FROM src_ledger
WHERE CAST(booked_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  AND loaded_at > CAST(CAST(booked_at AS DATE) + 1 AS TIMESTAMP) + INTERVAL 2 HOUR + INTERVAL 30 MINUTE
"""

RERUN_MISSED_RUNS_SQL = f"""
WITH missed AS (
  SELECT DISTINCT CAST(booked_at AS DATE) AS day FROM ({RECAPTURE_LATE_ROWS_SQL})
)
SELECT strftime(day + 1, '%Y%m%d') || '_023000' AS run_id,
       'SHOP_SRC_LEDGER_' || strftime(day + 1, '%Y%m%d') || '_023000' AS filename,
       (SELECT count(*) FROM src_ledger WHERE CAST(booked_at AS DATE) = day) AS row_count
FROM missed
"""

# The latest version per key; versions tied on the version time are told
# apart by their other columns taken by name, greatest first, nulls lowest.
UPSERT_LEDGER_CURRENT_SQL = """
WITH delivered AS (
  SELECT DISTINCT entry_id, account_code, amount, booked_at, loaded_at,
         strftime(CAST(loaded_at AS DATE) + 1, '%Y-%m-%d') || 'T02:30:00.000000' AS load_date
  FROM src_ledger WHERE CAST(loaded_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-04-30'
)
SELECT entry_id, account_code, amount, booked_at, loaded_at, load_date FROM (
  SELECT *, row_number() OVER (
    PARTITION BY entry_id
    ORDER BY loaded_at DESC, account_code DESC NULLS LAST, amount DESC NULLS LAST,
             booked_at DESC NULLS LAST, load_date DESC NULLS LAST) AS rn
  FROM delivered)
WHERE rn = 1
"""

MERGE_RUN_SNAPSHOTS_SQL = """
WITH delivered AS (
  SELECT DISTINCT account_code, account_name, status, updated_at,
         strftime(CAST(updated_at AS DATE) + 1, '%Y-%m-%d') || 'T02:30:00.000000' AS load_date
  FROM src_accounts WHERE CAST(updated_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
)
SELECT account_code, account_name, status, updated_at, load_date FROM (
  SELECT *, row_number() OVER (
    PARTITION BY account_code
    ORDER BY updated_at DESC, account_name DESC NULLS LAST, load_date DESC NULLS LAST,
             status DESC NULLS LAST) AS rn
  FROM delivered)
WHERE rn = 1
"""

# After each run: the keys delivered so far, and those that the run delivered.
# A run's rows are loaded on one day, so they are later than all earlier runs'.
UPSERT_LEDGER_RUNS_IN_ORDER_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-01-02', DATE '2024-05-01', INTERVAL 1 DAY) t(d)),
delivered AS (
  SELECT DISTINCT entry_id, CAST(loaded_at AS DATE) + 1 AS day FROM src_ledger
  WHERE CAST(loaded_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-04-30'),
first_seen AS (SELECT entry_id, min(day) AS day FROM delivered GROUP BY entry_id)
SELECT strftime(day, '%Y%m%d') || '_023000' AS run_id,
       (SELECT count(*) FROM first_seen f WHERE f.day <= days.day) AS row_count,
       (SELECT count(*) FROM delivered d WHERE d.day = days.day) AS run_rows
FROM days
"""

WITHDRAW_LEDGER_RUNS_SQL = """
WITH delivered AS (
  SELECT DISTINCT entry_id, account_code, amount, booked_at, loaded_at,
         strftime(CAST(loaded_at AS DATE) + 1, '%Y-%m-%d') || 'T02:30:00.000000' AS load_date
  FROM src_ledger
  WHERE CAST(loaded_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-04-30' AND dayofweek(CAST(loaded_at AS DATE) + 1) <> 1
)
SELECT entry_id, account_code, amount, booked_at, loaded_at, load_date FROM (
  SELECT *, row_number() OVER (
    PARTITION BY entry_id
    ORDER BY loaded_at DESC, amount DESC NULLS LAST, booked_at DESC NULLS LAST, account_code DESC NULLS LAST) AS rn
  FROM delivered)
WHERE rn = 1
"""

KEEP_ACCOUNT_HISTORY_SQL = """
WITH delivered AS (
  SELECT DISTINCT account_code, account_name, status, updated_at FROM src_accounts
  WHERE CAST(updated_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31')
SELECT account_code, account_name, status, updated_at AS valid_from,
       (SELECT min(l.updated_at) FROM delivered l WHERE l.account_code = d.account_code AND l.updated_at > d.updated_at) AS valid_to,
       strftime(CAST(updated_at AS DATE) + 1, '%Y-%m-%d') || 'T02:30:00.000000' AS load_date
FROM delivered d
"""

SINK_PARQUET_SQL = f"SELECT *, {_STAMP} AS load_date FROM src_ledger"


# A specification as a configuration file would give it.
CRM_MAPPING = {
    "environment": "prod",
    "source": {
        "name": "Crm", "project": "wh", "dataset": "mart", "extract_date": "2024-01-10",
        "extract_type": "daily", "date_type": "bigger_equal",
    },
    "output": {"format": "parquet", "engine": "local"},
    "tables": [
        {
            "name": table, "columns_query": f"account_code, {changed} changed_at",
            "header": ["account_code", "changed_at"], "date_column": f"DATE({changed})",
        }
        for table, changed in (("src_ledger", "loaded_at"), ("src_accounts", "updated_at"))
    ],
}


def run_from_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes since the day before the run, of both tables of a specification given as a mapping."""
    spec = job_from_mapping(CRM_MAPPING)
    res = jobs.extract_run(spark, spec, RUN, FolderSource(data_dir), datadir=new_work_dir(spark, "mapping"))
    outputs = [spark.read.parquet(o.path).select(F.lit(o.filename).alias("filename"), "*") for o in res.outputs]
    return reduce(DataFrame.unionByName, outputs)


RUN_FROM_MAPPING_SQL = """
SELECT 'CRM_SRC_LEDGER_20240215_023000' AS filename, account_code, loaded_at AS changed_at,
       '2024-02-15T02:30:00.000000' AS load_date
FROM src_ledger WHERE CAST(loaded_at AS DATE) >= DATE '2024-02-14'
UNION ALL
SELECT 'CRM_SRC_ACCOUNTS_20240215_023000', account_code, updated_at, '2024-02-15T02:30:00.000000'
FROM src_accounts WHERE CAST(updated_at AS DATE) >= DATE '2024-02-14'
"""


# Account statements: running columns that the entry's select list names.
STATEMENT_MAPPING = {
    "source": {"name": "Statements", "project": "wh", "dataset": "mart", "extract_type": "full"},
    "tables": [
        {
            "name": "src_ledger",
            "columns_query": "entry_id, account_code, booked_at, amount, balance, week_total, week_max",
            "running": {
                "key": "account_code", "order": "booked_at", "days": 7,
                "totals": {"balance": ("sum", "amount")},
                "recent": {"week_total": ("sum", "amount"), "week_max": ("max", "amount")},
            },
        }
    ],
}


def extract_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger as account statements: each entry with its account's balance, and the last seven days' total and largest amount."""
    spec = job_from_mapping(STATEMENT_MAPPING)
    res = jobs.extract_run(spark, spec, RUN, FolderSource(data_dir), datadir=new_work_dir(spark, "statements"))
    return spark.read.parquet(res.outputs[0].path)


EXTRACT_RUNNING_BALANCE_SQL = """
SELECT entry_id, account_code, booked_at, amount, sum(amount) OVER upto AS balance,
       CASE WHEN booked_at IS NULL THEN sum(amount) OVER upto ELSE sum(amount) OVER week END AS week_total,
       CASE WHEN booked_at IS NULL THEN max(amount) OVER upto ELSE max(amount) OVER week END AS week_max,
       '2024-02-15T02:30:00.000000' AS load_date
FROM src_ledger
WINDOW upto AS (PARTITION BY account_code ORDER BY booked_at NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       week AS (PARTITION BY account_code, booked_at IS NULL ORDER BY booked_at RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND CURRENT ROW)
"""


# Each ledger entry with the account's name and status as they were when it was booked.
LEDGER_WITH_ACCOUNTS_MAPPING = {
    "source": {"name": "Accounts", "project": "wh", "dataset": "mart", "extract_type": "full"},
    "tables": [
        {
            "name": "src_ledger",
            "columns_query": "entry_id, account_code, amount, booked_at, account_name, status, valid_from",
            "versions": {
                "table": "src_accounts", "key": "account_code", "order": "booked_at", "since": "updated_at",
                "values": {"account_name": "account_name", "status": "status", "valid_from": "updated_at"},
            },
        }
    ],
}


def extract_ledger_with_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with the account version that held at each entry's booking time."""
    spec = job_from_mapping(LEDGER_WITH_ACCOUNTS_MAPPING)
    res = jobs.extract_run(spark, spec, RUN, FolderSource(data_dir), datadir=new_work_dir(spark, "ledger-accounts"))
    return spark.read.parquet(res.outputs[0].path)


EXTRACT_LEDGER_WITH_ACCOUNTS_SQL = """
WITH versions AS (
  SELECT account_code, account_name, status, updated_at FROM src_accounts WHERE updated_at IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY account_code, updated_at ORDER BY account_name DESC NULLS LAST, status DESC NULLS LAST) = 1)
SELECT l.entry_id, l.account_code, l.amount, l.booked_at, v.account_name, v.status, v.updated_at AS valid_from,
       '2024-02-15T02:30:00.000000' AS load_date
FROM src_ledger l ASOF LEFT JOIN versions v ON l.account_code = v.account_code AND l.booked_at >= v.updated_at
"""
