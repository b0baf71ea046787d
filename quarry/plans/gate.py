"""Delivery gate: package a run only when its manifest agrees with its shards.

A run's summary file says how many rows each output holds; the shards in
the run folder say how many rows a reader will really find.  A lost shard,
an overwritten shard or a count taken from one shard only makes the two
disagree, and such a run must not leave for delivery.  This module reads
both sides from the run folder itself (the summary file as lines, every
shard file with its Parquet footer row count, zero-row shards included),
reconciles them with :func:`quarry.plans.manifests.reconcile`, and packages
the run with :func:`quarry.sinks.delivery.archive_run` only when every
output has status ``match``.

:func:`package_finished` does the same for many finished runs of any kind, by
the records made when their outputs were written; a damaged run never holds
back another.

The shard gate is meant for runs of the distributed engine, whose outputs are
named shards ``<OUT>-NNNNN-of-MMMMM.parquet`` (so a missing shard shows).
Outputs with no such shards (text files, typed Parquet part files) cannot be
checked this way; a run of them is not packaged.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.manifests import DeliveryBlocked, assert_deliverable, reconcile
from quarry.session import work_root
from quarry.sinks import delivery, fs, manifest

PARQUET = ".parquet"


def summary_lines(spark: SparkSession, datadir: str, folder_name: str, summary_name: str) -> DataFrame:
    """The run's summary file as ``line_id, summary_path, line_no, line``.

    ``summary_path`` is ``raw/<folder>/<summary>``, as summary lines are kept.
    The file holds one line per output of one run, so it is read whole as one
    value and split, which numbers its lines in file order; the line feed
    that ends the last line does not make an extra empty line.
    """
    path = f"{datadir}/raw/{folder_name}/{summary_name}"
    text = spark.read.text(path, wholetext=True)
    body = F.regexp_replace("value", r"\n\z", "")
    lines = text.select(F.posexplode(F.split(body, "\n")).alias("line_no", "line"))
    return lines.where(~((F.col("line_no") == 0) & (F.col("line") == ""))).select(
        F.col("line_no").cast("bigint").alias("line_id"),
        F.lit(f"raw/{folder_name}/{summary_name}").alias("summary_path"),
        F.col("line_no").cast("int").alias("line_no"),
        "line",
    )


def shard_listing(spark: SparkSession, datadir: str, folder_name: str) -> DataFrame:
    """Every file of the run's Parquet outputs as a listing with footer row counts.

    Columns ``bucket, blob_name, footer_rows, generation``, with
    ``blob_name`` ``raw/<folder>/<OUT>/<file>`` for output folder
    ``<OUT>.parquet``.  Files come from the file system's listing, so a shard
    with no rows is listed too; row counts come from one scan of all the
    outputs that decodes no column (Parquet answers from its row groups).
    A file whose count cannot be matched gets a null count and so never
    passes as complete.
    """
    raw = f"{datadir}/raw/{folder_name}"
    outputs = [n for n in fs.list_names(spark, raw) if n.endswith(PARQUET) and not n.startswith(("_", "."))]
    listed = [
        (out[: -len(PARQUET)], name)
        for out in outputs
        for name in fs.list_names(spark, f"{raw}/{out}")
        if not name.startswith(("_", "."))
    ]
    files = spark.createDataFrame(listed, "output string, file_name string")
    if outputs:
        path = F.col("_metadata.file_path")
        counted = (
            spark.read.parquet(*[f"{raw}/{o}" for o in outputs])
            .select(
                F.regexp_extract(path, r"/([^/]+)\.parquet/[^/]+\z", 1).alias("output"),
                F.col("_metadata.file_name").alias("file_name"),
            )
            .groupBy("output", "file_name")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        files = files.join(counted, ["output", "file_name"], "left")
        # A file the scan returned no row for holds none.
        rows = F.coalesce(F.col("rows"), F.when(F.col("file_name").endswith(PARQUET), F.lit(0)))
    else:
        rows = F.lit(None)
    return files.select(
        F.lit(datadir).alias("bucket"),
        F.concat_ws("/", F.lit("raw"), F.lit(folder_name), "output", "file_name").alias("blob_name"),
        rows.cast("bigint").alias("footer_rows"),
        F.lit(0).cast("bigint").alias("generation"),
    )


def reconcile_run(spark: SparkSession, datadir: str, folder_name: str, summary_name: str) -> DataFrame:
    """Per output of the run: ``run_folder, output_name, manifest_count, written_count, status``."""
    return reconcile(
        summary_lines(spark, datadir, folder_name, summary_name), shard_listing(spark, datadir, folder_name)
    )


@dataclass(frozen=True)
class GateResult:
    reconciliation: DataFrame
    archive: delivery.Archive | None
    refusal: str | None


def package_if_reconciled(
    spark: SparkSession, datadir: str, folder_name: str, summary_name: str, **archive_options
) -> GateResult:
    """Package ``raw/<folder>`` into ``outbound/`` only when every output reconciles as ``match``.

    A run with any other status (or with no reconciled output) is not
    packaged; the result says why.  The reconciliation is kept on storage
    first, so the decision and the rows returned come from the same state of
    the run folder.
    """
    work_root(spark)
    rec = reconcile_run(spark, datadir, folder_name, summary_name).checkpoint()
    try:
        assert_deliverable(rec, folder_name)
    except DeliveryBlocked as e:
        return GateResult(rec, None, str(e))
    return GateResult(rec, delivery.archive_run(spark, datadir, folder_name, **archive_options), None)


@dataclass(frozen=True)
class FinishedRun:
    """A run that was asked to leave: the state of its outputs, and its package unless it was refused."""

    datadir: str
    folder_name: str
    outputs: list[manifest.OutputState]
    archive: delivery.Archive | None


def package_finished(spark: SparkSession, runs: list[tuple[str, str]], *, concurrent_runs: int = 4) -> list[FinishedRun]:
    """Package each run ``(datadir, folder name)`` whose outputs are all as they were written."""

    def package(run: tuple[str, str]) -> FinishedRun:
        datadir, folder = run
        outputs = manifest.check_run(spark, f"{datadir}/raw/{folder}")
        try:
            return FinishedRun(datadir, folder, outputs, delivery.archive_run(spark, datadir, folder))
        except DeliveryBlocked:
            return FinishedRun(datadir, folder, outputs, None)

    with ThreadPoolExecutor(max_workers=max(1, concurrent_runs)) as pool:
        return list(pool.map(package, runs))
