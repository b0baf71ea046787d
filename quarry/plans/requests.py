"""From logged extraction requests to the runs to execute.

A scheduler logs every request it sends, retries and repeats included, with
the run argument as typed.  These jobs resolve each request into its run
context (cut-off, run id, folder and file names), set aside those that
cannot run, and reduce the rest to one extract per spec, table and run id.
All of it is column expressions, joins and one aggregation; the request log
is never gathered in one place.  :func:`run_planned` then executes a plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.runs import cutoff_of, folder_of, output_name_of, parse_run_ts, run_id_of, summary_of

REQUEST_COLUMNS = ["request_id", "valid", "cutoff", "run_id", "folder", "output_name", "summary", "load_date"]


def with_run_columns(requests: DataFrame) -> DataFrame:
    """Requests with ``run_ts``, ``cutoff`` and ``run_id`` derived from ``rundate``."""
    ts = parse_run_ts(F.col("rundate"))
    return (
        requests.withColumn("run_ts", ts)
        .withColumn("cutoff", cutoff_of(F.col("run_ts")))
        .withColumn("run_id", run_id_of(F.col("run_ts")))
    )


def output_names(requests: DataFrame, source_specs: DataFrame) -> DataFrame:
    """``request_id, output_name`` for every request; null for an unknown spec or bad run argument."""
    specs = source_specs.select("spec_id", "source_name")
    r = with_run_columns(requests).join(specs, "spec_id", "left")
    return r.select("request_id", output_name_of(F.col("source_name"), F.col("table_name"), F.col("run_id")).alias("output_name"))


def resolve_requests(requests: DataFrame, source_specs: DataFrame, table_specs: DataFrame) -> DataFrame:
    """Every request with its run context, its validity and, when invalid, the reason.

    A request is valid when its run argument parses, its spec exists and the
    spec has an entry whose table name equals the request's exactly.
    """
    specs = source_specs.select("spec_id", "source_name")
    entries = table_specs.select("spec_id", "table_name").distinct().withColumn("_has_entry", F.lit(True))
    r = (
        with_run_columns(requests)
        .join(specs, "spec_id", "left")
        .join(entries, ["spec_id", "table_name"], "left")
    )
    reason = (
        F.when(F.col("run_ts").isNull(), F.lit("bad_rundate"))
        .when(F.col("source_name").isNull(), F.lit("unknown_spec"))
        .when(F.col("_has_entry").isNull(), F.lit("unknown_table"))
    )
    valid = reason.isNull()

    def keep(c):
        return F.when(valid, c)

    return r.select(
        "request_id",
        "spec_id",
        "table_name",
        "rundate",
        "attempt",
        "requested_at",
        valid.alias("valid"),
        reason.alias("reason"),
        keep(F.col("cutoff")).alias("cutoff"),
        keep(F.col("run_id")).alias("run_id"),
        keep(folder_of(F.col("source_name"), F.col("run_id"))).alias("folder"),
        keep(output_name_of(F.col("source_name"), F.col("table_name"), F.col("run_id"))).alias("output_name"),
        keep(summary_of(F.col("source_name"), F.col("run_id"))).alias("summary"),
        F.col("rundate").alias("load_date"),
    )


def run_context(requests: DataFrame, source_specs: DataFrame, table_specs: DataFrame) -> DataFrame:
    """One row per request: validity, cut-off, run id, folder, output and summary names, stamp."""
    return resolve_requests(requests, source_specs, table_specs).select(*REQUEST_COLUMNS)


def quarantined_requests(requests: DataFrame, source_specs: DataFrame, table_specs: DataFrame) -> DataFrame:
    """The requests that cannot run, with the reason."""
    return resolve_requests(requests, source_specs, table_specs).where(~F.col("valid")).select(
        "request_id", "spec_id", "table_name", "rundate", "reason"
    )


def plan_runs(requests: DataFrame, source_specs: DataFrame, table_specs: DataFrame) -> DataFrame:
    """One extract per (spec, table, run id) from the valid requests.

    The latest request of a group (by ``requested_at``, then the larger
    ``request_id``) gives the run argument and names.  Map-side partial
    aggregation keeps the shuffle to one row per group and task.
    """
    ok = resolve_requests(requests, source_specs, table_specs).where(F.col("valid"))
    latest = F.struct("requested_at", "request_id")
    return ok.groupBy("spec_id", "table_name", "run_id").agg(
        F.count_distinct("request_id").alias("requests"),
        F.max("attempt").alias("last_attempt"),
        F.max_by(F.struct("rundate", "output_name", "folder"), latest).alias("_last"),
    ).select(
        "spec_id", "table_name", "run_id", "requests", "last_attempt",
        F.col("_last.rundate").alias("rundate"),
        F.col("_last.output_name").alias("output_name"),
        F.col("_last.folder").alias("folder"),
    )


@dataclass(frozen=True)
class PlannedRun:
    """One executed group of a plan: a spec, a run argument and its tables, with the outcome."""

    spec_id: int
    rundate: str
    tables: tuple[str, ...]
    result: object | None
    error: str | None


def run_planned(
    spark: SparkSession,
    plan: DataFrame,
    source_specs: DataFrame,
    table_specs: DataFrame,
    tables_source,
    *,
    datadir: str | None = None,
) -> list[PlannedRun]:
    """Execute the extracts of a plan (as :func:`plan_runs` gives), one run per spec and run argument.

    The plan's rows are the distinct extracts asked for, so they are few and
    come to the driver; each group's tables are extracted together into one
    run folder with one summary.  A group that fails (an invalid entry, a
    failed write) is reported with its error and the others still run.
    """
    from quarry.plans.jobs import extract_entries
    from quarry.spec import load_job_spec

    rows = plan.select("spec_id", "table_name", "rundate").distinct().collect()
    groups: dict[tuple[int, str], list[str]] = {}
    for r in rows:
        groups.setdefault((int(r["spec_id"]), r["rundate"]), []).append(r["table_name"])
    specs = {}
    done = []
    for (spec_id, rundate), tables in sorted(groups.items()):
        tables = sorted(tables)
        try:
            if spec_id not in specs:
                specs[spec_id] = load_job_spec(source_specs, table_specs, spec_id)
            job = specs[spec_id]
            entries = [job.entry(t) for t in tables]
            res = extract_entries(spark, job, entries, rundate, tables_source, datadir=datadir)
            done.append(PlannedRun(spec_id, rundate, tuple(tables), res, None))
        except Exception as e:  # reported per group; the other groups still run
            done.append(PlannedRun(spec_id, rundate, tuple(tables), None, f"{type(e).__name__}: {e}"))
    return done
