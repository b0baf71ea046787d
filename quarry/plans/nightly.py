"""One unattended run over every specification: extract, check, package, report.

All entries are checked before any data is read, and a refused entry does not
keep the others of its specification back.  Each specification works in a folder
of its own, so equal source names never meet, and on its own: if one fails, the
rest are delivered.  A run is packaged only if every output is as it was written
and agrees with its summary, and what is reported is read back from the package.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.plans import jobs
from quarry.plans.validate import validate_specs
from quarry.sinks import delivery
from quarry.spec import BAD_FORMAT, JobSpec, TableSpec, load_job_specs

log = logging.getLogger(__name__)

DELIVERED, REFUSED, FAILED = "delivered", "refused", "failed"
OUTCOME = (
    "spec_id bigint, position int, table_name string, status string, filename string, row_count bigint, "
    "string_columns bigint, reason string"
)


def refusals(spark: SparkSession, source_specs: DataFrame, table_specs: DataFrame, tables_source) -> dict[tuple[int, int], list[str]]:
    """Why each entry that cannot be delivered is refused, by specification and position."""
    checked = validate_specs(spark, source_specs, table_specs, tables_source).alias("v")
    sources = source_specs.select("spec_id", ((F.col("engine") == "dataflow") & (F.col("output_format") != "parquet")).alias("text_shards"))
    found = checked.join(sources, "spec_id", "left").where(~F.col("valid") | F.col("text_shards")).collect()
    return {(r["spec_id"], r["position"]): list(r["problems"]) or [BAD_FORMAT] for r in found}


def packaged_outputs(spark: SparkSession, archive: delivery.Archive, folder: str, source, filenames: list[str], work: str) -> dict[str, tuple[int, int]]:
    """Rows and string columns of each output, read from the package after unpacking it under ``work``."""
    delivery.unpack_volumes(spark, list(archive.volumes), work)
    ext = "txt" if source.output_format == "txt" else "parquet"
    found = {}
    for name in filenames:
        df = jobs.read_output(spark, source, f"{work}/{folder}/{name}.{ext}")
        found[name] = df.count(), sum(isinstance(f.dataType, StringType) for f in df.schema.fields)
    return found


def _deliver(spark: SparkSession, job: JobSpec, entries: list[TableSpec], rundate: str, tables_source, root: str) -> list[tuple]:
    """Extract, package and read back the entries of one specification."""
    run = jobs.extract_entries(spark, job, entries, rundate, tables_source, datadir=root, checked=True)
    folder = run.run.folder_name(job.source.source_name)
    archive = delivery.archive_run(spark, root, folder)
    found = packaged_outputs(spark, archive, folder, job.source, [o.filename for o in run.outputs], f"{root}/received")
    return [
        (e.spec_id, e.position, e.table_name, DELIVERED, o.filename, *found[o.filename], None) for e, o in zip(entries, run.outputs)
    ]


def deliver_all(
    spark: SparkSession, source_specs: DataFrame, table_specs: DataFrame, rundate: str, tables_source, *, datadir: str, concurrent_specs: int = 4,
) -> DataFrame:
    """Run every specification for ``rundate`` below ``datadir``; one row per table entry says what became of it.

    ``status`` is ``delivered``, ``refused`` (it did not pass the checks) or
    ``failed`` (its specification's run broke off and was not packaged), with
    the ``reason`` of the last two.
    """
    refused = refusals(spark, source_specs, table_specs, tables_source)
    specs = load_job_specs(source_specs, table_specs)

    def run(job: JobSpec) -> list[tuple]:
        entries = [e for e in job.tables if (e.spec_id, e.position) not in refused]
        if not entries:
            return []
        try:
            return _deliver(spark, job, entries, rundate, tables_source, f"{datadir}/spec_{job.source.spec_id}")
        except Exception as e:  # reported with its entries; the other specifications go on
            log.exception("specification %s was not delivered", job.source.spec_id)
            return [(x.spec_id, x.position, x.table_name, FAILED, None, None, None, str(e)) for x in entries]

    with ThreadPoolExecutor(max_workers=max(1, concurrent_specs)) as pool:
        outcomes = [row for rows in pool.map(run, specs) for row in rows]
    names = {(r["spec_id"], r["position"]): r["table_name"] for r in table_specs.select("spec_id", "position", "table_name").collect()}
    outcomes += [(*at, names[at], REFUSED, None, None, None, ", ".join(why)) for at, why in refused.items()]
    return spark.createDataFrame(outcomes, OUTCOME)
