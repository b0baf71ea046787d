"""Checks on delivered runs: summary lines, shard listings and their agreement.

Summary files are kept as lines (``summary_path, line_no, line``) and object
storage as a listing of blobs with their Parquet footer row counts.  These
jobs parse the lines, recover the current manifest of each run, follow each
output's count from run to run, check each summary before packaging, count
each sharded output from its listing and reconcile the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import previous_within_key
from quarry.sinks.manifest import DeliveryBlocked

# A well-formed line: a name with no '|' or white space, one '|', ASCII digits.
# '\z' is the true end of the text (Java's '$' also matches before a final LF).
MANIFEST_LINE_PATTERN = r"^[^|\s]+\|[0-9]+\z"
# A data shard: <dir>/<OUT>/<OUT>-NNNNN-of-MMMMM.parquet
SHARD_PATTERN = r"^(.+)/([^/]+)/\2-([0-9]{5})-of-([0-9]{5})\.parquet\z"
# A run folder: <source>_<yyyyMMdd>_<HHmmss>
RUN_FOLDER_PATTERN = r"^(.+)_([0-9]{8}_[0-9]{6})\z"
MANIFEST_PATH_PATTERN = r"^raw/([^/]+)/([^/]+)\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every summary line with ``well_formed``, ``filename`` and ``row_count``."""
    ok = F.coalesce(F.col("line").rlike(MANIFEST_LINE_PATTERN), F.lit(False))
    parts = F.split(F.col("line"), r"\|", 2)
    return lines.select(
        "line_id",
        "summary_path",
        "line_no",
        ok.alias("well_formed"),
        F.when(ok, parts.getItem(0)).alias("filename"),
        F.when(ok, parts.getItem(1).try_cast("bigint")).alias("row_count"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: lines that are not ``name|count``, with their text."""
    ok = F.coalesce(F.col("line").rlike(MANIFEST_LINE_PATTERN), F.lit(False))
    return lines.where(~ok).select("line_id", "summary_path", "line_no", "line", "file_mtime")


def current_manifest(lines: DataFrame) -> DataFrame:
    """Per summary file and output, the count of its latest well-formed line."""
    good = parse_lines(lines).where("well_formed")
    return good.groupBy("summary_path", "filename").agg(
        F.max_by("row_count", "line_no").alias("row_count"),
        F.count(F.lit(1)).alias("lines"),
    )


def counts_by_run(lines: DataFrame) -> DataFrame:
    """``source, base, run_id, row_count``: each output's count in each of its runs."""
    cur = current_manifest(lines)
    folder = F.regexp_extract("summary_path", MANIFEST_PATH_PATTERN, 1)
    c = cur.withColumn("_folder", folder).where(F.col("summary_path").rlike(MANIFEST_PATH_PATTERN))
    c = c.where(F.col("_folder").rlike(RUN_FOLDER_PATTERN))
    c = c.withColumn("source", F.regexp_extract("_folder", RUN_FOLDER_PATTERN, 1)).withColumn(
        "run_id", F.regexp_extract("_folder", RUN_FOLDER_PATTERN, 2)
    )
    suffix = F.concat(F.lit("_"), F.col("run_id"))
    c = c.where(F.col("filename").endswith(suffix))
    c = c.withColumn("base", F.expr("substring(filename, 1, length(filename) - length(run_id) - 1)"))
    return c.groupBy("source", "base", "run_id").agg(F.max("row_count").alias("row_count"))


def manifest_count_history(lines: DataFrame) -> DataFrame:
    """Each output's count per run, with the previous run's count and the change."""
    per_run = counts_by_run(lines)
    # The previous run of an output, without sending an output's runs to one task.
    with_prev = previous_within_key(lines.sparkSession, per_run, ["source", "base"], "run_id", ["run_id", "row_count"])
    return with_prev.select(
        "source", "base", "run_id", "row_count", "prev_run_id", "prev_row_count",
        (F.col("row_count") - F.col("prev_row_count")).alias("change"),
    )


def undelivered_days(lines: DataFrame) -> DataFrame:
    """The stretches of days on which a known output is missing from all summary files.

    An output is expected from its own first run day to the last run day of
    any output of its source.  Each run day looks back to the one before it, so
    a long history is split over tasks (see ``previous_within_key``); what is
    left after an output's last run day comes from one small aggregate.
    """
    digits = F.col("run_id")
    day = F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2)).try_cast("date")
    key = ["source", "base"]
    days = counts_by_run(lines).select(*key, day.alias("day")).where("day IS NOT NULL").distinct()
    steps = previous_within_key(lines.sparkSession, days, key, "day", ["day"])
    inner = steps.select(*key, F.date_add("prev_day", 1).alias("first_day"), F.date_sub("day", 1).alias("last_day"))
    last = days.groupBy(*key).agg(F.max("day").alias("day"))
    newest = last.groupBy("source").agg(F.max("day").alias("newest"))
    tail = last.join(newest, "source").select(*key, F.date_add("day", 1).alias("first_day"), F.col("newest").alias("last_day"))
    gaps = inner.unionByName(tail).where(F.col("first_day") <= F.col("last_day"))
    return gaps.select("*", (F.datediff("last_day", "first_day") + 1).cast("bigint").alias("days"))


def _second_segment(path: str):
    return F.split(F.col(path), "/").getItem(1)


def verify_runs(lines: DataFrame) -> DataFrame:
    """Per summary file: line counts, repeats, names against the folder, and readiness."""
    p = parse_lines(lines).withColumn("run_folder", _second_segment("summary_path"))
    p = p.withColumn("_source", F.expr("substring(run_folder, 1, length(run_folder) - 16)")).withColumn(
        "_run_id", F.expr("substring(run_folder, -15, 15)")
    )
    name_ok = F.col("filename").startswith(F.concat(F.upper("_source"), F.lit("_"))) & F.col("filename").endswith(
        F.concat(F.lit("_"), F.col("_run_id"))
    )
    per_name = p.groupBy("summary_path", "run_folder", "filename").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("well_formed"), 1)).alias("_good"),
        F.bool_and(F.when(F.col("filename").isNotNull(), name_ok)).alias("_name_ok"),
    )
    per_file = per_name.groupBy("summary_path", "run_folder").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.sum("_good").cast("bigint").alias("well_formed"),
        F.count(F.when(F.col("filename").isNotNull(), 1)).alias("outputs"),
        F.count(F.when(F.col("_good") >= 2, 1)).alias("repeated"),
        F.coalesce(F.bool_and("_name_ok"), F.lit(True)).alias("names_ok"),
    )
    return per_file.select(
        "summary_path", "run_folder", "lines", "well_formed", "outputs", "repeated", "names_ok",
        ((F.col("well_formed") == F.col("lines")) & (F.col("repeated") == 0) & F.col("names_ok")).alias("ready"),
    )


def shard_row_counts(listing: DataFrame) -> DataFrame:
    """Per sharded output: footer row total, shards present and expected, completeness.

    Repeated listing rows count once and only the highest generation of a
    blob counts; temporary objects are not shards.
    """
    shards = listing.where(F.col("blob_name").rlike(SHARD_PATTERN)).select(
        "bucket", "blob_name", "footer_rows", "generation"
    )
    # One row per blob, its highest generation; repeated listing rows change nothing.
    current = shards.groupBy("bucket", "blob_name").agg(F.max_by("footer_rows", "generation").alias("footer_rows"))
    s = current.select(
        "bucket",
        F.regexp_extract("blob_name", r"^(.*)/[^/]*\z", 1).alias("output_prefix"),
        F.regexp_extract("blob_name", SHARD_PATTERN, 2).alias("output_name"),
        _second_segment("blob_name").alias("run_folder"),
        F.regexp_extract("blob_name", SHARD_PATTERN, 3).cast("int").alias("_n"),
        F.regexp_extract("blob_name", SHARD_PATTERN, 4).cast("int").alias("_m"),
        "footer_rows",
    ).where(F.col("_n") < F.col("_m"))
    g = s.groupBy("bucket", "output_prefix").agg(
        F.first("output_name").alias("output_name"),
        F.first("run_folder").alias("run_folder"),
        F.coalesce(F.sum("footer_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count_distinct("_n").alias("shards_present"),
        F.max("_m").cast("bigint").alias("shards_expected"),
    )
    return g.withColumn("complete", F.col("shards_present") == F.col("shards_expected"))


def reconcile(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest counts against shard footers, per run folder and output."""
    man = current_manifest(lines).withColumn("run_folder", _second_segment("summary_path"))
    man = man.groupBy("run_folder", F.col("filename").alias("output_name")).agg(
        F.max("row_count").alias("manifest_count")
    )
    sh = shard_row_counts(listing).groupBy("run_folder", "output_name").agg(
        F.sum("row_count").alias("written_count"), F.bool_and("complete").alias("_complete")
    )
    folders = sh.select("run_folder").distinct()
    man = man.join(folders, "run_folder", "left_semi")
    j = man.join(sh, ["run_folder", "output_name"], "full_outer")
    status = (
        F.when(F.col("manifest_count").isNull(), "no_manifest_line")
        .when(F.col("written_count").isNull(), "no_shards")
        .when(~F.col("_complete"), "incomplete")
        .when(F.col("manifest_count") != F.col("written_count"), "count_mismatch")
        .otherwise("match")
    )
    return j.select(
        "run_folder", "output_name", "manifest_count",
        F.col("written_count").cast("bigint").alias("written_count"), status.alias("status"),
    )


def deliverable_runs(reconciliation: DataFrame) -> DataFrame:
    """Run folders whose every reconciled output has status ``match``: ``run_folder, outputs``."""
    return reconciliation.groupBy("run_folder").agg(
        F.count(F.lit(1)).alias("outputs"), F.bool_and(F.col("status") == "match").alias("_ok")
    ).where("_ok").drop("_ok")


def assert_deliverable(reconciliation: DataFrame, run_folder: str) -> None:
    """Raise unless ``run_folder`` was reconciled and every output of it has status ``match``."""
    mine = reconciliation.where(F.col("run_folder") == run_folder)
    bad = mine.where(F.col("status") != "match").select("output_name", "status").limit(20).collect()
    if bad:
        raise DeliveryBlocked(f"run {run_folder} cannot be delivered: {[tuple(r) for r in bad]}")
    if not mine.limit(1).collect():
        raise DeliveryBlocked(f"run {run_folder} has no reconciled output")
