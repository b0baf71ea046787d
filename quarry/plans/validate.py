"""Check every table entry of every specification before any extract runs.

Source-level settings are checked with column expressions over the
specification tables.  Whether a select list or date expression resolves
against its table is a question for Spark's analyzer: each entry's query is
analyzed (never executed) against the table's schema, so no data is read.
Specifications are configuration, a few dozen entries, so entries are
analyzed on the driver, a few at a time.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from quarry.operators.running import with_added_columns
from quarry.spec import (
    BAD_DATE_COLUMN, BAD_DATE_TYPE, BAD_ENGINE, BAD_EXTRACT_TYPE, BAD_FORMAT, BAD_SELECT_LIST, BAD_SEPARATOR,
    DATE_TYPES, DUPLICATE_ENTRY, ENGINES, EXTRACT_TYPES, HEADER_MISMATCH, OUTPUT_FORMATS, STAMP_COLLISION,
    UNKNOWN_TABLE, SourceSpec, SpecError, TableSpec, duplicate_names,
)

_ANALYSIS_ERRORS = (AnalysisException, ParseException)
# Entries analyzed at the same time by validate_specs.
ANALYSIS_THREADS = 8


def resolution_problems(spark: SparkSession, schema_view: str, source: SourceSpec, entry: TableSpec) -> list[str]:
    """Codes for an entry's select list, stamp, header and date expression.

    ``schema_view`` is a view with the table's columns (it may hold no rows).
    """
    problems = []
    alias = f"`{entry.table_name.replace('`', '``')}`"
    try:
        cols = spark.sql(f"SELECT {entry.columns_query} FROM {schema_view} AS {alias}").columns
    except _ANALYSIS_ERRORS:
        problems.append(BAD_SELECT_LIST)
        cols = None
    if cols is not None:
        if any(c.lower() == "load_date" for c in cols):
            problems.append(STAMP_COLLISION)
        if source.engine == "dataflow" and any(h not in cols for h in entry.header):
            problems.append(HEADER_MISMATCH)
    if source.extract_type != "full":
        try:
            if not entry.date_column:
                raise ValueError("no date expression")
            # In the comparison that the extract makes: aggregates, aliases and lists fail here.
            spark.sql(f"SELECT 1 FROM {schema_view} AS {alias} WHERE ({entry.date_column}) = DATE'2024-01-01'").schema
        except (*_ANALYSIS_ERRORS, ValueError):
            problems.append(BAD_DATE_COLUMN)
    return problems


def entry_problems(spark: SparkSession, tables_source, source: SourceSpec, entries, entry: TableSpec) -> list[str]:
    """All problem codes of one entry, sorted."""
    problems = list(source.problems())
    if entry.table_name in duplicate_names(entries):
        problems.append(DUPLICATE_ENTRY)
    if not tables_source.has_table(spark, entry.table_name):
        problems.append(UNKNOWN_TABLE)
    else:
        view = f"quarry_schema_{uuid.uuid4().hex}"
        columns = tables_source.table(spark, entry.table_name).limit(0)
        try:
            with_added_columns(spark, columns, entry).createOrReplaceTempView(view)
        except (*_ANALYSIS_ERRORS, SpecError):
            return sorted({*problems, BAD_SELECT_LIST})
        try:
            problems += resolution_problems(spark, view, source, entry)
        finally:
            spark.catalog.dropTempView(view)
    return sorted(set(problems))


def check_job_entries(spark: SparkSession, tables_source, source: SourceSpec, all_entries, entries) -> None:
    """Raise, naming every problem, when any of ``entries`` would fail."""
    tables_source.register_views(spark)  # entries may name other tables in subqueries
    found = {}
    for e in entries:
        p = entry_problems(spark, tables_source, source, all_entries, e)
        if p:
            found[(e.position, e.table_name)] = p
    if found:
        raise SpecError(f"spec {source.spec_id} has invalid entries: {found}", sorted({c for v in found.values() for c in v}))


def source_problem_codes() -> F.Column:
    """Source-level codes as an array column over ``source_specs`` columns."""
    def code(cond, name):
        return F.when(cond, F.lit(name))

    ext, dtype = F.col("extract_type"), F.col("date_type")
    fmt, eng, sep = F.col("output_format"), F.col("engine"), F.col("separator")
    conds = [
        code(~F.coalesce(ext.isin(*EXTRACT_TYPES), F.lit(False)), BAD_EXTRACT_TYPE),
        code(
            ~F.coalesce(ext == "full", F.lit(False)) & ~F.coalesce(dtype.isin(*DATE_TYPES), F.lit(False)),
            BAD_DATE_TYPE,
        ),
        code(~F.coalesce(fmt.isin(*OUTPUT_FORMATS), F.lit(False)), BAD_FORMAT),
        code(~F.coalesce(eng.isin(*ENGINES), F.lit(False)), BAD_ENGINE),
        code(F.coalesce(fmt == "txt", F.lit(False)) & ~F.coalesce(F.length(sep) == 1, F.lit(False)), BAD_SEPARATOR),
    ]
    return F.filter(F.array(*conds), lambda c: c.isNotNull())


_RESOLVED = StructType(
    [
        StructField("spec_id", LongType()),
        StructField("position", IntegerType()),
        StructField("_resolved", ArrayType(StringType())),
    ]
)


def validate_specs(spark: SparkSession, source_specs: DataFrame, table_specs: DataFrame, tables_source) -> DataFrame:
    """One row per table entry: ``spec_id, position, table_name, problems, valid``."""
    tables_source.register_views(spark)
    entries = table_specs.dropDuplicates(["spec_id", "position"])
    sources = source_specs.select("*", source_problem_codes().alias("_source_codes"))
    dup = F.count(F.lit(1)).over(Window.partitionBy("spec_id", "table_name")) > 1
    e = entries.withColumn("_dup", dup)
    known = set(tables_source.table_names(spark))
    e = e.withColumn("_known", F.col("table_name").isin(*known) if known else F.lit(False))

    # Analyzer checks, per entry of a known table.
    src_rows = {r["spec_id"]: r for r in source_specs.collect()}
    checks = []
    views = {}
    for r in entries.collect():
        if r["table_name"] not in known:
            continue
        if r["table_name"] not in views:
            v = f"quarry_schema_{uuid.uuid4().hex}"
            tables_source.table(spark, r["table_name"]).limit(0).createOrReplaceTempView(v)
            views[r["table_name"]] = v
        s = src_rows.get(r["spec_id"])
        source = SourceSpec(
            spec_id=r["spec_id"], source_name=s["source_name"] if s else "", project="", dataset="",
            extract_type=s["extract_type"] if s else None, engine=s["engine"] if s else None,
        )
        entry = TableSpec(r["spec_id"], r["position"], r["table_name"], r["columns_query"], tuple(r["header"] or ()), r["date_column"])
        checks.append((views[r["table_name"]], source, entry))

    # Analysis happens on the driver, one call per fragment; the entries are
    # independent, so their analyses run side by side.
    def check(item):
        view, source, entry = item
        return entry.spec_id, entry.position, resolution_problems(spark, view, source, entry)

    try:
        with ThreadPoolExecutor(max_workers=ANALYSIS_THREADS) as pool:
            resolved = list(pool.map(check, checks))
    finally:
        for v in views.values():
            spark.catalog.dropTempView(v)
    res = spark.createDataFrame(resolved, _RESOLVED)

    j = e.join(sources.select("spec_id", "_source_codes"), "spec_id", "left").join(res, ["spec_id", "position"], "left")
    missing_source = F.array(*[F.lit(c) for c in (BAD_EXTRACT_TYPE, BAD_DATE_TYPE, BAD_FORMAT, BAD_ENGINE)])
    codes = F.concat(
        F.coalesce(F.col("_source_codes"), missing_source),
        F.when(F.col("_dup"), F.array(F.lit(DUPLICATE_ENTRY))).otherwise(F.array().cast("array<string>")),
        F.when(~F.col("_known"), F.array(F.lit(UNKNOWN_TABLE))).otherwise(
            F.coalesce(F.col("_resolved"), F.array().cast("array<string>"))
        ),
    )
    problems = F.array_sort(F.array_distinct(codes))
    return j.select(
        "spec_id", "position", "table_name", problems.alias("problems"), (F.size(problems) == 0).alias("valid")
    )
