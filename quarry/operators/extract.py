"""The extract query: filter, project, stamp, cap and conform one table.

For a table entry and a run, the rows kept are

    SELECT <select list>, '<rundate>' AS load_date
    FROM   <table>
    WHERE  <date expression> {= | < | >=} <cut-off>   -- daily mode only
    [LIMIT 100]                                        -- dev environment only

The predicate is evaluated on the source columns, so it may use columns the
select list drops or renames.  An entry may also define running columns over the
rows kept, or columns of another table's versions, which its select list names like any other.  Everything is one
lazy plan: Catalyst pushes
the predicate and the column choice into the scan, and the whole extract runs
as a single stage with no shuffle (a capped extract adds one bounded top-k).
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.render import as_text
from quarry.operators.running import with_added_columns
from quarry.spec import HEADER_MISMATCH, STAMP_COLLISION, SourceSpec, SpecError, TableSpec

STAMP = "load_date"
DEV_ROW_CAP = 100


class StampCollisionError(SpecError):
    """The select list already yields a ``load_date`` column."""


def date_predicate(date_expr: str, date_type: str, cutoff) -> Column:
    """The daily predicate of ``date_type`` comparing ``date_expr`` with the cut-off."""
    d = F.expr(date_expr)
    c = F.lit(cutoff)
    if date_type == "equal":
        return d == c
    if date_type == "less_than":
        return d < c
    if date_type == "bigger_equal":
        return d >= c
    raise SpecError(f"unknown date_type {date_type!r}")


def filter_rows(df: DataFrame, source: SourceSpec, table: TableSpec, cutoff) -> DataFrame:
    """Full mode keeps every row; daily mode keeps rows whose date passes the predicate."""
    if source.extract_type == "full":
        return df
    if source.extract_type != "daily":
        raise SpecError(f"unknown extract_type {source.extract_type!r}")
    if not table.date_column:
        raise SpecError(f"table {table.table_name!r} has no date expression for a daily extract")
    return df.where(date_predicate(table.date_column, source.date_type, cutoff))


def project_select_list(spark: SparkSession, df: DataFrame, columns_query: str, alias: str | None = None) -> DataFrame:
    """Apply a comma-separated Spark SQL select list to ``df``.

    The list is evaluated by Spark SQL over a uniquely named view, aliased as
    the source table, so ``AS`` may be left out, functions, ``DISTINCT``,
    aggregates, windows and correlated subqueries all work, and other
    registered tables can be named in subqueries.
    """
    view = f"quarry_src_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    name = f"`{(alias or 'src').replace('`', '``')}`"
    try:
        return spark.sql(f"SELECT {columns_query} FROM {view} AS {name}")
    finally:
        spark.catalog.dropTempView(view)  # the query is resolved by now


def stamp_load_date(df: DataFrame, rundate: str) -> DataFrame:
    """Append ``load_date``, the run argument character for character, as the last column."""
    if any(c.lower() == STAMP for c in df.columns):
        raise StampCollisionError(
            f"the result already has a column {STAMP!r}; the stamp never replaces user data",
            [STAMP_COLLISION],
        )
    return df.select("*", F.lit(rundate).alias(STAMP))


def dev_cap(df: DataFrame, order_key: str | Sequence[str] | None = None, cap: int = DEV_ROW_CAP) -> DataFrame:
    """At most ``cap`` rows; with an order key, those with the smallest keys.

    With a key Spark plans a top-k (each task keeps ``cap`` rows, one task
    merges them), so the cap never sorts the whole table.
    """
    if order_key is None:
        return df.limit(cap)
    keys = [order_key] if isinstance(order_key, str) else list(order_key)
    return df.orderBy(*keys).limit(cap)


def conform_strings(df: DataFrame, header: Sequence[str]) -> DataFrame:
    """The declared all-string schema: header fields by name, then ``load_date``."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [h for h in header if h not in fields]
    if missing:
        raise SpecError(f"header names missing from the result: {missing}", [HEADER_MISMATCH])
    names = list(header) + ([STAMP] if STAMP in fields and STAMP not in header else [])
    return df.select(*[as_text(F.col(f"`{n}`"), fields[n]).alias(n) for n in names])


def extract_frame(
    spark: SparkSession,
    src: DataFrame,
    source: SourceSpec,
    table: TableSpec,
    run,
    *,
    order_key: str | Sequence[str] | None = None,
    schema_mode: str | None = None,
) -> DataFrame:
    """The whole extract of one table entry for one run, as a lazy ``DataFrame``.

    ``run`` is a :class:`~quarry.functions.runs.RunContext`.  ``schema_mode``
    defaults to the source's engine: ``string`` conforms to the header.
    """
    kept = with_added_columns(spark, filter_rows(src, source, table, run.cutoff), table)
    projected = project_select_list(spark, kept, table.columns_query, alias=table.table_name)
    stamped = stamp_load_date(projected, run.rundate)
    if source.dev:
        stamped = dev_cap(stamped, order_key)
    mode = schema_mode or source.schema_mode
    if mode == "string":
        stamped = conform_strings(stamped, table.header)
    return stamped
