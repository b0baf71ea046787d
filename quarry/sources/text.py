"""Reading delivered text extracts back into typed columns.

Fields are matched to a declared schema by header name, not position.  Each
field is read as text and converted with ``try_cast``; a row where a
non-empty field does not convert goes to a quarantine with its text, instead
of failing the job or silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from quarry.sinks.files import WriteResult, read_text, write_split

FAILED_FIELDS = "failed_fields"
TEXT = "text"


def _checked(spark: SparkSession, path: str, schema: StructType, sep: str) -> DataFrame:
    raw = read_text(spark, path, sep=sep)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"header lacks declared fields: {missing}")
    clash = [f.name for f in schema.fields if f.name in (FAILED_FIELDS, TEXT)]
    if clash:
        raise ValueError(f"declared fields clash with the quarantine's own columns: {clash}")
    typed = [F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields]
    failed = [
        F.when(F.col(f"`{f.name}`").isNotNull() & F.col(f"`{f.name}`").try_cast(f.dataType).isNull(), F.lit(f.name))
        for f in schema.fields
    ]
    bad = F.filter(F.array(*failed), lambda c: c.isNotNull())
    text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in raw.columns]))
    return raw.select(*typed, bad.alias(FAILED_FIELDS), text.alias(TEXT))


def read_typed_text(spark: SparkSession, path: str, schema: StructType | str, *, sep: str = "\t") -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` of the text output at ``path`` under ``schema``, both lazy.

    The quarantine has the failing ``failed_fields`` and the row's fields as
    JSON ``text``.  Each of the two reads the text on its own; to read it
    once, store both with :func:`load_typed_text`.
    """
    if isinstance(schema, str):
        schema = _parse_datatype_string(schema)
    checked = _checked(spark, path, schema, sep)
    rows = checked.where(F.size(FAILED_FIELDS) == 0).drop(FAILED_FIELDS, TEXT)
    quarantine = checked.where(F.size(FAILED_FIELDS) > 0).select(FAILED_FIELDS, TEXT)
    return rows, quarantine


def load_typed_text(
    spark: SparkSession, path: str, schema: StructType | str, rows_path: str, quarantine_path: str, *, sep: str = "\t"
) -> tuple[WriteResult, WriteResult]:
    """Store the text output at ``path`` as typed Parquet rows and a quarantine, in one pass.

    Rows whose every non-empty field converts go to ``rows_path``; the others
    to ``quarantine_path``, with the fields that failed and the row's text.
    Both outputs carry the typed columns and the two quarantine columns
    (null and empty in accepted rows, where they cost next to nothing), so
    :func:`stored_rows` and :func:`stored_quarantine` read the columns each
    side needs.
    """
    if isinstance(schema, str):
        schema = _parse_datatype_string(schema)
    checked = _checked(spark, path, schema, sep)
    ok = F.size(FAILED_FIELDS) == 0
    marked = checked.select(
        *[F.col(f"`{f.name}`") for f in schema.fields],
        F.when(~ok, F.col(FAILED_FIELDS)).alias(FAILED_FIELDS),
        F.when(~ok, F.col(TEXT)).alias(TEXT),
        ok.alias("_accepted"),
    )
    return write_split(spark, marked, "_accepted", rows_path, quarantine_path)


def stored_rows(spark: SparkSession, rows_path: str) -> DataFrame:
    """The typed rows :func:`load_typed_text` stored."""
    return spark.read.parquet(rows_path).drop(FAILED_FIELDS, TEXT)


def stored_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantined rows :func:`load_typed_text` stored: failed fields and text."""
    return spark.read.parquet(quarantine_path).select(FAILED_FIELDS, TEXT)
