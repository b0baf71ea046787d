"""Exact duplicates found by sorting the texts themselves.

Two texts are equal if they are the same once all ASCII white space is gone.
Spark samples splitters and deals the bare texts out by range, then sorts each
range, on disk if it must; equal texts end up next to each other, and each one
is compared in full with the one before it.  Splitters travel to the driver, so
they hold the first characters of a text and a hash of the rest, however long
the text is; the comparison that decides is on whole texts.

A text that more than a fair share of the rows repeats would fill one range.
Its rows are dealt into slices of about a fair share each, which are sorted on
their own; the first rows of such slices, a few for each task, are then held
against each other.

Of equal texts the longest original stays, then the one with the least id (no id
comes last); exact repeated rows count each, and one of them stays.  A null text
is an empty one.  Extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_work_dir

_SPACE = r"[\x20\x09-\x0D]+"
_HEAD = 32


def find(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the row that stays), ``group_size``, ``kept`` and ``text_sha256``."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.length(text).alias("n_chars"), F.regexp_replace(text, _SPACE, "").alias("body"))
    rows = rows.withColumn("mark", F.xxhash64("body"))

    fair = max(1, docs.count() // int(spark.conf.get("spark.sql.shuffle.partitions")))
    # At most as many texts as there are partitions have over a fair share of the rows.
    hot = rows.groupBy("mark").count().where(F.col("count") > fair).select("mark", F.ceil(F.col("count") / fair).alias("slices"))
    rows = rows.join(F.broadcast(hot), "mark", "left")
    slice_no = F.coalesce(F.pmod(F.xxhash64("doc_id", "n_chars"), "slices"), F.lit(0)).cast("int")
    place = ["head", "mark", "slice"]
    dealt = rows.select(
        "doc_id", "n_chars", "body", "mark", F.left("body", F.lit(_HEAD)).alias("head"), slice_no.alias("slice"),
        F.col("slices").isNotNull().alias("hot"),
    ).repartitionByRange(*place)

    # The windows follow the ranges and their order: neither deals the texts out again.
    stays_first = [F.col("n_chars").desc(), F.col("doc_id").asc_nulls_last()]
    by_text = Window.partitionBy(*place).orderBy("body", *stays_first)
    differs = F.coalesce(F.col("body") != F.lag("body").over(by_text), F.lit(True))
    compared = dealt.withColumn("first", differs)
    runs = compared.select(
        "doc_id", "n_chars", *place, F.sum(F.col("first").cast("int")).over(by_text).alias("run"),
        F.sha2("body", 256).alias("text_sha256"), F.when(F.col("first") & F.col("hot"), F.col("body")).alias("shared"),
    )
    run = Window.partitionBy(*place, "run")
    ordered = run.orderBy(*stays_first)
    path = new_work_dir(spark, "exact-copies")
    runs.select(
        "doc_id", "n_chars", "mark", "slice", "run", "text_sha256", "shared",
        F.first("doc_id").over(ordered).alias("keep_id"), F.count("*").over(run).alias("group_size"),
        (F.row_number().over(ordered) == 1).alias("kept"),
    ).write.parquet(path)
    found = spark.read.parquet(path)

    # One row for each slice of a hot text: slices of one text become one group.
    slices = found.where(F.col("shared").isNotNull())
    best = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("none"), "doc_id", "slice")
    whole = slices.groupBy("mark", "shared").agg(F.min(best).alias("best"), F.sum("group_size").alias("all"))
    joined = slices.select("mark", "shared", "slice", "run").join(whole, ["mark", "shared"]).drop("shared")
    out = found.drop("shared").join(F.broadcast(joined), ["mark", "slice", "run"], "left")
    merged = F.col("best").isNotNull()
    return out.select(
        "doc_id",
        F.when(merged, F.col("best.doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("all", "group_size").alias("group_size"),
        (F.col("kept") & (~merged | (F.col("best.slice") == F.col("slice")))).alias("kept"),
        "text_sha256",
    )


# The same result over a table ``documents``, in DuckDB's dialect.
EXACT_COPIES_SQL = r"""
WITH bare AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY body) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(body) AS text_sha256
FROM bare WINDOW best AS (PARTITION BY body ORDER BY n_chars DESC, doc_id NULLS LAST)
"""
