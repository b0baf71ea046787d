"""Row counts of written outputs.

The count recorded in a manifest is observed on the write itself (see
:mod:`quarry.sinks.files`).  This module counts an output already in
storage: each data file is counted on its own (Parquet answers from its row
groups, no column is decoded) and the counts are added up, so a lost or
overwritten shard shows as a smaller total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shard_counts(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, count`` for each data file of the Parquet output at ``path``."""
    return spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file_name")).count()


def written_row_count(spark: SparkSession, path: str, filename: str) -> DataFrame:
    """One row ``filename, row_count``: the sum of the per-file counts, 0 when there are none."""
    total = shard_counts(spark, path).agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("row_count"))
    return total.select(F.lit(filename).alias("filename"), "row_count")
