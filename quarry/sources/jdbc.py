"""Extracting through a query that an external SQL database evaluates.

The database runs the filter and projection; Spark reads the result in
parallel, one connection per range of a numeric split column.  The ranges
are half-open and the first and last are unbounded, so every row of the
result is read exactly once whatever the bounds or the number of ranges.
Bounds only shape the split; they never filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def remote_query(
    spark: SparkSession,
    url: str,
    query: str,
    *,
    split_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The result of ``query`` on the database at ``url``, read in ``num_partitions`` ranges."""
    return spark.read.jdbc(
        url=url,
        table=f"({query}) quarry_remote",
        column=split_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=dict(properties or {}),
    )


def split_bounds(spark: SparkSession, url: str, query: str, split_column: str, properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest split value of the query's result, asked of the database itself."""
    row = spark.read.jdbc(
        url=url,
        table=f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM ({query}) q) quarry_bounds",
        properties=dict(properties or {}),
    ).first()
    return int(row[0] or 0), int(row[1] or 0)  # databases may change the case of names


def stamped_remote_extract(
    spark: SparkSession, url: str, query: str, rundate: str, *, split_column: str, num_partitions: int = 4,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A remote extract with ``load_date`` appended, split on ``split_column``."""
    lo, hi = split_bounds(spark, url, query, split_column, properties)
    df = remote_query(
        spark, url, query, split_column=split_column, lower_bound=lo, upper_bound=hi + 1,
        num_partitions=num_partitions, properties=properties,
    )
    return df.select("*", F.lit(rundate).alias("load_date"))
