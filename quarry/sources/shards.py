"""Reading an output's shards from staging storage.

Shards of output ``<OUT>`` of run folder ``<RUN>`` live in exactly
``<root>/shards/<RUN>/<OUT>/``.  The folder is read as one Parquet dataset,
never by name prefix, so a sibling such as ``<OUT>_OLD`` is not picked up;
the number and names of the shards do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def shard_folder(root: str, run_folder: str, output_name: str) -> str:
    return f"{root.rstrip('/')}/shards/{run_folder}/{output_name}"


def scan_shards(spark: SparkSession, root: str, run_folder: str, output_name: str) -> DataFrame:
    """All rows of the output's shards, as written."""
    return spark.read.parquet(shard_folder(root, run_folder, output_name))
