"""Session helpers: where a job may keep intermediate files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data.

    On a cluster this is ``spark.checkpoint.dir``, storage every executor can
    reach; a cluster session that names none is an error, since a folder on
    one machine would not be.  Only a local session that names none gets a
    fresh local folder, registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to storage that every executor can reach")
    local = tempfile.mkdtemp(prefix="quarry-")
    sc.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A path no earlier run used, under the shared work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
