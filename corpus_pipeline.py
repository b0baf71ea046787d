"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, data_dir)`` and
returns the documents it keeps, with their columns; the last returns packed
pieces.  ``run`` writes every step's result before the next one reads it, so a
lost executor costs one step's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import mixing, packing, quality, secrets, simhash
from quarry.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that host-level quality rules reject."""
    return quality.judge(docs).where("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every SimHash component."""
    return simhash.keep_one(docs, shingle=3, radius=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask confirmed secrets in the texts; no document goes."""
    clean = secrets.redact(docs, secrets.scan(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of its source does."""
    return mixing.apply_mix(docs, mixing.mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the texts into training sequences of 1024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    out = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, out, data_dir).write.parquet(path)
        out = spark.read.parquet(path)
    return out
