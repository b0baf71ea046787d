"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import alignment, exact_copies, lm_scoring, merkle, mixing, packing, passages, quality, repeats, secrets, simhash, token_files, topk
from quarry.session import new_work_dir


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files and read every document's place, length and checksum back."""
    out = new_work_dir(spark, "tokens")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    token_files.write_corpus(docs, _tokenizer("word_bpe_49k.json"), out, end_id=1)
    return token_files.read_corpus(spark, out, with_ids=False)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return packing.pack(docs, _tokenizer("byte_bpe_50k.json"), with_ids=False)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the documents by 3-word SimHash fingerprints at most 3 bits apart."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return simhash.near_duplicates(docs, shingle=3, radius=3).select("doc_id", "fingerprint", "component_id")


def host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its own text and by the failure rate of its source."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return quality.judge(docs, carry=["doc_id"]).select(
        "doc.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words", "base_failed", "kept"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products for every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64.0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of the corpus takes, by source weights 5, 2 and 1."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every possible secret of the documents, its first letters only, and whether the forest confirms it."""
    found = secrets.scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
    shown = F.concat(F.substring("value", 1, 4), F.lit("..."))
    return found.select("doc_id", "word_no", shown.alias("starts_with"), F.length("value").alias("length"), "probability", "is_secret")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text with a model that never saw one in seven documents, chosen by their ids' checksum."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return lm_scoring.score(spark.read.parquet(f"{data_dir}/documents.parquet"), held_out)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text without the strings of 200 bytes that the corpus holds twice."""
    return repeats.remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), length=200)


def near_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share a near-duplicate passage of 50 words."""
    return passages.find(spark.read.parquet(f"{data_dir}/documents.parquet"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of them stays."""
    return exact_copies.find(spark.read.parquet(f"{data_dir}/documents.parquet"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of the documents, checked against texts that have lost their capitals in one of five.

    ``verified`` tells whether a document's content still leads to the root.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = F.when(tampered, merkle.leaf(*(F.col(c) for c in columns[:-1]), changed))
    made = merkle.build(docs, columns, carry={"doc_id": F.col("doc_id"), "found": found})
    root, folded = F.lit(made.root), merkle.fold(F.coalesce("found", "leaf"), F.col("proof"))
    return made.rows.select(
        "doc_id", "leaf", "subroot", root.alias("root"), merkle.proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return alignment.align(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
