"""Prepare a document table for training, one stage after the other.

Each stage takes the documents that the one before it kept.  The rows are
written and read again between stages, so a stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import session
from eventlens.llm import decontaminate, jaccard_join, packing, quality, queries, secret_scan


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that compress like bad text."""
    labels = queries.table(spark, sf_dir, "labels").where(~queries.held_out(F.col("doc_id")))
    return quality.keep_good(docs, quality.fit(docs, labels))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.keep_one(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain passages of the benchmark."""
    return decontaminate.remove(docs, queries.table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and keys in the texts; every document stays."""
    ledger = session.job_folder(spark, "secret_ledger", fresh=True) + "/contents"
    return secret_scan.redact(docs, ledger)


def training_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into windows of 1024 tokens."""
    return packing.pack(docs, queries.tokenizer_file())


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("secrets", without_secrets),
    ("packing", training_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed windows."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = session.job_folder(spark, "corpus_pipeline", fresh=True)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
