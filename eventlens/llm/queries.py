"""Jobs that apply the corpus operators to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import session
from eventlens.llm import (
    block_dedup,
    decontaminate,
    jaccard_join,
    packing,
    phrases,
    pieces,
    quality,
    secret_scan,
    suffix_dedup,
    toxicity,
    warc,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training windows of 1024 tokens, one row per piece.

    The token ids themselves are summed up as a checksum per piece.
    """
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is made of benchmark passages, and of which items."""
    found = decontaminate.find(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    names = F.array_sort(F.array_distinct("matches.item_id"))
    return decontaminate.contaminated(found).select(
        "doc_id", "n_words", "n_hit",
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        "contaminated", "matches",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, scanned through a new ledger in the shared folder."""
    ledger = session.job_folder(spark, "secret_ledger", fresh=True) + "/contents"
    found = secret_scan.scan(table(spark, data_dir, "documents"), ledger)
    names = F.array(*(F.lit(rule.name) for rule in secret_scan.RULES))
    spans = F.array_join(
        F.transform("spans", lambda s: F.concat_ws(":", names[s["rule"]], s["start"], s["end"])), ","
    )
    rules = F.transform("spans", lambda s: s["rule"])
    counts = [
        (F.size("spans") - F.size(F.array_remove(rules, n))).cast("long").alias(f"n_{rule.name}")
        for n, rule in enumerate(secret_scan.RULES)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, by its nearest labelled examples."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    index = toxicity.fit(documents, labels.where(~held_out(F.col("doc_id"))))
    return toxicity.score(documents, index).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms", "toxic_share", "similarity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is of good quality, by how it compresses."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality.fit(documents, labels.where(~held_out(F.col("doc_id"))))
    return quality.score(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words from earlier ones."""
    kept = block_dedup.remove_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near duplicates that each document belongs to."""
    return jaccard_join.link(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to new WARC archives in the shared folder and read back."""
    folder = session.job_folder(spark, "archives", fresh=True)
    warc.write(table(spark, data_dir, "pages"), folder)
    return warc.read(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that came before."""
    kept = suffix_dedup.remove_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.top(phrases.collocations(table(spark, data_dir, "documents"))).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as SentencePiece ids, and the texts that these ids decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = pieces.decode(pieces.encode(table(spark, data_dir, "documents"), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
