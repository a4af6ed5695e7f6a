"""Jobs over the tables of a folder: each applies one operator to a whole table and returns what it found.

Vocabulary files come from `vocabularies`, by default the folder that the
environment variable ``TOKENIZER_DIR`` names. They are read once by the caller
and sent to the tasks.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeris.llm.alignment import align_tokens
from aeris.llm.arrow import small_batches
from aeris.llm.bpe import round_trips
from aeris.llm.exact_dedup import exact_groups
from aeris.llm.language import detect_language, fit_languages
from aeris.llm.licenses import license_notices
from aeris.llm.line_dedup import drop_repeated_lines
from aeris.llm.neighbours import nearest
from aeris.llm.packing import pack_documents
from aeris.llm.secret_scan import secret_spans
from aeris.llm.simhash import near_groups
from aeris.llm.substring_dedup import drop_repeated_passages
from aeris.llm.token_counts import token_counts
from aeris.llm.whitening import whiten

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
PIECE_END = 1


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table, with Arrow batches small enough for long texts."""
    small_batches(spark)
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def vocabulary(name: str, folder: str | None = None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones; `held_out` marks the last quarter."""
    docs = documents(spark, tables_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    detect = detect_language(fit_languages(docs.where("not held_out")))
    return docs.select("doc_id", "held_out", detect(F.col("text")).alias("found")).select("doc_id", "held_out", "found.*")


def unique_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that later documents repeat: how many went, and a digest of what stays."""
    kept = drop_repeated_lines(documents(spark, tables_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 20, k: int = 20) -> DataFrame:
    """The `k` nearest embeddings of each whose id is divisible by `every`."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("id") % every == 0), k).withColumnRenamed("id", "vec_id")


def document_token_counts(spark: SparkSession, tables_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Tokens and bytes of every document, and whether it exceeds the context length."""
    count = token_counts(vocabulary(PIECE_VOCABULARY, vocabularies))
    found = documents(spark, tables_dir).select("doc_id", count(F.col("text")).alias("found")).select("doc_id", "found.*")
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encoded_documents(spark: SparkSession, tables_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again: token count and digests of both."""
    encode = round_trips(vocabulary(BYTE_VOCABULARY, vocabularies))
    return documents(spark, tables_dir).select("doc_id", encode(F.col("text")).alias("found")).select("doc_id", "found.*")


def packed_documents(spark: SparkSession, tables_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    return pack_documents(documents(spark, tables_dir), vocabulary(BYTE_VOCABULARY, vocabularies), PIECE_END)


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts, all spans, and a digest of the spans of the three commonest kinds."""
    found = documents(spark, tables_dir).select("doc_id", secret_spans()(F.col("text")).alias("found"))
    common = F.filter(F.split("found.spans", ","), lambda s: s.rlike("^(assign|access|hex):"))
    return found.select("doc_id", "found.n_assign", "found.n_access", "found.n_hex", F.sha2(F.array_join(common, ","), 256).alias("base_sha256"), "found.spans")


def found_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and tags in every document."""
    return documents(spark, tables_dir).select("doc_id", license_notices()(F.col("text")).alias("found")).select("doc_id", "found.*")


def identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical documents, one row per document."""
    return exact_groups(documents(spark, tables_dir)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are at most 4 bits apart, directly or over others."""
    return near_groups(documents(spark, tables_dir)).select("doc_id", "fingerprint", "component_id")


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 32) -> DataFrame:
    """Every embedding on the leading principal components, each with variance one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whiten(vectors, components).withColumnRenamed("id", "vec_id")


def unique_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold: how many words went, and a digest of what stays."""
    kept = drop_repeated_passages(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def aligned_documents(spark: SparkSession, tables_dir: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of the byte-level and the SentencePiece vocabulary lie on each document."""
    return align_tokens(documents(spark, tables_dir), vocabulary(BYTE_VOCABULARY, vocabularies), vocabulary(PIECE_VOCABULARY, vocabularies))
