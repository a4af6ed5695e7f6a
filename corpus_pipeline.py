"""Preparation of a training corpus, from raw documents to packed sequences.

Each stage gets what the one before it kept, as a table with the columns of
`documents`, and its decisions take effect: documents in no known language,
exact copies and near copies go, secrets are masked, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeris.llm.arrow import small_batches, with_row_key
from aeris.llm.exact_dedup import exact_groups
from aeris.llm.jobs import BYTE_VOCABULARY, PIECE_END, documents, vocabulary
from aeris.llm.language import DIMENSIONS, UNKNOWN, detect_language, fit_languages
from aeris.llm.packing import pack_documents
from aeris.llm.secret_scan import mask_secrets
from aeris.llm.simhash import near_groups
from aeris.session import run_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language; those without any letter go.

    If no document is labelled, all with a letter count as one language.
    """
    small_batches(spark)
    detect = detect_language(fit_languages(docs) or {"any": [0.0] * DIMENSIONS})
    return docs.where(detect(F.col("text"))["lang_pred"] != UNKNOWN)


def _only_kept(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of `docs`, a table read from files, that `groups` keeps."""
    return with_row_key(docs, "_row").join(groups.where("kept").select(F.col("row").alias("_row")), "_row", "left_semi").drop("_row")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts: the one with the largest id."""
    return _only_kept(docs, exact_groups(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return _only_kept(docs, near_groups(docs, shingle=4, max_bits=4))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in the place of every secret."""
    small_batches(spark)
    masked = F.when(F.col("text").isNotNull(), mask_secrets()(F.col("text"))["text"])
    return docs.withColumn("text", masked).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    return pack_documents(docs, vocabulary(BYTE_VOCABULARY), PIECE_END)


STAGES = [
    ("language", known_language),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written under the shared checkpoint folder and read again."""
    docs, folder = documents(spark, sf_dir), run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
