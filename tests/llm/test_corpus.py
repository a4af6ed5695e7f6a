"""Stages of the training corpus and the jobs' own columns, on odd tables. The credentials here are made up for the tests."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from aeris.llm import jobs

WORDS = " ".join(f"w{i % 97}x{i % 13}" for i in range(900))
TEXTS = [
    None, "", "12 34", "a copy of words", "a copy of words", WORDS, WORDS + " end", "日本語 token=abcdefgh1 です",
    "some other words\n" * 3 + "0123456789abcdef" * 2, " " * 50_000,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with a small documents table and one without rows."""
    root = tmp_path_factory.mktemp("corpus")
    rows = spark.createDataFrame([(i, t, "en" if i % 2 else None, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, n_chars long")
    rows.write.parquet(f"{root}/full/documents.parquet")
    rows.limit(0).write.parquet(f"{root}/empty/documents.parquet")
    return root


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/full/documents.parquet")


def ids(rows):
    return sorted(r["doc_id"] for r in rows.collect())


def test_unlabelled_documents_stay(spark, make_docs):
    docs = make_docs(["some words", "日本語", "12 34", "", None]).withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1}


def test_documents_without_letters_go(spark, docs):
    assert ids(corpus_pipeline.known_language(spark, docs, "")) == [3, 4, 5, 6, 7, 8]


def test_one_of_each_group_of_copies_stays(spark, docs):
    assert ids(corpus_pipeline.without_copies(spark, docs, "")) == [1, 2, 4, 5, 6, 7, 8, 9]
    near = ids(corpus_pipeline.without_near_copies(spark, docs, ""))
    assert near == [0, 2, 3, 5, 7, 8]  # texts without words are near copies of each other


def test_secrets_are_masked_and_nothing_else(spark, docs):
    kept = corpus_pipeline.without_secrets(spark, docs, "")
    assert kept.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert texts == {**dict(enumerate(TEXTS)), 7: "日本語 [secret] です", 8: "some other words\n" * 3 + "[secret]"}


def test_the_pipeline_packs_what_all_stages_keep(spark, folder, vocabularies):
    packed = corpus_pipeline.run(spark, f"{folder}/full")
    assert {r["doc_id"] for r in packed.collect()} == {4, 5, 7, 8}
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0


def test_columns_of_the_jobs(spark, folder, vocabularies):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    full = f"{folder}/full"
    found = {r["doc_id"]: r for r in jobs.predicted_languages(spark, full).collect()}
    assert [found[i]["held_out"] for i in range(len(TEXTS))] == [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(len(TEXTS))]
    found = {r["doc_id"]: r for r in jobs.found_secrets(spark, full).collect()}
    assert found[7]["base_sha256"] == sha("assign:4:19") and found[8]["base_sha256"] == sha("hex:51:83") and found[0]["base_sha256"] == sha("")
    found = {r["doc_id"]: r for r in jobs.unique_lines(spark, full).collect()}
    assert [found[i]["kept_sha256"] for i in range(len(TEXTS))] == [sha(t or "") for t in TEXTS]
    found = {r["doc_id"]: r for r in jobs.document_token_counts(spark, full).collect()}
    assert all(r["over_limit"] == (r["n_tokens"] > 4096) and r["n_bytes"] == len((TEXTS[i] or "").encode()) for i, r in found.items())
    library = Tokenizer.from_file(f"{vocabularies}/{jobs.BYTE_VOCABULARY}")
    found = {r["doc_id"]: r for r in jobs.encoded_documents(spark, full).collect()}
    for i, text in enumerate(TEXTS):
        tokens = library.encode(text or "", add_special_tokens=False).ids
        assert (found[i]["n_tokens"], found[i]["ids_sha256"]) == (len(tokens), sha(",".join(map(str, tokens))))
