"""Rows made up for the tests of the text operators."""

import os

import pytest

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "é",
    "  double  spaces \n\t and tabs\t",
    "it's <|endoftext|> 12345 日本語のテキスト　です ☃☃",
    "word " * 3000,
    "unbroken" * 4000,
    "line one\r\nline two\x0b\x0c\x85 three",
    "copy of a text",
    "copy of a text",
]
"""Null, empty, blank, very long, unbroken, repeated and many-script texts."""


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """A function from texts, or (doc_id, text) pairs, to documents with further columns named like the operators' own."""

    def make(rows):
        rows = [(i, r) if r is None or isinstance(r, str) else r for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "x", None) for i, t in rows], "doc_id long, text string, row string, kept string")

    return make


@pytest.fixture(scope="session")
def texts(spark, tiny_dir):
    """Real-looking texts, then the odd ones."""
    found = [r["text"] for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").orderBy("doc_id").collect()]
    return found + ODD_TEXTS
