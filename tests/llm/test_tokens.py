"""Token counts, byte-level BPE and packing, against the public tokenizer libraries."""

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aeris.llm.bpe import PRETOKENS, codec, round_trips
from aeris.llm.packing import pack, pack_documents
from aeris.llm.token_counts import count_tokens, encoder, parts, token_counts


@pytest.fixture(scope="module")
def spec():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()


@pytest.fixture(scope="module")
def reference(spec):
    return Tokenizer.from_buffer(spec)


def test_encoding_and_decoding_match_the_library(spec, reference, texts):
    texts = [t or "" for t in texts]
    expected = reference.encode_batch(texts, add_special_tokens=False)
    for text, ids, want in zip(texts, codec(spec).encode(texts), expected, strict=True):
        assert ids.tolist() == want.ids == codec(spec).merge(text)
        assert codec(spec).decode(want.ids) == reference.decode(want.ids, skip_special_tokens=False) == text


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from("ab ea\n '.1é"), st.characters(exclude_categories=["Cs"])), max_size=30))
def test_any_text_encodes_as_in_the_library(spec, reference, text):
    want = reference.encode(text, add_special_tokens=False).ids
    assert codec(spec).encode([text])[0].tolist() == want == codec(spec).merge(text)


def test_some_words_fail_verification_and_are_merged(spec):
    found, words = codec(spec), PRETOKENS.findall(" thonea reaningor ththen ertion thre nd")
    greedy = [[i for _, i in found.tokens.iter_long(w)] for w in words]
    right = [ids.tolist() for ids in found.encode(words)]
    assert any(g == r for g, r in zip(greedy, right, strict=True)) and any(g != r for g, r in zip(greedy, right, strict=True))


def test_decoding_replaces_broken_bytes(spec, reference):
    ids = [codec(spec).ids[b"\xe2"], codec(spec).ids[b"a"], codec(spec).ids[b"\xff"]]
    assert codec(spec).decode(ids) == reference.decode(ids, skip_special_tokens=False)


def test_round_trips_of_odd_rows(make_docs, texts, spec):
    rows = make_docs(texts).select("text", round_trips(spec)(F.col("text")).alias("r"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha")).collect()
    assert len(rows) == len(texts) and all(r["r"]["decoded_sha256"] == r["sha"] for r in rows)
    assert [r["r"]["n_tokens"] for r in rows if not r["text"]] == [0, 0]
    assert make_docs([]).select(round_trips(spec)(F.col("text"))).count() == 0


def test_token_counts_match_the_library(make_docs, texts, vocabularies):
    model = Path(vocabularies, "piece_bpe_32k.model").read_bytes()
    library = SentencePieceProcessor(model_proto=model)
    rows = make_docs(texts).select("text", token_counts(model)(F.col("text")).alias("r")).collect()
    assert sorted((r["text"] or "", *r["r"]) for r in rows) == sorted((t or "", len((t or "").encode()), len(library.encode(t or ""))) for t in texts)


def test_long_texts_are_cut_without_changing_counts(texts, vocabularies):
    model = Path(vocabularies, "piece_bpe_32k.model").read_bytes()
    text = "\n".join(t or "  " for t in texts)
    assert encoder(model)[1] and len(parts(text)) > 3
    assert count_tokens([text, "", text[:100]], model) == [len(i) for i in encoder(model)[0].encode([text, "", text[:100]])]
    cut = parts(text, 50)
    assert sum(len(encoder(model)[0].encode(p)) for p in cut) == len(encoder(model)[0].encode(text))


def test_windows_are_nearly_equal_and_within_capacity():
    lengths = np.random.default_rng(3).integers(1, 513, 700).tolist()
    windows = pack(lengths)
    sums = [sum(lengths[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(700))
    assert max(sums) <= 2048 and max(sums) - min(sums) < 60 and len(windows) <= 1.02 * sum(lengths) / 2048 + 1
    assert pack([]) == [] and len(pack([1500, 1500, 1500])) == 3


def test_every_id_lies_in_one_piece(make_docs, texts, spec, reference):
    rows = pack_documents(make_docs(texts), spec, end_id=1).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for i, text in enumerate(texts):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048
    assert sum(r["length"] for r in rows) > 0.95 * 2048 * (len(by_sequence) - 4)
    assert pack_documents(make_docs([]), spec, end_id=1).count() == 0


def test_very_long_white_space_packs_as_the_library_encodes_it(make_docs, vocabularies):
    spec = Path(vocabularies, "byte_bpe_50k.json").read_bytes()
    library = Tokenizer.from_str(spec.decode())
    texts = [" " * 1_200_000 + "end", "a" + "\n" * 1_200_000, "x  " + "\t " * 600_000 + "<|endoftext|> y", "\x85" * 5000 + " b"]
    for text in texts:
        assert codec(spec).merge(text) == library.encode(text, add_special_tokens=False).ids
    found = pack_documents(make_docs(texts), spec, 1).groupBy("doc_id").max("doc_tokens").orderBy("doc_id").collect()
    assert [r[1] for r in found] == [len(library.encode(t, add_special_tokens=False).ids) + 1 for t in texts]


def test_long_texts_with_the_space_sign_are_counted_whole(vocabularies):
    model = Path(vocabularies, "piece_bpe_32k.model").read_bytes()
    texts = ["▁ " * 60_000, "a▁ b ▁c " * 20_000, "é ü1 , x " * 20_000]
    library = SentencePieceProcessor(model_proto=model)
    assert count_tokens(texts, model) == [len(library.encode(t)) for t in texts]
