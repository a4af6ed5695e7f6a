"""Alignment of two vocabularies against plain loops over tokens."""

import hashlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aeris.llm import alignment
from aeris.llm.bpe import byte_letters
from aeris.llm.incidence import Incidence


@pytest.fixture(scope="module")
def specs(vocabularies):
    return [Path(vocabularies, n).read_bytes() for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends, strict=False))


def expected(texts, specs):
    bytewise, pieces = Tokenizer.from_str(specs[0].decode()), SentencePieceProcessor(model_proto=specs[1])
    bytewise.encode_special_tokens = True
    letters, rows = byte_letters(), []
    for text in texts:
        found = bytewise.encode(f" {text}", add_special_tokens=False)
        a, b = found.ids, pieces.encode(text or "")
        raw_a = [bytes(letters[c] for c in t) for t in found.tokens]
        raw_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(raw_a) == b"".join(raw_b) == f" {text}".encode():
            rows.append(([], [], [], []))
            continue
        at_a, at_b = spans(raw_a), spans(raw_b)
        links = [(i, j) for i, (s, e) in enumerate(at_a) for j, (f, g) in enumerate(at_b) if f < e and s < g]
        groups, start = [], 0
        for cut in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            groups.append([[t for t, (s, e) in zip(side, at, strict=True) if s >= start and e <= cut] for side, at in ((a, at_a), (b, at_b))])
            start = cut
        rows.append((a, b, groups, [(a[i], b[j]) for i, j in links]))
    count = Counter(pair for *_, links in rows for pair in set(links))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(n, best.get(a, 0))
    for a, b, groups, links in rows:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (
            len(a), len(b), len(groups), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "", sum(len(x) * len(y) for x, y in groups),
        )


@pytest.mark.parametrize("common", [alignment.COMMON_PAIRS, 50, 0])
def test_documents_are_aligned_as_by_plain_loops(make_docs, texts, specs, common, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 1000)
    texts = [t if t is None else t[:1500] for t in texts[:40] + texts[-13:]] + ["▁ literal ▁", " two  spaces ", "ﬁ ½ é"]
    found = alignment.align_tokens(make_docs(texts).repartition(3), *specs, common_pairs=common).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == list(expected(texts, specs))


def test_empty_table_gives_no_rows(make_docs, specs):
    assert alignment.align_tokens(make_docs(["a"]).limit(0), *specs).count() == 0


def test_packed_pairs_round_trip():
    pairs, times = np.array([0, 5, 1 << 40]), np.array([1, 2, 70_000])
    assert [x.tolist() for x in alignment.unpacked(alignment.packed(pairs, times))] == [pairs.tolist(), times.tolist()]


def test_incidence_product_matches_dense_matrices():
    rng = np.random.default_rng(3)
    a, b = rng.random((7, 9)) < 0.4, rng.random((9, 5)) < 0.4
    sparse = [Incidence(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1]) for m in (a, b)]
    rows, columns = sparse[0].times(sparse[1])
    assert [rows.tolist(), columns.tolist()] == [x.tolist() for x in np.nonzero(a.astype(int) @ b)]
    assert sparse[0].product_sizes(sparse[1]).tolist() == (a.astype(int) @ b.astype(int)).sum(axis=1).tolist()
