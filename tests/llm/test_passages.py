"""Repeated passages against a brute-force search over all windows, and the parser they rest on."""

import numpy as np
import pyarrow as pa
import pytest

from aeris.llm import substring_dedup
from aeris.llm.recompression import anchors
from aeris.llm.substring_dedup import drop_repeated_passages, pack, unpack, word_names


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 50])
@pytest.mark.parametrize("width", [1, 2, 5, 13])
def test_equal_windows_have_equal_symbols_wherever_they_stand(vocabulary, width):
    rng, seen = np.random.default_rng(vocabulary), {}
    names = rng.integers(0, 2**63, vocabulary).astype(np.uint64)
    for _ in range(200):
        words = rng.integers(0, vocabulary, int(rng.integers(0, 60)))
        found = anchors(names[words], width)
        assert len(found) == max(0, len(words) - width + 1)
        for i, symbol in enumerate(found.tolist()):
            assert seen.setdefault(tuple(words[i : i + width].tolist()), symbol) == symbol


@pytest.mark.parametrize("count", [0, 1, 100, 5000])
def test_packed_entries_round_trip(count):
    entries = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, (5, count))
    assert (unpack(list(pack(entries, 2)), 5, 2) == entries).all()


def test_word_names_tell_words_apart_in_any_batch():
    texts = pa.array([None, "", " a\tb\n a ", "b", "ab" * 60_000 + " b a", "é\x85a b\x0bab"])
    names, counts = word_names(texts)
    words = [w for t in texts.to_pylist() for w in (t or "").encode().split()]
    assert counts.tolist() == [0, 0, 3, 1, 3, 3]
    for name in names.tolist():
        assert len(set(zip(words, name, strict=True))) == len(set(words)) == len(set(name))


def expected(rows, width):
    texts = [(t or "").encode().split() for _, t in rows]
    ids = [float("inf") if i is None else i for i, _ in rows]
    least = {}
    for doc_id, words in zip(ids, texts, strict=True):
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            least[window] = min(doc_id, least.get(window, doc_id))
    for (doc_id, _), order, words in zip(rows, ids, texts, strict=True):
        gone = {i + k for i in range(len(words) - width + 1) if least[tuple(words[i : i + width])] < order for k in range(width)}
        yield doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def passages():
    """Made-up texts of few words, so that passages of all lengths recur, within and across documents."""
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(40)]
    shared = [" ".join(rng.choice(words, n)) for n in (12, 13, 14, 60, 300)]
    rows = [(int(i), " ".join([*rng.choice(words, rng.integers(0, 30)), shared[i % 5], *rng.choice(words, 5), shared[(i * 7) % 5]])) for i in rng.permutation(60)]
    return [*rows, (3, "again " * 40), (70, "again " * 13), (71, "again " * 12), (70, "again " * 20), (None, "again " * 14 + shared[3]), (None, shared[2]), (80, rows[0][1]), (80, rows[0][1])]


@pytest.mark.parametrize("at_once", [500_000, 50])
def test_passages_go_where_a_smaller_id_holds_them(spark, texts, at_once, monkeypatch):
    monkeypatch.setattr(substring_dedup, "ENTRIES_AT_ONCE", at_once)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 20_000)
    rows = passages() + list(enumerate(texts, 100))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, places string").repartition(7)
    found = [tuple(r) for r in drop_repeated_passages(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected(rows, 13), key=repr)


def test_tables_without_passages(make_docs):
    assert drop_repeated_passages(make_docs(["a"]).limit(0)).count() == 0
    assert [tuple(r) for r in drop_repeated_passages(make_docs([None, "a  b"])).orderBy("doc_id").collect()] == [(0, 0, 0, ""), (1, 2, 0, "a b")]
