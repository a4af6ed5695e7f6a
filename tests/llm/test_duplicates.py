"""Line, exact and near duplicates and nearest neighbours, against brute force."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from aeris.llm import exact_dedup, line_dedup, neighbours, simhash
from aeris.llm.components import components
from aeris.llm.line_dedup import drop_repeated_lines
from aeris.llm.perfect_hash import PerfectHash
from aeris.llm.shards import with_group


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_perfect_hash_parts_keys_that_share_a_hash():
    keys, checks = np.repeat(np.arange(50, dtype=np.uint64), 2), np.arange(100, dtype=np.uint64)
    found = PerfectHash.build(keys, checks)
    assert sorted(found.find(keys, checks)) == list(range(100))


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    found = PerfectHash.build(keys)
    assert sorted(found.find(keys)) == list(range(len(keys)))
    assert found.find(keys + np.uint64(1)).max() < len(keys) and len(PerfectHash.build(keys[:0]).find(keys[:3])) == 3


def expected_lines(rows):
    holders = defaultdict(list)
    keys = [[lower(line.strip(" \t\n\v\f\r")) for line in (t or "").split("\n")] for _, t in rows]
    for (doc_id, _), ks in zip(rows, keys, strict=True):
        for key in set(ks):
            holders[key].append(doc_id)
    gone = {k: max(h) for k, h in holders.items() if len(k) >= 20 and len(h) >= 3}
    found = []
    for (doc_id, text), ks in zip(rows, keys, strict=True):
        kept = [line for line, k in zip((text or "").split("\n"), ks, strict=True) if gone.get(k, doc_id) == doc_id]
        found.append((doc_id, len(ks), len(ks) - len(kept), "\n".join(kept)))
    return sorted(found)


def test_repeated_lines_stay_in_one_document(make_docs, texts, monkeypatch):
    shared = "A line that many documents share\t"
    rows = list(enumerate([*texts, f"{shared}\nx\n{shared}", f"  {shared.upper()}\ny", shared, "only here and there, twice", "only here and there, twice"]))
    want = expected_lines(rows)
    assert sum(r[2] for r in want) > 3
    assert sorted(map(tuple, drop_repeated_lines(make_docs(rows)).collect())) == want
    monkeypatch.setattr("aeris.llm.line_dedup.SHARD_KEYS", 2)  # many shards, each copied
    monkeypatch.setattr("aeris.llm.line_dedup.LEAST_PROBES", 3)
    assert sorted(map(tuple, drop_repeated_lines(make_docs(rows)).collect())) == want
    assert drop_repeated_lines(make_docs([])).count() == 0


def test_exact_groups(make_docs, texts, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK_BYTES", 16)  # so that most texts go through several rounds
    rows = [*enumerate([*texts, "ab" * 40, "ab" * 41, "ab" * 40, "x" * 32, "x" * 16]), (None, "ab" * 40), (3, "again"), (3, "again")]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    found = exact_dedup.exact_groups(make_docs(rows)).collect()
    largest = {t: max((i for i in ids if i is not None)) for t, ids in groups.items()}
    want = [(i, largest[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows]
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found), key=key) == sorted(want, key=key)
    kept = [(r["text_sha256"], r["doc_id"] == r["keep_id"]) for r in found if r["kept"]]
    assert len(kept) == len({sha for sha, _ in kept}) == len(groups) and all(last for _, last in kept)
    assert exact_dedup.exact_groups(make_docs([])).count() == 0


def test_hot_groups_join_like_others(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "hot" if i % 3 else str(i % 7)) for i in range(60)], "id long, name string")
    groups = rows.groupBy("name").agg(F.count("*").alias("n"))
    want = sorted(map(str, rows.join(groups, "name").collect()))
    for most in (1, 4, 1000):
        monkeypatch.setattr("aeris.llm.shards.HOT_GROUPS", most)
        assert sorted(map(str, with_group(rows, groups, "name", "n", 60).collect())) == want


def expected_print(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, max_bits):
    least = list(range(len(prints)))
    for _ in prints:
        new = [min(least[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= max_bits) for p in prints]
        if new == least:
            return least
        least = new
    return least


def test_near_groups(make_docs, texts, monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 100)
    base = " ".join(f"w{i % 97}x{i % 13}" for i in range(900))
    texts = [*texts, base, base.replace("w5x5", "other", 1), base + " end"]
    prints = [expected_print(t) for t in texts]
    found = simhash.near_groups(make_docs(texts)).orderBy("doc_id").collect()
    assert [int(r["fingerprint"], 16) for r in found] == prints
    least = smallest_reachable(prints, 4)
    assert [r["component_id"] for r in found] == least
    assert [r["doc_id"] for r in found if r["kept"]] == sorted(set(least))
    assert simhash.near_groups(make_docs([])).count() == 0


def test_trie_join_finds_all_near_fingerprints(spark):
    random = np.random.default_rng(2)
    centres = random.integers(-(2**62), 2**62, 60)
    flips = [sum(1 << int(b) for b in random.choice(63, n, replace=False)) for n in random.integers(0, 6, 900)]
    prints = sorted({int(c) ^ f for c, f in zip(np.repeat(centres, 15), flips, strict=True)})
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    near = {r["a"]: r["b"] for r in components(simhash.near_links(table, len(prints), 4)).collect()}
    least = smallest_reachable([p & (2**64 - 1) for p in prints], 4)
    assert [near.get(p, p) for p in prints] == [prints[i] for i in least]
    for count in (10, 10**6, 10**9):  # whatever 4 bits differ, some mask covers none of them
        masks = simhash.block_masks(count, 4)
        for _ in range(200):
            flipped = sum(1 << int(b) for b in random.choice(64, 4, replace=False))
            assert any(not m & flipped for m in masks)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199), (200, 199)]
    found = {(r["a"], r["b"]) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 160)} | {(200, 199)}


def exact_nearest(rows, queries, k):
    found = {}
    for q, v in queries:
        scored = sorted((-float(np.dot(np.array(v), np.array(w))), i) for i, w in rows if i != q and len(v) == len(w))
        found[q] = [(i, -s) for s, i in scored[:k]]
    return found


def test_nearest_neighbours_recall(spark, small_dir, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_NODES", 150)
    vectors = spark.read.parquet(f"{small_dir}/embeddings.parquet").selectExpr("vec_id as id", "embedding as vector")
    rows = [(r["id"], [float(x) for x in r["vector"]]) for r in vectors.collect()]
    want = exact_nearest(rows, [r for r in rows if r[0] % 20 == 0], 20)
    found = defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("id % 20 = 0")).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found[r["query_id"]]) + 1
        found[r["query_id"]].append((r["id"], r["score"]))
    hits = [len({i for i, _ in want[q]} & {i for i, _ in found[q]}) for q in want]
    assert all(len(found[q]) == 20 for q in want) and np.mean(hits) > 0.95 * 20
    assert all(abs(dict(want[q]).get(i, s) - s) < 1e-12 for q in want for i, s in found[q])


def test_nearest_with_copies_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(30)] + [(40, [2.0, 1.0]), (41, [0.0, 0.0]), (42, None), (43, [nan, 1.0]), (44, [inf, 1.0]), (45, [None, 1.0]), (46, []), (47, [1.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame(rows, "id long, vector array<float>")
    found = neighbours.nearest(table, table.where("id % 20 = 0 or id > 40"), 20).orderBy("query_id", "rank").collect()
    assert {r["query_id"] for r in found} == {0, 20, 40}
    assert [r["id"] for r in found if r["query_id"] == 0] == [40, *range(1, 20)]
    assert [r["id"] for r in found if r["query_id"] == 40] == list(range(20))
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0
    assert neighbours.nearest(table.where(F.col("id") < 3), table.where("id = 0")).count() == 2


def test_nearest_counts_repeated_rows_once(spark):
    rows = [(i, [1.0, 0.0]) for i in range(30)] * 2 + [(50, [0.0, 1.0])] * 25 + [(i, [0.0, 1.0]) for i in range(51, 60)]
    table = spark.createDataFrame(rows, "id long, vector array<float>")
    found = neighbours.nearest(table, spark.createDataFrame([(100, [2.0, 1.0]), (101, [1.0, 2.0])], table.schema), 20).orderBy("query_id", "rank").collect()
    assert [r["id"] for r in found if r["query_id"] == 100] == list(range(20))
    assert [r["id"] for r in found if r["query_id"] == 101] == [*range(50, 60), *range(10)]


def test_one_shard_gives_every_query_distinct_neighbours():
    vectors = np.random.default_rng(3).normal(size=(300, 16)).astype(np.float32)
    for ids in (np.arange(300), np.arange(300) // 2):  # the second time each id has two vectors
        graph = neighbours.build_graph(vectors, [np.array([i]) for i in ids])
        found = neighbours.search(graph, vectors, ids, 20)
        assert all(len(f) == len(set(f.tolist())) == 20 and i not in f for i, (f, _) in zip(ids, found, strict=True))


def test_recall_in_a_full_shard():
    random, n = np.random.default_rng(4), neighbours.SHARD_NODES
    vectors = (random.normal(size=(100, 64))[random.integers(0, 100, n)] + random.normal(size=(n, 64))).astype(np.float32)
    graph, asked = neighbours.build_graph(vectors, [np.array([i]) for i in range(n)]), np.arange(0, n, 20)
    scores = vectors[asked].astype(float) @ vectors.T.astype(float)
    scores[np.arange(len(asked)), asked] = -np.inf
    want = np.argsort(-scores, axis=1)[:, :20]
    hits = [len({*w} & {*ids}) for w, (ids, _) in zip(want.tolist(), neighbours.search(graph, vectors[asked], asked, 20), strict=True)]
    assert np.mean(hits) > 0.9 * 20


def test_one_repeated_line_spreads_its_probes(make_docs, monkeypatch):
    monkeypatch.setattr(line_dedup, "LEAST_PROBES", 50)
    own = [f"a line of its own that only document {i} has\n" * 2 + f"and another one of document {i}" for i in range(200)]
    docs = make_docs([f"one line that all documents share\n{text}" for text in own])
    repeated, lines = line_dedup.repeated_lines(docs, 20, 3)
    shard = line_dedup.line_shards(repeated, 1, lines).first()
    assert repeated.count() == 1 and lines == 600 and shard["copies"] == 13
    assert {r["n_dropped"] for r in drop_repeated_lines(docs).collect()} == {0, 1}


@pytest.mark.parametrize("lengths", ["even", "spread", "one long", "one huge"])
def test_vectors_of_any_length_are_found(spark, lengths):
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((1200, 16)).astype(np.float32)
    vectors *= {"even": 1 / np.linalg.norm(vectors, axis=1, keepdims=True), "spread": rng.lognormal(0, 1, (1200, 1)), "one long": 1, "one huge": 1}[lengths]
    vectors[3] *= {"one long": 1e4, "one huge": 1e25}.get(lengths, 1)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest(rows, rows.where("id % 20 = 0"), 20).collect():
        found[r.query_id].append(r.id)
    scores = vectors[::20].astype(float) @ vectors.astype(float).T
    scores[np.arange(60), np.arange(0, 1200, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert {len(ids) for ids in found.values()} == {20} and len(found) == 60
    assert np.mean([len(set(found[20 * i]) & set(b.tolist())) / 20 for i, b in enumerate(best)]) >= 0.95
