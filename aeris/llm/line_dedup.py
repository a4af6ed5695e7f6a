"""Removal of lines that recur across documents, by probing sharded perfect-hash arrays.

A line's key is its text stripped of white space and in lower case, hashed to
128 bits. Keys found in enough documents are counted once, and go to shards. A
shard is a minimal perfect hash over its keys and three arrays in its order:
fingerprints, document counts, and the document that keeps the line.
Documents send the hashes of their lines to the shards and get back which of
them to drop; line texts are never joined.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aeris.llm.arrow import small_batches, with_row_key
from aeris.llm.perfect_hash import PerfectHash
from aeris.llm.shards import probe

WHITE = " \t\n\v\f\r"
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
SHARD_KEYS = 250_000
LEAST_PROBES = 10_000
"""A shard is copied so often that each copy gets about as many lines as it has keys, or this many if it has fewer."""

LINE = np.dtype([("key", "<u8"), ("check", "<u8"), ("line", "<i8")])


def line_hashes(text: str, least_chars: int) -> np.ndarray:
    """Hash, fingerprint and place of every line whose key has at least `least_chars` characters."""
    found = []
    for i, line in enumerate(text.split("\n")):
        key = line.strip(WHITE)
        if len(key) >= least_chars:
            both = xxhash.xxh3_128_intdigest(key.translate(LOWER).encode())
            found.append((both >> 64, both & 0xFFFFFFFFFFFFFFFF, i))
    return np.array(found, LINE)


def repeated_lines(rows: DataFrame, least_chars: int, least_docs: int) -> tuple[DataFrame, int]:
    """Line keys found in at least `least_docs` documents, and how many lines all documents have.

    The table has `key`, `check`, `docs` and the largest `doc_id` as `keeper`.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [line_hashes(t or "", least_chars) for t in batch["text"].to_pylist()]
            lines = [h[np.unique(h[["key", "check"]], return_index=True)[1]] if len(h) > 1 else h for h in lines]
            ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(lines)), [len(h) for h in lines])))
            every = np.concatenate(lines) if lines else np.zeros(0, LINE)
            yield pa.RecordBatch.from_arrays([pa.array(every["key"].view(np.int64)), pa.array(every["check"].view(np.int64)), ids], names=["key", "check", "doc_id"])

    found = rows.select("doc_id", "text").mapInArrow(hashed, "key long, check long, doc_id long")
    every = Observation("lines")
    found = found.groupBy("key", "check").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
    found = found.observe(every, F.sum("docs").alias("lines")).where((F.col("docs") >= least_docs) & F.col("keeper").isNotNull()).checkpoint()
    return found, every.get["lines"] or 0


def line_shards(repeated: DataFrame, count: int, lines: int) -> DataFrame:
    """The arrays of each shard of repeated lines, as `probe` reads them."""

    def build(group: pa.Table) -> pa.Table:
        keys, checks, keepers, docs = (group[c].to_numpy() for c in ("key", "check", "keeper", "docs"))
        keys, checks = keys.view(np.uint64), checks.view(np.uint64)
        perfect = PerfectHash.build(keys, checks)
        order = np.argsort(perfect.find(keys, checks))
        content = pickle.dumps((perfect, checks[order], keepers[order], docs[order]))
        copies = 1 + lines // count // max(len(keys), LEAST_PROBES)
        return pa.table({"shard": group["shard"][:1], "copies": pa.array([copies], pa.int64()), "content": pa.array([content], pa.binary())})

    sharded = repeated.withColumn("shard", F.pmod("key", F.lit(count)).cast("int"))
    return sharded.groupBy("shard").applyInArrow(build, "shard int, copies long, content binary")


def line_probes(rows: DataFrame, least_chars: int, count: int) -> DataFrame:
    """For each document and shard the packed hashes of its lines that the shard may know."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int, int | None, bytes]] = []
            for row, doc_id, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text")), strict=True):
                lines = line_hashes(text or "", least_chars)
                shards = lines["key"].view(np.int64) % count
                found += [(int(s), row, doc_id, lines[shards == s].tobytes()) for s in np.unique(shards)]
            columns = list(zip(*found, strict=True)) or [()] * 4
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["shard", "row", "doc_id", "lines"])

    return rows.select("row", "doc_id", "text").mapInArrow(hashed, "shard int, row long, doc_id long, lines binary")


def lines_to_drop(shard: tuple, probes: pa.RecordBatch) -> pa.RecordBatch:
    """Of each probing document the packed places of the lines that another document keeps."""
    perfect, checks, keepers, _ = shard
    packed = probes["lines"].to_pylist()
    lines = np.frombuffer(b"".join(packed), LINE)
    owner = np.repeat(np.arange(len(packed)), [len(p) // LINE.itemsize for p in packed])
    spots = perfect.find(lines["key"], lines["check"])
    known = (spots >= 0) & (checks[spots] == lines["check"])
    ids = probes["doc_id"]
    own = (keepers[spots] == ids.fill_null(0).to_numpy()[owner]) & ids.is_valid().to_numpy(zero_copy_only=False)[owner]
    drop = known & ~own
    rows, first = np.unique(owner[drop], return_index=True)
    places = [part.tobytes() for part in np.split(lines["line"][drop], first[1:])] if len(rows) else []
    return pa.RecordBatch.from_arrays([probes["row"].take(pa.array(rows)), pa.array(places, pa.binary())], names=["row", "places"])


def drop_repeated_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """Every document of `docs` (`doc_id`, `text`) without the lines that other documents keep.

    Lines are compared without white space at their ends and with A-Z in lower
    case. One with at least `least_chars` characters that occurs in at least
    `least_docs` documents stays only in the document with the largest
    `doc_id`. Returns `doc_id`, `n_lines` before, `n_dropped` and `text`. A
    null text counts as empty, which is one line. Rows that share a `doc_id`
    count as several documents, and all of them keep what it keeps. A row
    without `doc_id` keeps a repeated line only if no row has one. Other
    columns are ignored; an empty table gives no rows.
    """

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, dropped = [], [], []
            for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True):
                lines = (text or "").split("\n")
                gone = set(np.frombuffer(b"".join(places or []), np.int64).tolist())
                texts.append("\n".join([line for i, line in enumerate(lines) if i not in gone]) if gone else text or "")
                totals.append(len(lines))
                dropped.append(len(gone))
            columns = [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_lines", "n_dropped", "text"])

    small_batches(docs.sparkSession)
    rows = with_row_key(docs, "row").select("row", "doc_id", "text")
    repeated, lines = repeated_lines(rows, least_chars, least_docs)
    count = -(-repeated.count() // SHARD_KEYS)
    if count:
        found = probe(line_shards(repeated, count, lines), line_probes(rows, least_chars, count), lines_to_drop, "row long, places binary")
        rows = rows.join(found.groupBy("row").agg(F.collect_list("places").alias("places")), "row", "left")
    else:
        rows = rows.withColumn("places", F.lit(None).cast("array<binary>"))
    return rows.select("doc_id", "text", "places").mapInArrow(kept, "doc_id long, n_lines long, n_dropped long, text string")
