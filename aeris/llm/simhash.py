"""Near-duplicates by SimHash fingerprints, joined with themselves along binary tries.

Two fingerprints that differ in at most `max_bits` bits agree on whole blocks
of bits, however those bits fall. For each choice of blocks, fingerprints that
agree there meet in one task. There they form a binary trie, and pairs of its
nodes are followed down together, adding up the bits in which they differ; a
pair is dropped as soon as it has more than `max_bits`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeris.llm.arrow import small_batches, text_function, with_row_key
from aeris.llm.components import components
from aeris.llm.shards import with_group

SEED = 42
SHINGLES_AT_ONCE = 50_000
NODE_PAIRS_AT_ONCE = 500_000
SMALL = 32
"""Node pairs with at most so many pairs of fingerprints below them are compared directly."""

PRINTS_AT_ONCE = 200_000


def fingerprint(text: str, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text: a bit is 1 if it is set in over half of its shingles' hashes; 0 without words."""
    words = text.encode().lower().split()
    n = max(1, len(words) - shingle + 1)
    if not words:
        return 0
    if n == 1:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = words[at : at + SHINGLES_AT_ONCE + shingle - 1]
        runs = map(b" ".join, zip(*(part[i:] for i in range(shingle)), strict=False))
        hashes = np.array([digest(run, SEED) for run in runs], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(shingle: int = 4) -> Callable[[Column], Column]:
    """A function from a text column to structs with the `print`, as a signed number. Null counts as empty."""

    def rows(batches: Iterator[pa.Array]) -> Iterator[list[tuple]]:
        for texts in batches:
            values = np.array([fingerprint(t, shingle) for t in texts.to_pylist()], np.uint64).view(np.int64)
            yield [(v,) for v in values.tolist()]

    return text_function(rows, "print long")


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each pair of positions; `labels` holds each group's smallest position."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != (up := labels[labels])).any():
            labels[:] = up


def trie_join(prints: np.ndarray, cuts: np.ndarray, max_bits: int) -> np.ndarray:
    """Labels of linked fingerprints. `cuts` bounds groups of `prints`, each sorted; only pairs within a group are compared."""
    labels, ones = np.arange(len(prints)), {}
    # pairs of trie nodes: two ranges of positions and the bits in which their paths differ
    todo = [(0, np.column_stack([cuts[:-1], cuts[1:], cuts[:-1], cuts[1:], np.zeros(len(cuts) - 1, np.int64)]))]
    while todo:
        depth, pairs = todo.pop()
        if len(pairs) > NODE_PAIRS_AT_ONCE:
            todo += [(depth, part) for part in np.array_split(pairs, 2)]
            continue
        sizes = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        small = (sizes <= SMALL) | (depth == 64)
        _compare(prints, labels, pairs[small], max_bits)
        pairs = pairs[~small]
        if not len(pairs):
            continue
        if depth not in ones:
            ones[depth] = np.concatenate([[0], np.cumsum(prints >> np.uint64(63 - depth) & np.uint64(1), dtype=np.int64)])
        total = ones[depth]
        low_a, high_a, low_b, high_b, errors = pairs.T
        mid_a, mid_b = high_a - (total[high_a] - total[low_a]), high_b - (total[high_b] - total[low_b])
        same = low_a == low_b
        children = np.concatenate(
            [
                np.column_stack([low_a, mid_a, low_b, mid_b, errors]),
                np.column_stack([mid_a, high_a, mid_b, high_b, errors]),
                np.column_stack([low_a, mid_a, mid_b, high_b, errors + 1]),
                np.column_stack([mid_a, high_a, low_b, mid_b, errors + 1])[~same],
            ]
        )
        alive = (children[:, 4] <= max_bits) & (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3])
        todo.append((depth + 1, children[alive]))
    return labels


def _compare(prints: np.ndarray, labels: np.ndarray, pairs: np.ndarray, max_bits: int) -> None:
    """Compare all fingerprints below each node pair and join those within `max_bits`."""
    width = pairs[:, 3] - pairs[:, 2]
    sizes = (pairs[:, 1] - pairs[:, 0]) * width
    for part in np.array_split(np.arange(len(pairs)), 1 + int(sizes.sum()) // 4_000_000):
        n = sizes[part]
        owner = np.repeat(part, n)
        place = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
        a, b = pairs[owner, 0] + place // width[owner], pairs[owner, 2] + place % width[owner]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        join_labels(labels, a[near & (a != b)], b[near & (a != b)])


def block_masks(count: int, max_bits: int) -> list[int]:
    """Masks of which one covers equal bits of any two near fingerprints; the more fingerprints, the more bits each has."""
    agreeing = 1
    while count >> 64 * agreeing // (max_bits + agreeing) > 64 and agreeing < 4:
        agreeing += 1
    edges = np.linspace(0, 64, max_bits + agreeing + 1).astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, agreeing)]


def near_links(prints: DataFrame, count: int, max_bits: int) -> DataFrame:
    """Links (`a`, `b`) that connect all near fingerprints of the column `print`, which holds `count` distinct ones.

    A task reports for each fingerprint one link to its group, not all pairs.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, waiting = [np.zeros(0, np.int64)] * 3, 0
        held: list[list[np.ndarray]] = []

        def joined(last: bool) -> pa.RecordBatch:
            nonlocal rest, held, waiting
            mask, shared, prints = (np.concatenate(c) for c in zip(rest, *held, strict=True))
            starts = np.flatnonzero(np.diff(mask, prepend=-1) | (np.diff(shared, prepend=0) != 0))
            end = len(mask) if last or not len(starts) else int(starts[-1])  # the last group may go on
            rest, held, waiting = [mask[end:], shared[end:], prints[end:]], [], 0
            cuts = np.append(starts[starts < end], end)
            prints = prints[:end].view(np.uint64)
            group = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
            prints = prints[np.lexsort((prints, group))]
            labels = trie_join(prints, cuts, max_bits) if end else np.zeros(0, np.int64)
            moved = np.flatnonzero(labels != np.arange(end))
            signed = prints.view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(signed[moved]), pa.array(signed[labels[moved]])], names=["a", "b"])

        for batch in batches:
            held.append([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("mask", "shared", "print")])
            waiting += len(batch)
            if waiting >= max(PRINTS_AT_ONCE, len(rest[0])):
                yield joined(last=False)
        yield joined(last=True)

    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = [
        F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(signed(mask)).cast("long")).alias("shared"))
        for i, mask in enumerate(block_masks(count, max_bits))
    ]
    keyed = prints.select("print", F.explode(F.array(*keys)).alias("key")).select("key.mask", "key.shared", "print")
    return keyed.repartition("mask", "shared").sortWithinPartitions("mask", "shared").mapInArrow(linked, "a long, b long")


def near_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of near-duplicate texts, one row per row of `docs` (`doc_id`, `text`; other columns are ignored).

    Texts are linked if their fingerprints differ in at most `max_bits` bits.
    `component_id` is the smallest `doc_id` reachable over links, `kept` marks
    one row of each component: the first with that `doc_id`. `row` is the key
    that `with_row_key` gives. Texts without words, null ones too, have
    fingerprint 0 and are linked like any other. A null `doc_id` counts as
    largest. An empty table gives no rows.
    """
    small_batches(docs.sparkSession)
    found = fingerprints(shingle)(F.col("text"))["print"]
    texts = with_row_key(docs, "row").select("row", "doc_id", found.alias("print")).checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    prints = texts.groupBy("print").agg(F.min(first).alias("first"), F.count("*").alias("copies")).checkpoint()
    different, total = prints.agg(F.count("*"), F.sum("copies")).first()
    links = components(near_links(prints, different, max_bits)).select(F.col("a").alias("print"), F.col("b").alias("label"))
    labelled = prints.join(links, "print", "left").withColumn("label", F.coalesce("label", "print"))
    least = labelled.groupBy("label").agg(F.min("first").alias("least"))
    found = labelled.join(least, "label").select("print", "copies", "least").checkpoint()
    return with_group(texts, found, "print", "copies", total or 0).select(
        "row", "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("least.doc_id").alias("component_id"), (F.col("row") == F.col("least.row")).alias("kept")
    )
