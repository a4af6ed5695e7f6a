"""Removal of passages that documents with smaller ids hold, down to windows of a few words.

Recompression parses all texts into symbols that are alike wherever a passage
stands, and every window of words has one such symbol inside it. A first
exchange finds the symbols that several documents share. Only windows around
these take part in the second, which compares the windows themselves.

Both exchanges send entries to shards, packed by column. A task sends each key
once for all the documents it has read and settles the rest itself, so a
passage that a third of the documents hold loads no shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeris.llm.arrow import small_batches, utf8_buffer, with_row_key
from aeris.llm.recompression import ODD, anchors, mix

SHARD_BYTES = 25_000_000
"""Text behind one shard; a task holds the entries of one shard at a time."""

ENTRIES_AT_ONCE, ENTRIES_PER_PIECE = 500_000, 2_000
KEY, CHECK, DOC, ROW, PLACE = range(5)
"""The rows of an array of entries: what is compared, who has it, and where."""

BYTES_AT_ONCE = 50_000
WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
INVERSE = np.uint64(pow(int(ODD[0]), -1, 1 << 64))
POWERS = tuple(np.full(BYTES_AT_ONCE + 1, k, np.uint64).cumprod() for k in (ODD[0], INVERSE))
BYTE_NUMBERS = np.random.default_rng(0).integers(0, 1 << 64, (2, 256), np.uint64)

NO_ID = np.iinfo(np.int64).max
UPPER = np.int64(-1) << 32
CHECK_BITS = np.uint64(0xFFFFFF0000000000)
"""Bits of a window's second hash that are sent; the whole first one and the choice of shard tell windows apart too."""


def word_names(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of every word of all texts, and how many words each text has.

    A hash adds up a random number for each byte times a power for its place;
    running sums over all bytes give the sums of all words at once.
    """
    raw, offsets = utf8_buffer(texts.fill_null(""))
    dark = np.concatenate([[False], ~WHITE[raw], [False]])
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True  # words end where texts do
    starts, stops = np.flatnonzero(dark[1:] & (edge | ~dark[:-1])), np.flatnonzero(dark[:-1] & (edge | ~dark[1:]))
    names = np.empty((2, len(starts)), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(stops, starts[at] + BYTES_AT_ONCE)))
        part, first, last = raw[starts[at] : stops[to - 1]], starts[at:to] - starts[at], stops[at:to] - starts[at]
        powers, inverse = POWERS if len(part) <= BYTES_AT_ONCE else (np.full(len(part) + 1, k[0], np.uint64).cumprod() for k in POWERS)
        for name, numbers in zip(names, BYTE_NUMBERS, strict=True):
            sums = np.concatenate([[np.uint64(0)], np.cumsum(numbers[part] * powers[: len(part)])])
            name[at:to] = mix((sums[last] - sums[first]) * inverse[first], np.uint64(1))
        at = to
    return names, np.diff(np.searchsorted(starts, offsets))


def window_names(names: np.ndarray, width: int) -> np.ndarray:
    """A name for each window of `width` words."""
    found = np.zeros(max(0, len(names) - width + 1), np.uint64)
    for i in range(width):
        found = found * ODD[0] + names[i : i + len(found)]
    return found


def pack(entries: np.ndarray, gaps: int) -> Iterator[bytes]:
    """Entries in pieces, with equal bytes side by side, so that they compress well. Rows from `gaps` on hold their steps."""
    for at in range(0, entries.shape[1], ENTRIES_PER_PIECE):
        piece = entries[:, at : at + ENTRIES_PER_PIECE].copy()
        piece[gaps:, 1:] -= piece[gaps:, :-1].copy()
        yield piece.view(np.uint8).reshape(len(piece), -1, 8).transpose(0, 2, 1).tobytes()


def unpack(pieces: list[bytes], size: int, gaps: int) -> np.ndarray:
    """The entries, of `size` numbers each, that `pack` made the pieces of."""
    found = [np.zeros((size, 0), np.int64)]
    for piece in pieces:
        entries = np.frombuffer(piece, np.uint8).reshape(size, 8, -1).transpose(0, 2, 1).copy(order="C").view(np.int64)[:, :, 0]
        entries[gaps:] = entries[gaps:].cumsum(axis=1)
        found.append(entries)
    return np.concatenate(found, axis=1)


def settle(entries: np.ndarray, smaller: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted entries, which of them another document shares, and which are the first of their key.

    With `smaller`, only a document with a smaller id counts.
    """
    entries = entries[:, np.lexsort(entries[[ROW, DOC, CHECK, KEY]])]
    new, again = np.ones(entries.shape[1], bool), np.zeros(entries.shape[1], bool)
    same = (entries[:, 1:] == entries[:, :-1])[[KEY, CHECK, ROW]]
    new[1:], again[1:] = ~(same[0] & same[1]), same.all(axis=0)
    entries, new = entries[:, ~again], new[~again]
    group = np.cumsum(new) - 1
    least = entries[DOC, new]
    most = entries[DOC, np.append(new[1:], True)] if len(new) else least
    return entries, entries[DOC] > least[group] if smaller else (least < most)[group], new


def grouped(rows: DataFrame, key: str, work: Callable[[int, list[bytes]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What `work` makes of each `key` of `rows` and all its pieces of `content`, one key at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, []
        for batch in batches:
            for at, content in zip(batch[key].to_pylist(), batch["content"].to_pylist(), strict=True):
                if at != last and held:
                    yield from work(last, held)
                    held = []
                last = at
                held.append(content)
        if held:
            yield from work(last, held)

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def dealt_pieces(entries: np.ndarray, to: np.ndarray, order: list[int], gaps: int, name: str) -> pa.RecordBatch:
    """Packed entries for each number of `to`, sorted by the given rows, the last first."""
    place = np.lexsort([*entries[order], to])
    known, first = np.unique(to[place], return_index=True)
    parts = [(k, piece) for k, part in zip(known.tolist(), np.split(entries[:, place], first[1:], axis=1), strict=False) for piece in pack(part, gaps)]
    columns = zip(*parts, strict=True) if parts else [[], []]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.binary()), strict=True)], names=[name, "content"])


def shared_places(entries: Callable[[pa.RecordBatch], np.ndarray], rows: DataFrame, shards: int, smaller: bool) -> DataFrame:
    """For each `row` the packed `places` of the entries that another document shares.

    `entries` finds the entries in a batch of `rows`. A place below 0 needs no
    answer. Answers travel packed too, to as many `buckets` of rows as there
    are shards; those that a task can give itself have a negative shard.
    """

    def answers(found: np.ndarray) -> pa.RecordBatch:
        return dealt_pieces(found[[ROW, PLACE]], found[ROW] % shards, [1, 0], 0, "bucket")

    def settled_here(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        all_, shared, new = settle(np.concatenate(found, axis=1), smaller)
        told = answers(all_[:, shared])
        yield pa.RecordBatch.from_arrays([pc.subtract(-1, told["bucket"]), told["content"]], names=["shard", "content"])
        asks = ~shared if smaller else ~shared | new
        sent, known = all_[:, asks], shared[asks]
        sent[PLACE, known] = -1
        shard = (sent[KEY].view(np.uint64) % np.uint64(shards)).astype(np.int64)
        if not smaller:
            sent[KEY] &= UPPER  # a rare mix-up here only makes more windows take part
        yield dealt_pieces(sent, shard, [PLACE, ROW], DOC, "shard")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(entries(batch))
            if sum(e.shape[1] for e in held) > ENTRIES_AT_ONCE:
                yield from settled_here(held)
                held = []
        if held:
            yield from settled_here(held)

    def answer(shard: int, pieces: list[bytes]) -> Iterator[pa.RecordBatch]:
        if shard < 0:
            yield pa.RecordBatch.from_arrays([pa.array([-1 - shard] * len(pieces), pa.int64()), pa.array(pieces)], names=["bucket", "content"])
        else:
            all_, shared, _ = settle(unpack(pieces, 5, DOC), smaller)
            yield answers(all_[:, shared & (all_[PLACE] >= 0)])

    def by_row(_: int, pieces: list[bytes]) -> Iterator[pa.RecordBatch]:
        found = unpack(pieces, 2, 0)
        found = found[:, np.argsort(found[0], kind="stable")]
        rows, first = np.unique(found[0], return_index=True)
        places = [part.tobytes() for part in np.split(found[1].astype(np.int32), first[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(places[: len(rows)], pa.binary())], names=["row", "places"])

    told = grouped(rows.mapInArrow(send, "shard long, content binary"), "shard", answer, "bucket long, content binary")
    return grouped(told, "bucket", by_row, "row long, places binary")


def entries_of(batch: pa.RecordBatch, counts: np.ndarray, at: np.ndarray, key: np.ndarray, check: np.ndarray) -> np.ndarray:
    """Entries for the windows that start at the words `at`, counted over all texts of a batch."""
    ends = np.cumsum(counts)
    owner = np.searchsorted(ends, at, side="right")
    docs = batch["doc_id"].fill_null(NO_ID).to_numpy()
    return np.stack([key.view(np.int64), check.view(np.int64), docs[owner], batch["row"].to_numpy()[owner], at - (ends - counts)[owner]])


def whole(counts: np.ndarray, width: int) -> np.ndarray:
    """For each window over the words of all texts whether it lies in one text."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner[: max(0, len(owner) - width + 1)] == owner[width - 1 :]


def places_of(batch: pa.RecordBatch, counts: np.ndarray) -> np.ndarray:
    """The `places` of a batch, counted over the words of all its texts."""
    starts = np.cumsum(counts) - counts
    found = [np.frombuffer(p, np.int32) + start for p, start in zip(batch["places"].to_pylist(), starts, strict=True) if p]
    return np.concatenate([np.zeros(0, np.int64), *found])


def covered(names: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """Which words of one text lie in a window that is equal to one of those at `places`."""
    first, second = (window_names(names[i], width) for i in range(2))
    order = places[np.argsort(first[places])]
    at = order[np.minimum(np.searchsorted(first[order], first), len(order) - 1)]
    gone = np.flatnonzero((first == first[at]) & (second == second[at]))
    edges = np.zeros(names.shape[1] + 1, np.int64)
    edges[gone] += 1
    edges[gone + width] -= 1
    return np.cumsum(edges[:-1]) > 0


def drop_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Every document of `docs` (`doc_id`, `text`) without the passages that documents with a smaller id hold.

    Words stand between spaces, tabs and line breaks. A word goes if it lies in
    `width` consecutive words that also occur in a document with a smaller
    `doc_id`, as the input has it. Returns `doc_id`, `n_words` before,
    `n_removed` and `text`, the words kept, joined by single spaces.

    Other columns are ignored. A null text has no words. Rows that share a
    `doc_id` take nothing from each other; a null `doc_id` counts as largest.
    An empty table gives no rows.
    """

    def symbols(batch: pa.RecordBatch) -> np.ndarray:
        names, counts = word_names(batch["text"])
        found = anchors(names[0], width)
        first = whole(counts, width)
        first[1:] &= (found[1:] != found[:-1]) | ~first[:-1]  # neighbours mostly have the same
        at = np.flatnonzero(first)
        return entries_of(batch, counts, at, found[at], np.zeros(len(at), np.uint64))

    def windows(batch: pa.RecordBatch) -> np.ndarray:
        batch = batch.filter(batch["places"].is_valid())
        names, counts = word_names(batch["text"])
        found = anchors(names[0], width)
        at = np.flatnonzero(whole(counts, width) & np.isin(found, found[places_of(batch, counts)]))
        first, second = (window_names(names[i], width)[at] for i in range(2))
        return entries_of(batch, counts, at, first, second & CHECK_BITS)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True):
                words = (text or "").encode().split()
                if places:
                    gone = covered(word_names(pa.array([text]))[0], np.frombuffer(places, np.int32), width)
                    found.append((len(words), int(gone.sum()), b" ".join(compress(words, (~gone).tolist()))))
                else:
                    found.append((len(words), 0, b" ".join(words)))
            totals, removed, texts = zip(*found, strict=True) if found else [[]] * 3
            columns = [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])

    small_batches(docs.sparkSession)
    rows = with_row_key(docs, "row").select("row", "doc_id", "text")
    shards = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES
    dealt = rows.repartition("row")  # both joins below use this exchange
    shared = shared_places(symbols, rows, shards, smaller=False)
    repeated = shared_places(windows, dealt.join(shared, "row", "left"), shards, smaller=True)
    return dealt.join(repeated, "row", "left").select("doc_id", "text", "places").mapInArrow(kept, "doc_id long, n_words long, n_removed long, text string")
