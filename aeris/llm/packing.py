"""Packing tokenised documents into fixed-size training sequences by multiway number partitioning.

A document's full windows stand alone; the rest of its ids is cut into pieces
of at most a quarter window. Blocks of pieces are then spread over windows by Karmarkar-Karp differencing: partial
partitions with the widest spread are merged first, the fullest window of one
with the emptiest of the other, until one partition with nearly equal windows
is left. If its fullest window is over capacity, the block gets one window
more and is spread again.

Each task packs what it reads, block by block, so nothing is shuffled and
memory does not grow with the table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from aeris.llm.arrow import small_batches
from aeris.llm.bpe import codec

WINDOW = 2048
BLOCK_WINDOWS = 128
"""Pieces are packed as soon as they nearly fill so many windows; bounds the memory and time of a block."""

FIELDS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def spread(lengths: list[int], windows: int) -> list[list[int]]:
    """Positions of `lengths` dealt to at most `windows` windows with nearly equal sums."""
    order = count()
    # a partial partition: minus its spread, a tie-break, and its filled windows as (sum, positions), fullest first
    partial = [(-length, next(order), [(length, [i])]) for i, length in enumerate(lengths)]
    heapify(partial)
    while len(partial) > 1:
        a, b = heappop(partial)[2], heappop(partial)[2]
        free = windows - len(a)
        kept = len(a) - len(b[free:])
        met = [(x + y, in_a + in_b) for (x, in_a), (y, in_b) in zip(reversed(a[kept:]), b[free:], strict=True)]
        merged = sorted(a[:kept] + b[:free] + met, key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heappush(partial, (least - merged[0][0], next(order), merged))
    return [members for _, members in partial[0][2]] if partial else []


def pack(lengths: list[int], window: int = WINDOW) -> list[list[int]]:
    """Positions of `lengths` (each at most `window`) in nearly equal windows, as few as stay within capacity."""
    windows = -(-sum(lengths) // window)
    while True:
        found = spread(lengths, windows)
        if all(sum(lengths[i] for i in members) <= window for members in found):
            return found
        windows += 1


def pack_documents(docs: DataFrame, vocabulary: bytes, end_id: int, window: int = WINDOW, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Where every piece of every document lies in the training sequences.

    `docs` has `doc_id` and `text`; other columns are ignored. A document's
    ids are those of its text (none for null or empty) and `end_id`. One row
    per piece: `start` and `length` in the document's `doc_tokens` ids, the
    CRC-32 of its ids as little-endian 32-bit numbers, and its place: a
    `sequence_id` and the `offset` there. Offsets run without gaps from 0 and
    no sequence holds more than `window` ids. Repeated rows are packed each
    for itself; an empty table gives no rows.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, numbers = codec(vocabulary), count(TaskContext.get().partitionId() << 32)
        pieces: list[tuple] = []
        filled = 0

        def placed(blocks: list[list[tuple]]) -> pa.RecordBatch:
            rows = []
            for members in blocks:
                sequence, offset = next(numbers), 0
                for piece in members:
                    rows.append((*piece, sequence, offset))
                    offset += piece[2]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=FIELDS)

        def block() -> pa.RecordBatch:
            return placed([[pieces[i] for i in members] for members in pack([p[2] for p in pieces], window)])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.array([*encoder.merge(text or ""), end_id], "<u4")
                whole = len(ids) // window * window
                cuts = [*range(0, whole, window), *range(whole, len(ids), window // 4), len(ids)]
                new = [(doc_id, a, b - a, zlib.crc32(ids[a:b]), len(ids)) for a, b in zip(cuts, cuts[1:], strict=False)]
                if full := [[p] for p in new if p[2] == window]:
                    yield placed(full)
                for piece in new[len(full) :]:
                    if filled + piece[2] > block_windows * window:
                        yield block()
                        pieces, filled = [], 0
                    pieces.append(piece)
                    filled += piece[2]
        if pieces:
            yield block()

    small_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(packed, ", ".join(f"{name} long" for name in FIELDS))
