"""Alignment of two tokenizers' tokens over the same texts, with corpus-wide counts of linked ids.

A text's bytes are the columns of two incidence matrices, one row per token.
The first times the transposed second links the tokens that share a byte.
Where tokens of both end at the same byte, they are cut into groups; the
product of the group incidence matrices links all tokens of a group, and only
its size is worked out, since a group can be long.

The distinct linked ids of each text are stored, then counted over the
corpus. The commonest pairs, a bounded number, go to all tasks; the others are
joined, and none of them can be hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor

from aeris.llm.arrow import small_batches, with_row_key
from aeris.llm.bpe import KEPT_ENTRIES, KEPT_LENGTH, codec
from aeris.llm.incidence import Incidence
from aeris.llm.token_counts import SPACE, encoder
from aeris.session import run_folder

BLOCK_BYTES = 2_000_000
"""Bytes whose incidence matrices are multiplied at once."""

COMMON_PAIRS = 500_000
"""Linked ids whose counts are sent to all tasks: 12 bytes each."""

KEYS_AT_ONCE = 4_000_000
TOTALS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links")


class PieceVocabulary:
    """A SentencePiece encoder that remembers words, with the bytes of each of its pieces."""

    def __init__(self, model: bytes) -> None:
        self.encoder, self.divisible = encoder(model)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.encoder.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. Where no token crosses a single space, the words between are looked up."""
        if len(self.words) > KEPT_ENTRIES:
            self.words.clear()
        words, split = self.words, [SPACE.split(t) if self.divisible else [t] for t in texts]
        new = list(set(chain.from_iterable(split)).difference(words))
        words.update((w, np.array(ids, "<u4").tobytes()) for w, ids in zip(new, self.encoder.encode(new, num_threads=1), strict=True))
        found = [np.frombuffer(b"".join(map(words.__getitem__, ws)), "<u4") for ws in split]
        for word in new:
            if len(word) > KEPT_LENGTH:
                del words[word]
        return found


def labels(size: int, ends: str) -> np.ndarray:
    """Each id in decimal followed by each of `ends`, as bytes of one width."""
    return np.array([[f"{i}{end}".encode() for i in range(size)] for end in ends])


class Aligner:
    """Aligns a byte-level BPE vocabulary with a SentencePiece one."""

    def __init__(self, byte_spec: bytes, piece_model: bytes) -> None:
        self.codec, self.pieces = codec(byte_spec), PieceVocabulary(piece_model)
        self.size_b = len(self.pieces.bytes)
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in v.bytes]) for v in (self.codec, self.pieces))
        self.labels_a, self.labels_b = labels(self.codec.size, ",|"), labels(self.size_b, ",;")

    def tokens(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both encodings of each text with a space before it; none if one of them doesn't have exactly its bytes."""
        none = np.zeros(0, np.int64)
        for text, b in zip(texts, self.pieces.encode([t or "" for t in texts]), strict=True):
            spaced = f" {text or ''}"  # byte-level tokens always give it back
            same = text and b"".join(map(self.pieces.bytes.__getitem__, b.tolist())) == spaced.encode()
            yield (np.array(self.codec.merge(spaced, specials=False), np.int64), b.astype(np.int64)) if same else (none, none)

    def align(self, texts: list[str | None]) -> list[tuple]:
        """For each text its `TOTALS`, the digest of its groups, and its distinct linked ids with how often each occurs."""
        both = list(self.tokens(texts))
        a, b = (np.concatenate(side) for side in zip(*both, strict=True))
        last_a, last_b = (np.cumsum([len(t) for t in side]) for side in zip(*both, strict=True))  # where each text's tokens end
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        shared = np.concatenate([[0], np.cumsum(Incidence.of_owners(group_a).product_sizes(Incidence.of_runs(in_b)))])
        links_a, links_b = self._links(a, b, ends_a, ends_b, cuts)
        owner = np.searchsorted(last_a, links_a, side="right")
        links = np.searchsorted(owner, np.arange(len(texts) + 1))
        ids = a[links_a] * self.size_b + b[links_b]
        text = self._group_texts(a, b, group_a, group_b, in_a, in_b)
        found, at_a, at_b, at_text, at_group = [], 0, 0, 0, 0
        for i, (to_a, to_b) in enumerate(zip(last_a.tolist(), last_b.tolist(), strict=True)):
            pairs, times = np.unique(ids[links[i] : links[i + 1]], return_counts=True)
            n_a, n_b = to_a - at_a, to_b - at_b
            to_group = int(group_a[to_a - 1]) + 1 if n_a else at_group
            groups = text[at_text : at_text + n_a + n_b].tobytes().translate(None, b"\0")[:-1]
            totals = (n_a, n_b, to_group - at_group, int(links[i + 1] - links[i]), int(shared[to_a] - shared[at_a]))
            found.append((*totals, sha256(groups).hexdigest() if n_a else "", pairs, times))
            at_a, at_b, at_text, at_group = to_a, to_b, at_text + n_a + n_b, to_group
        return found

    def _links(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of tokens that share a byte: token-byte incidences multiplied in blocks, which end where a group ends."""
        found, at_a, at_b, at = [(np.zeros(0, np.int64),) * 2], 0, 0, 0
        while at < (cuts[-1] if len(cuts) else 0):
            at = cuts[min(np.searchsorted(cuts, at + BLOCK_BYTES), len(cuts) - 1)]
            to_a, to_b = np.searchsorted(ends_a, at) + 1, np.searchsorted(ends_b, at) + 1
            of_bytes = np.repeat(np.arange(to_b - at_b), self.lengths_b[b[at_b:to_b]])
            rows, columns = Incidence.of_runs(self.lengths_a[a[at_a:to_a]]).times(Incidence.of_owners(of_bytes))
            found.append((rows + at_a, columns + at_b))
            at_a, at_b = to_a, to_b
        return tuple(np.concatenate(side) for side in zip(*found, strict=True))

    def _group_texts(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> np.ndarray:
        """All ids in decimal, group by group, each group's first side before its second, with what follows each id."""
        text = np.zeros(len(a) + len(b), max(self.labels_a.dtype, self.labels_b.dtype, key=lambda t: t.itemsize))
        all_a, all_b = np.cumsum(in_a), np.cumsum(in_b)
        text[np.arange(len(a)) + (all_b - in_b)[group_a]] = self.labels_a[(np.arange(len(a)) + 1 == all_a[group_a]).astype(int), a]
        text[np.arange(len(b)) + all_a[group_b]] = self.labels_b[(np.arange(len(b)) + 1 == all_b[group_b]).astype(int), b]
        return text


@lru_cache(maxsize=1)
def aligner(byte_spec: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_spec, piece_model)


def packed(pairs: np.ndarray, times: np.ndarray) -> bytes:
    """Sorted pairs and how often each occurs, as gaps and counts with equal bytes side by side, which compress well."""
    gaps = np.concatenate([np.diff(pairs, prepend=0), times]).astype("<i8")
    return gaps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(content, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()
    return np.cumsum(both[: len(both) // 2]), both[len(both) // 2 :]


def count_pairs(aligned: DataFrame) -> DataFrame:
    """For each `pair` of linked ids the number of texts that have it, `texts`."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def table() -> pa.RecordBatch:
            found = np.unique(np.concatenate([np.zeros(0, np.int64), *waiting]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["pair", "texts"])

        for batch in batches:
            waiting += [unpacked(c)[0] for c in batch["pairs"].to_pylist()]
            if sum(map(len, waiting)) > KEYS_AT_ONCE:
                yield table()
                waiting = []
        yield table()

    return aligned.select("pairs").mapInArrow(counted, "pair long, texts long").groupBy("pair").agg(F.sum("texts").alias("texts"))


def align_tokens(docs: DataFrame, byte_spec: bytes, piece_model: bytes, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How the tokens of two vocabularies lie on each text of `docs` (`doc_id`, `text`; other columns are ignored).

    Side a encodes a space and the text by a byte-level BPE vocabulary, side b
    the text by a SentencePiece one, which adds the space itself. Per row:
    `n_a`, `n_b` tokens, `n_groups` between bytes where tokens of both end,
    `n_links` pairs of tokens that share a byte, `n_group_links` pairs that
    share a group, and the digest of all groups' ids. A pair of ids counts in
    each row that links it: `count_sum` adds these counts up over the row's
    links, `n_best` is the number of links with the highest count of their
    first id.

    Null and empty texts, and those that a vocabulary doesn't give back byte
    by byte, have no tokens: zeros and an empty digest. Repeated rows count
    each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    small_batches(spark)
    size_b = SentencePieceProcessor(model_proto=piece_model).get_piece_size()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, pairs, times = zip(*aligner(byte_spec, piece_model).align(batch["text"].to_pylist()), strict=True)
            content = pa.array(list(map(packed, pairs, times)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], *map(pa.array, columns), content], names=["row", "doc_id", *TOTALS, "groups_sha256", "pairs"])

    schema = f"row long, doc_id long, {', '.join(f'{t} long' for t in TOTALS)}, groups_sha256 string, pairs binary"
    path = f"{run_folder(spark, 'alignment')}/texts"
    with_row_key(docs, "row").select("row", "doc_id", "text").mapInArrow(aligned, schema).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)

    # one first id has at most as many pairs as the second vocabulary has ids
    best = F.max("texts").over(Window.partitionBy(F.expr(f"pair div {size_b}")))
    counts = count_pairs(stored).withColumn("best", F.col("texts") == best).checkpoint()
    top = counts.orderBy(F.desc("texts"), "pair").limit(common_pairs).toArrow().sort_by("pair")
    common = spark.sparkContext.broadcast([top[c].to_numpy() for c in ("pair", "texts", "best")])

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, texts, best = common.value
        for batch in batches:
            sums, rest = [], []
            for content in batch["pairs"].to_pylist():
                pairs, times = unpacked(content)
                at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                here = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                at, often = at[here], times[here]
                sums.append((int(often @ best[at]), int(often @ texts[at])))
                rest.append([{"pair": p, "times": t} for p, t in zip(pairs[~here].tolist(), times[~here].tolist(), strict=True)])
            kind = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
            columns = [pa.array(c, pa.int64()) for c in zip(*sums, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["row"], *columns, pa.array(rest, kind)], names=["row", "n_best", "count_sum", "rest"])

    found = stored.select("row", "pairs").mapInArrow(looked_up, "row long, n_best long, count_sum long, rest array<struct<pair: long, times: long>>")
    rare = found.select("row", F.inline("rest")).join(counts, "pair")
    rare = rare.select("row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("texts")).alias("count_sum"))
    sums = found.select("row", "n_best", "count_sum").union(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return stored.drop("pairs").join(sums, "row").select("doc_id", *TOTALS[:4], "n_best", "count_sum", "groups_sha256", "n_group_links")
