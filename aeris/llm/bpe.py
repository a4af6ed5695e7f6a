"""Byte-level BPE encoding and decoding by speculation and verification.

A word's greedy longest-match tokens are usually its BPE tokens. They are
exactly that when every adjacent pair is compatible, that is, when encoding
the pair's joined bytes gives the pair back. Pairs are checked in one
vectorised walk back through the merges that made them; only words with an
incompatible pair go through the merge loop.

Repeated words are looked up instead of encoded again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column

from aeris.llm.arrow import text_function

PRETOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
"""The split pattern of byte-level BPE vocabularies: tokens never cross these words."""

DOUBLE_SPACE = re.compile(r"\s\s")
"""Only before such a run does the pattern's look-ahead matter; without it, splitting is faster."""

LONG_SPACE = regex.compile(r"\p{White_Space}{1000,}")
"""Runs so long that the look-ahead is worked out here: the pattern's own would run out of stack."""

KEPT_ENTRIES = 100_000
"""Words remembered with their ids; a full table is emptied, which bounds a worker's memory."""

KEPT_LENGTH = 64
"""Longer words are encoded each time instead of remembered."""

NEVER = np.int64(1) << 40
NO_TEXT = b"\xff"
"""A byte that no UTF-8 text has; keeps words apart when many are matched at once."""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if printable, else the next free code from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary in the `tokenizers` JSON format.

    Gives the ids that the `tokenizers` library gives without a
    post-processor; strings of added special tokens inside a text become
    their ids. Empty texts have no ids.
    """

    def __init__(self, spec: bytes) -> None:
        spec = json.loads(spec)
        pre, model, added = spec["pre_tokenizer"], spec["model"], spec["added_tokens"]
        plain = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
        if not plain or spec["normalizer"] or pre["type"] != "ByteLevel" or pre["add_prefix_space"] or not pre["use_regex"]:
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that strip or match whole words are not supported")
        letters = byte_letters()
        self.ids = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()}
        self.specials = {t["content"]: t["id"] for t in added}
        self.special = re.compile(f"({'|'.join(map(re.escape, sorted(self.specials, key=len, reverse=True)))})") if added else None
        self.size = 1 + max([*self.ids.values(), *self.specials.values()])
        self.bytes = [b""] * self.size
        for token, i in [*self.ids.items(), *((s.encode(), i) for s, i in self.specials.items())]:
            self.bytes[i] = token
        self.tokens = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.tokens.add_word(token.decode("latin-1"), i)
        self.tokens.make_automaton()
        self._merges(model)
        self.words: dict[str, bytes] = {}

    def _merges(self, model: dict) -> None:
        vocab, n = model["vocab"], self.size
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        left, right = (np.array([vocab[p[k]] for p in pairs], np.int64) for k in (0, 1))
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        if (np.diff(made) <= 0).any() or any(NO_TEXT in t and t != NO_TEXT for t in self.ids):
            raise ValueError("token ids must follow the order of the merges, and tokens must be parts of UTF-8 texts")
        self.exact, self.exact_single = (
            tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=self.ids, special_tokens=self.specials)
            for pattern in (PRETOKENS.pattern, PRETOKENS.pattern.replace(r"|\s+(?!\S)", ""))
        )
        order = np.argsort(left * n + right)
        self.keys, self.ranks = (left * n + right)[order], order
        # how each token came to be: its merge's rank (-1: a single byte) and two parts
        self.born, self.left, self.right = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64)
        self.born[made], self.left[made], self.right[made] = np.arange(len(pairs)), left, right
        # whether a token's own bytes encode to it
        self.whole = np.ones(n, bool)
        for token, a, b, good in zip(made, left, right, self.compatible(left, right, np.arange(len(pairs))), strict=True):
            self.whole[token] = good and self.whole[a] and self.whole[b]

    # -- verification -----------------------------------------------------

    def compatible(self, a: np.ndarray, b: np.ndarray, used: np.ndarray | None = None) -> np.ndarray:
        """Whether each pair of tokens is what encoding its joined bytes gives.

        Goes back in time from both finished tokens, always undoing the newest
        merge at the boundary. The pair fails if a merge across the boundary
        would have come before the merges that used up its two sides. `used`
        gives the rank of the merge that used up both tokens of a pair, if any.
        """
        good, at = np.ones(len(a), bool), np.arange(len(a))
        used_a = used_b = np.full(len(a), NEVER) if used is None else used
        while len(at):
            key = a * self.size + b
            spot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where(self.keys[spot] == key, self.ranks[spot], NEVER)
            # equal merges go from left to right, so the right side yields to one of equal rank
            crossed = (rank < used_a) & (rank <= used_b) & (rank < NEVER)
            good[at[crossed]] = False
            born_a, born_b = self.born[a], self.born[b]
            go = ~crossed & ((born_a >= 0) | (born_b >= 0))
            at, a, b, used_a, used_b, born_a, born_b = (x[go] for x in (at, a, b, used_a, used_b, born_a, born_b))
            undo = born_a > born_b
            used_a, used_b = np.where(undo, born_a, used_a), np.where(undo, used_b, born_b)
            a, b = np.where(undo, self.right[a], a), np.where(undo, b, self.left[b])
        return good

    # -- encoding ---------------------------------------------------------

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit numbers: speculate on all, verify all, merge the failing ones."""
        joined = NO_TEXT.join(map(str.encode, words)) + NO_TEXT
        flat = np.fromiter(map(itemgetter(1), self.tokens.iter_long(joined.decode("latin-1"))), np.int64)
        ends = np.flatnonzero(flat == self.ids[NO_TEXT])
        pair = np.flatnonzero((flat[1:] != self.ids[NO_TEXT]) & (flat[:-1] != self.ids[NO_TEXT]))
        distinct, place = np.unique(flat[pair] * self.size + flat[pair + 1], return_inverse=True)
        good = self.compatible(distinct // self.size, distinct % self.size)
        wrong = np.concatenate([pair[~good[place]], np.flatnonzero(~self.whole[flat])])
        packed, stops = flat.astype("<u4").tobytes(), (4 * ends).tolist()
        found = [packed[a:b] for a, b in zip([0, *(s + 4 for s in stops)], stops, strict=False)]
        for i in np.unique(np.searchsorted(ends, wrong)).tolist():
            found[i] = np.array(self.exact_single.encode_ordinary(words[i]), "<u4").tobytes()
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, by speculation and verification."""
        if self.special is not None and any(s in t for s in self.specials for t in texts):
            parts = [self.special.split(t) for t in texts]  # every other part is a special token
            plain = iter(self._encode_plain([p for ps in parts for p in ps[::2]]))
            joined = [b"".join(self.specials[p].to_bytes(4, "little") if i % 2 else next(plain) for i, p in enumerate(ps)) for ps in parts]
        else:
            joined = self._encode_plain(texts)
        return [np.frombuffer(ids, "<u4") for ids in joined]

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > KEPT_ENTRIES:
            self.words.clear()
        words, split = self.words, [PRETOKENS.findall(t) for t in texts]
        if new := list(set(chain.from_iterable(split)).difference(words)):
            words.update(zip(new, self._encode_words(new), strict=True))
        found = [b"".join(map(words.__getitem__, ws)) for ws in split]
        for word in new:
            if len(word) > KEPT_LENGTH:
                del words[word]
        return found

    def merge(self, text: str, specials: bool = True) -> list[int]:
        """The ids of one text by merging all its words, for callers that need no speculation.

        Without `specials`, strings of special tokens are ordinary text.
        """
        if not specials or self.special is None or not any(s in text for s in self.specials):
            return self._merge_plain(text)
        parts = enumerate(self.special.split(text))  # every other part is a special token
        return [i for n, part in parts for i in ([self.specials[part]] if n % 2 else self._merge_plain(part))]

    def _merge_plain(self, text: str) -> list[int]:
        if not DOUBLE_SPACE.search(text):
            return self.exact_single.encode_ordinary(text)
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):  # each a word of its own, but for a last character that the next word may take
            end = run.end() - (run.end() < len(text))
            ids += self.exact.encode_ordinary(text[at : run.start()])
            ids += self.exact_single.encode_ordinary(text[run.start() : end])
            at = end
        return ids + self.exact.encode_ordinary(text[at:])

    # -- decoding ---------------------------------------------------------

    def decode(self, ids: list[int]) -> str:
        """The text of `ids`, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(spec: bytes) -> BytePairCodec:
    """The codec of a vocabulary file's content, kept for the worker's later tasks."""
    return BytePairCodec(spec)


def round_trips(spec: bytes) -> Callable[[Column], Column]:
    """A function from a text column to structs about its encoding: `n_tokens`, `ids_sha256`, `decoded_sha256`.

    The digests are of the ids in decimal, joined by commas, and of the text
    decoded from them. Null counts as empty.
    """

    def rows(batches: Iterator[pa.Array]) -> Iterator[list[tuple]]:
        found = codec(spec)
        for texts in batches:
            yield [
                (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(found.decode(ids).encode()).hexdigest())
                for ids in (i.tolist() for i in found.encode(texts.to_pylist()))
            ]

    return text_function(rows, "n_tokens long, ids_sha256 string, decoded_sha256 string")
