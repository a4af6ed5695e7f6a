"""Token counts of whole texts under a SentencePiece vocabulary, without keeping the tokens.

Texts are encoded in groups of about equal bytes, and long texts in parts.
Parts are cut at single spaces before a letter or digit, where no token
reaches across; each part gets back the space it lost as the word-start mark
that the encoder puts before every text. A literal U+2581 in the text is the
encoder's own sign for a space, so it counts as one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from aeris.llm.arrow import text_function

GROUP_BYTES = 1_000_000
PART_CHARS = 65_536
SPACE = re.compile(r"(?<=[^\s▁]) (?=\w)")


@lru_cache(maxsize=2)
def encoder(model: bytes) -> tuple[SentencePieceProcessor, bool]:
    """The encoder of a model file's content, and whether texts may be encoded in parts."""
    found = SentencePieceProcessor(model_proto=model)
    inner = any("▁" in found.id_to_piece(i).lstrip("▁") for i in range(found.get_piece_size()))
    same = found.encode("a b", out_type=str) == found.encode("a", out_type=str) + found.encode("b", out_type=str)
    return found, same and not inner


def parts(text: str, size: int = PART_CHARS) -> list[str]:
    """`text` in parts of about `size` characters, cut at single spaces; those spaces are left out."""
    found, at = [], 0
    while len(text) - at > size and (cut := SPACE.search(text, at + size)):
        found.append(text[at : cut.start()])
        at = cut.end()
    return [*found, text[at:]]


def count_tokens(texts: list[str], model: bytes) -> list[int]:
    """The number of tokens of each text."""
    processor, divisible = encoder(model)
    pieces = [parts(t) if divisible else [t] for t in texts]
    counts: list[int] = []
    group: list[str] = []
    filled = 0
    for part in (p for ps in pieces for p in ps):
        size = len(part.encode())
        if filled + size > GROUP_BYTES and group:
            counts += map(len, processor.encode(group, num_threads=1))
            group, filled = [], 0
        group.append(part)
        filled += size
    counts += map(len, processor.encode(group, num_threads=1))
    each = iter(counts)
    return [sum(next(each) for _ in ps) for ps in pieces]


def token_counts(model: bytes) -> Callable[[Column], Column]:
    """A function from a text column to structs `n_bytes` (UTF-8), `n_tokens`; null counts as empty."""

    def rows(batches: Iterator[pa.Array]) -> Iterator[list[tuple]]:
        for texts in batches:
            values = texts.to_pylist()
            sizes = [len(t.encode()) for t in values]
            yield list(zip(sizes, count_tokens(values, model), strict=True))

    return text_function(rows, "n_bytes long, n_tokens long")
