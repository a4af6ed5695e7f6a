"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters is
the product of its letters' vectors, each permuted (rotated) by its place in
the run, so the order matters. A text's profile is the sum of its runs'
vectors; a language's prototype is the sum of the unit profiles of its
labelled texts. A text gets the language whose prototype has the largest
cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeris.llm.arrow import small_batches, text_function

DIMENSIONS = 2_048
SEED = 7
SPACE, LETTERS = 0, 255
SLICE_CHARS = 2_000_000
"""Texts are profiled in slices of about so many characters in all; longer ones in several slices."""

RUNS_AT_ONCE = 2_048

LABELLED_TEXTS = 8_000
"""About so many different labelled texts of each language are enough to fit its prototype."""

UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For each code point its lower-case letter's number from 1 to `LETTERS`, or 0 if it is no letter."""
    codes = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            codes[point] = 1 + ord(char.lower()[0]) % LETTERS
    return codes


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    return np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (LETTERS + 1, DIMENSIONS))


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """The vector of each run of three letters, given as one number of three bytes."""
    vectors = letter_vectors()
    first, second, third = vectors[runs >> 16], vectors[runs >> 8 & 255], vectors[runs & 255]
    return np.roll(first, 2, axis=1) * np.roll(second, 1, axis=1) * third


def profiles(texts: list[str]) -> np.ndarray:
    """One row per text: its profile scaled to unit length, or zeros if it has no letter."""
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    chunk: list[tuple[int, str]] = []
    chars = 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), SLICE_CHARS):
            piece = text[max(0, at - 2) : at + SLICE_CHARS]
            if chars + len(piece) > SLICE_CHARS and chunk:
                _add_profiles(total, chunk)
                chunk, chars = [], 0
            chunk.append((i, piece))
            chars += len(piece)
    if chunk:
        _add_profiles(total, chunk)
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def _add_profiles(total: np.ndarray, chunk: list[tuple[int, str]]) -> None:
    points = np.frombuffer("".join(f" {t} " for _, t in chunk).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = letter_codes()[points]
    owner = np.repeat(np.arange(len(chunk)), [len(t) + 2 for _, t in chunk])
    kept = (codes > 0) | (np.roll(codes, 1) > 0)  # runs of other characters count as one space
    kept[np.flatnonzero(np.diff(owner, prepend=-1))] = True
    codes, owner = codes[kept], owner[kept]
    whole = (codes[1:-1] > 0) & (owner[:-2] == owner[2:])
    runs, owner = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[whole], owner[1:-1][whole]
    found = np.zeros(1 << 24, bool)
    found[runs] = True
    names = np.flatnonzero(found)
    for low in range(0, len(names), RUNS_AT_ONCE):  # bounds the table below for texts with many different runs
        part = names[low : low + RUNS_AT_ONCE]
        here = slice(None) if len(part) == len(names) else (runs >= part[0]) & (runs <= part[-1])
        cells = owner[here] * len(part) + _places(part)[runs[here]]
        table = np.bincount(cells, minlength=len(chunk) * len(part)).reshape(len(chunk), len(part))
        np.add.at(total, [i for i, _ in chunk], table.astype(np.float32) @ run_vectors(part))


def _places(names: np.ndarray) -> np.ndarray:
    places = np.empty(1 << 24, np.int32)  # only the entries of `names` are ever read
    places[names] = np.arange(len(names))
    return places


def fit_languages(labelled: DataFrame, per_language: int = LABELLED_TEXTS) -> dict[str, list[float]]:
    """Language prototypes from the columns `text` and `lang`; rows with a null in either are left out.

    Each language is learned from about `per_language` of its different texts,
    chosen by a hash of the text; copies of a text count once. Profiles are summed on the executors; what comes back
    is one vector per language.
    """
    labelled = labelled.select("text", "lang").dropna()
    different = labelled.select("lang", F.xxhash64("text")).distinct()
    sizes = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003).distinct()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            found, langs = profiles(batch["text"].to_pylist()), np.array(batch["lang"].to_pylist(), object)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + found[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(total)], names=["lang", "d", "v"])

    small_batches(labelled.sparkSession)
    rows = chosen.mapInArrow(summed, "lang string, d int, v double").groupBy("lang", "d").agg(F.sum("v").alias("v")).collect()
    prototypes = {lang: np.zeros(DIMENSIONS) for lang in sorted({r["lang"] for r in rows})}
    for r in rows:
        prototypes[r["lang"]][r["d"]] = r["v"]
    return {lang: (v / max(np.linalg.norm(v), 1e-9)).tolist() for lang, v in prototypes.items()}


def detect_language(prototypes: dict[str, list[float]]) -> Callable[[Column], Column]:
    """A function from a text column to structs `lang_pred`, `score`.

    `score` is the cosine with the chosen prototype, at least 0; of equal
    languages the alphabetically first wins. Texts that are null or have no
    letter get `und` and 0, and so does every text if no language was learned.
    """

    def rows(batches: Iterator[pa.Array]) -> Iterator[list[tuple]]:
        names, matrix = list(prototypes), np.array(list(prototypes.values()), np.float32)
        for texts in batches:
            found = profiles(texts.to_pylist())
            if not names or not len(found):
                yield [(UNKNOWN, 0.0)] * len(found)
                continue
            cosines, known = found @ matrix.T, found.any(axis=1)
            best = cosines.argmax(axis=1)
            yield [(names[b], min(1.0, max(0.0, float(c[b])))) if k else (UNKNOWN, 0.0) for b, c, k in zip(best, cosines, known, strict=True)]

    return text_function(rows, "lang_pred string, score double")
