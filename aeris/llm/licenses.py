"""Licence detection: notice phrases and identifier tags by Aho-Corasick, tag expressions by operator precedence.

A text's words are put in one normal form, and an Aho-Corasick automaton finds
every phrase in it in one pass. Where it finds an identifier tag, the tag's
expression (``MIT OR Apache-2.0 AND (BSD-3-Clause WITH exception)``) is read
by the shunting-yard method.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column

from aeris.llm.arrow import text_function

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "all rights reserved": "reserved",
}
ACCEPTED = frozenset({"mit", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "isc", "cc0-1.0", "cc-by-4.0", "unlicense", "zlib"})
"""Identifiers of licences that allow any use with at most a notice."""

TAG = "spdx license identifier"

SEPARATORS = bytes(b for b in range(0x80) if not chr(b).isalnum())
WORD_FORM = bytes.maketrans(SEPARATORS + bytes(range(0x41, 0x5B)), b" " * len(SEPARATORS) + bytes(range(0x61, 0x7B)))
"""A-Z in lower case; every other byte below 0x80 that is no letter or digit becomes a space."""

TAG_LINE = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"\(|\)|[A-Za-z0-9.+:-]+")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}


@lru_cache(maxsize=1)
def phrases() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**BASE_PHRASES, **MORE_PHRASES, TAG: ""}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def postfix(expression: str) -> list[str]:
    """A licence expression in postfix order, lower case. Reading stops where the expression does; [] if there is none."""
    output: list[str] = []
    waiting: list[str] = []
    wants_name = True
    for token in TOKEN.findall(expression.lower()):
        if token == "(" and wants_name:
            waiting.append(token)
        elif token == ")" and not wants_name and "(" in waiting:
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif token in PRECEDENCE and not wants_name:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[token]:
                output.append(waiting.pop())
            waiting.append(token)
            wants_name = True
        elif wants_name and token not in PRECEDENCE and token not in "()":
            output.append(token)
            wants_name = False
        else:
            break
    while wants_name and waiting:
        wants_name = waiting.pop() == "("  # brackets with nothing in them, and the operator before them
    return output + [t for t in reversed(waiting) if t != "("]


def evaluate(expression: str, accepted: frozenset[str] = ACCEPTED) -> tuple[set[str], bool]:
    """The licences an expression names, and whether some choice it offers needs accepted ones only.

    `or` needs one side, `and` both; `with` adds an exception, which only widens what its licence allows.
    """
    stack: list[tuple[str, bool]] = []
    names: set[str] = set()
    for token in postfix(expression):
        if token not in PRECEDENCE:
            stack.append((token, token in accepted))
            names.add(token)
            continue
        (right, right_ok), (left, left_ok) = stack.pop(), stack.pop()
        if token == "with":
            names -= {left, right}
            names.add(f"{left} with {right}")
            stack.append((f"{left} with {right}", left_ok))
        else:
            stack.append(("", left_ok or right_ok if token == "or" else left_ok and right_ok))
    return names, bool(stack) and stack[0][1]


def scan(text: str) -> tuple:
    words = text.encode().translate(WORD_FORM).split()
    normal = " " + b" ".join(words).decode() + " "
    found = [(end, phrase, label) for end, (phrase, label) in phrases().iter(normal)]
    if not found:
        return len(words), 0, None, None, "", "", 0.0, None
    places, at, n = [], 0, 0
    for end, phrase, _ in found:  # words before a phrase: the spaces up to its end, less its own
        n += normal.count(" ", at, end + 1)
        at = end + 1
        if phrase in BASE_PHRASES:
            places.append(n - 2 - phrase.count(" "))
    base = {label for _, phrase, label in found if phrase in BASE_PHRASES}
    tags = [evaluate(m[1]) for m in TAG_LINE.finditer(text)] if any(phrase == TAG for _, phrase, _ in found) else []
    tags = [(names, accepted) for names, accepted in tags if names]
    labels = base.union(*(names for names, _ in tags)) | {label for _, _, label in found if label}
    score = 1.0 if tags else 1 - 0.5 ** len({phrase for _, phrase, label in found if label})
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score, all(ok for _, ok in tags) if tags else None


def license_notices() -> Callable[[Column], Column]:
    """A function from a text column to structs about its licence notices.

    `n_words`; `n_base`, `first_word`, `last_word`: how many notices name one
    of the four commonest licences, and the first and last word where one
    starts (from 0); `base_labels`: those licences; `labels`: all licences
    found, also by tags; `score`: 1 with a readable tag, else nearer to 1 the
    more kinds of notice there are; `tags_accepted`: whether every tag can be
    met with accepted licences alone (null without tags). Null and empty texts have none.
    """

    def rows(batches: Iterator[pa.Array]) -> Iterator[list[tuple]]:
        for texts in batches:
            yield [scan(t) for t in texts.to_pylist()]

    return text_function(rows, "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, tags_accepted boolean")
