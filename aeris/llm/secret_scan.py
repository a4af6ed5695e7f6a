"""Secret detection: one automaton pass over all bytes, then exact spans where it stopped.

The automaton looks for all rules at once and names the stretches of text
that hold a secret; the rules' regular expressions then give the exact spans
there. No match reaches across a stretch's ends, because the byte before
each end cannot be part of one. Private keys are found by their header, and
the key itself is then followed through the text, over the stretch's end.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from aeris.llm.arrow import text_function, utf8_buffer
from aeris.llm.automaton import Automaton, Part, one_of, word

UPPER_DIGITS = string.ascii_uppercase + string.digits
WORD_CHARS = string.ascii_letters + string.digits

KEY_MARK = re.compile(rb"-----(BEGIN|END) [A-Z ]*PRIVATE KEY-----")
KEY_LINES = re.compile(
    rb"""(?:(?:\s|\\[nr])+(?:Proc-Type|DEK-Info):[^\r\n\\]*)*
    (?:(?:\s|\\[nr])*[A-Za-z0-9+/=]{40,}
    |[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*[A-Za-z0-9+/=]+(?=[ \t]*(?:[\r\n]|\\[nr]|\Z)))*""",
    re.VERBOSE,
)
"""What follows the header of a key that has no end mark: its attributes, then lines of base64. Line breaks may be written as escapes."""


def key_end(raw: np.ndarray, at: int, stop: int) -> int:
    """Where the private key ends whose header ends at `at`, in a text that ends at `stop`.

    That is after its end mark or, if the next header or the text's end comes
    first, after its last line of base64.
    """
    mark = KEY_MARK.search(raw, at, stop)
    return mark.end() if mark and mark[1] == b"END" else KEY_LINES.match(raw, at, stop).end()


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what the automaton looks for, and the expression that gives its spans.

    A match counts if the expression's last group, or else the whole match,
    has at least `least` bytes. `until` tells where a secret ends that goes on
    after its match, from the bytes, the match's end and the text's end.
    """

    kind: str
    parts: tuple[Part, ...]
    expression: re.Pattern[bytes]
    least: int = 0
    until: Callable[[np.ndarray, int, int], int] | None = None


RULES = (
    Rule(
        "assign",
        (
            word("password", "passwd", "secret", "token", "apikey", "api_key", any_case=True),
            one_of("\"'", 0, 1),
            one_of(" ", 0, None),
            one_of(":="),
            one_of(" ", 0, None),
            one_of("\"'", 0, 1),
            one_of(WORD_CHARS + "+/_.=-", 6, 6),
        ),
        re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE),
        6,
    ),
    Rule("access", (word("AKIA"), one_of(UPPER_DIGITS, 16, 16)), re.compile(rb"AKIA[A-Z0-9]+"), 20),
    Rule("hex", (one_of("0123456789abcdef", 24, 24),), re.compile(rb"[0-9a-f]+"), 24),
    Rule("private_key", (word("-----BEGIN "), one_of(string.ascii_uppercase + " ", 0, None), word("PRIVATE KEY-----")), re.compile(rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"), until=key_end),
    Rule("web_token", (word("eyJ"), one_of(WORD_CHARS + "_-", 8, None), word(".eyJ")), re.compile(rb"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]+)?")),
)
"""Assigned credentials, cloud access keys, long hexadecimal keys, private keys and signed web tokens."""


@lru_cache(maxsize=1)
def automaton(rules: tuple[Rule, ...] = RULES) -> Automaton:
    """The rules' combined automaton. Built once by the caller; tasks get the finished table."""
    return Automaton([[*rule.parts] for rule in rules])


def spans_in(stretch: bytes, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, int, int]]:
    """(start, place of its rule, end) of every match, in bytes: leftmost first, without overlap within a rule."""
    return [
        (m.start(), i, m.end())
        for i, rule in enumerate(rules)
        for m in rule.expression.finditer(stretch)
        if len(m[m.lastindex or 0]) >= rule.least
    ]


def find_secrets(texts: pa.Array, machine: Automaton, rules: tuple[Rule, ...] = RULES) -> list[list[tuple[str, int, int]]]:
    """For each text its secrets as (kind, start, end) in characters, by start and then in the order of the rules."""
    raw, offsets = utf8_buffer(texts)
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    at, text, chars = 0, -1, 0  # how far characters have been counted, and in which text
    for low, high in machine.suspects(raw, offsets[:-1]):
        while text < 0 or offsets[text + 1] <= low:
            text += 1
            at, chars = int(offsets[text]), 0
        stretch = raw[low:high].tobytes()
        for start, i, end in sorted(spans_in(stretch, rules)):
            begin = chars + _characters(raw[at : low + start])
            if until := rules[i].until:
                end = until(raw, low + end, int(offsets[text + 1])) - low
            found[text].append((rules[i].kind, begin, begin + _characters(raw[low + start : low + end])))
        chars += _characters(raw[at:low])
        at = low
    return found


def _characters(raw) -> int:
    return int(((raw & 0xC0) != 0x80).sum())


def secret_spans() -> Callable[[Column], Column]:
    """A function from a text column to structs: for each kind `n_<kind>`, and `spans` as ``kind:start:end,...``.

    Positions are in characters, the end exclusive. Null and empty texts have no secrets.
    """

    def rows(batches: Iterator[pa.Array]) -> Iterator[list[tuple]]:
        for texts in batches:
            yield [
                (*(sum(kind == rule.kind for kind, _, _ in spans) for rule in RULES), ",".join(f"{k}:{a}:{b}" for k, a, b in spans))
                for spans in find_secrets(texts, machine)
            ]

    machine = automaton()
    return text_function(rows, ", ".join(f"n_{rule.kind} long" for rule in RULES) + ", spans string")


def mask_secrets(mark: str = "[secret]") -> Callable[[Column], Column]:
    """A function from a text column to structs with the `text` in which `mark` stands for every secret.

    Overlapping secrets share one mark. A null text becomes an empty one.
    """

    def rows(batches: Iterator[pa.Array]) -> Iterator[list[tuple]]:
        for texts in batches:
            yield [(masked(text, spans, mark),) for text, spans in zip(texts.to_pylist(), find_secrets(texts, machine), strict=True)]

    machine = automaton()
    return text_function(rows, "text string")


def masked(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """`text` with `mark` in the place of each run of overlapping `spans`, which are sorted by start."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])
