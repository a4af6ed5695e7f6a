"""Local parsing of word sequences by recompression: equal passages get equal symbols inside, wherever they stand.

A round names runs of equal symbols; further rounds name pairs of adjacent
ones. Which symbols pair up depends on their names alone, so two equal
passages are parsed alike but for symbols at their borders, which may join a
neighbour outside. Names are 64-bit mixtures of the names they replace and
thus the same in every task.
"""

from __future__ import annotations

import numpy as np

PAIR_ROUNDS = 5
ODD = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A new name for each ordered pair of names."""
    x = (a ^ (a >> np.uint64(31))) * ODD[0] + b * ODD[1]
    x = (x ^ (x >> np.uint64(29))) * ODD[2]
    return x ^ (x >> np.uint64(32))


def name_runs(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names after each run of equal symbols became one, and which of them each old symbol went into."""
    first = np.ones(len(names), bool)
    first[1:] = names[1:] != names[:-1]
    lengths = np.diff(np.append(np.flatnonzero(first), len(names))).astype(np.uint64)
    return np.where(lengths > 1, mix(names[first], lengths), names[first]), np.cumsum(first) - 1


def name_pairs(names: np.ndarray, joins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same after each symbol that `joins` its left neighbour, which doesn't, became one with it."""
    second = np.zeros(len(names), bool)
    second[1:] = joins[1:] & ~joins[:-1]
    found = names[~second]
    into = np.cumsum(~second) - 1
    found[into[second]] = mix(found[into[second]], names[second])
    return found, into


def anchors(names: np.ndarray, width: int) -> np.ndarray:
    """For each window of `width` words a name of symbols inside it, which depends on nothing but the window's words.

    It names the first two symbols of the highest round that has two which the
    words outside can't change, or else the first word. `left` and `right`
    bound these symbols for windows that start or end at each word.
    """
    count = max(0, len(names) - width + 1)
    found = names[:count].copy()
    left, right = np.arange(count), np.arange(width, width + count)
    for number in range(1 + PAIR_ROUNDS if count else 0):
        if number == 0:  # the first and the last run may go on outside
            names, into = name_runs(names)
            left, right = into[left] + 1, into[right - 1]
        else:
            joins = (names >> np.uint64(number)) & np.uint64(1) == 1
            names, into = name_pairs(names, joins)
            joins, into = np.append(joins, False), np.append(into, len(names))
            # a first symbol that joins to the left, or a last one that may be joined, can have a partner outside
            left, right = into[left + joins[left]], into[right - 1] + joins[right - 1]
        inside = left < right
        two = left + 1 < right
        found[two] = mix(names[left[two]], names[left[two] + 1])
        right = np.maximum(right, 1)
        left = np.where(inside, left, np.maximum(left, right))  # an empty range stays empty
    return found
