"""A minimal perfect hash in numpy: each of n known keys gets its own number from 0 to n-1."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SLACK = 1.5
"""Bits per key and level: more bits place more keys at once."""


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Well-spread 64-bit hashes of `keys` (64-bit numbers), different for each level."""
    x = keys + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    """Levels of bit sets. A key has its place on the first level where no other key fell on the same bit.

    A key is one or more 64-bit numbers, given as one array each. Levels take
    them in turn, so keys that share one of them still part.
    """

    levels: list[np.ndarray]
    before: list[np.ndarray]

    @classmethod
    def build(cls, *keys: np.ndarray) -> PerfectHash:
        """`keys` must be distinct."""
        levels, before, placed = [], [], 0
        while left := len(keys[0]):
            size = max(8, int(left * SLACK))
            spots = (mixed(keys[len(levels) % len(keys)], len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(spots, minlength=size) == 1
            levels.append(alone)
            before.append(placed + np.cumsum(alone) - alone)
            placed += int(alone.sum())
            keys = tuple(k[~alone[spots]] for k in keys)
        return cls(levels, before)

    def find(self, *keys: np.ndarray) -> np.ndarray:
        """Each key's number. A key that was not built in gets another's number or -1."""
        found, left = np.full(len(keys[0]), -1), np.arange(len(keys[0]))
        for level, (bits, before) in enumerate(zip(self.levels, self.before, strict=True)):
            spots = (mixed(keys[level % len(keys)][left], level) % np.uint64(len(bits))).astype(np.int64)
            here = bits[spots]
            found[left[here]] = before[spots[here]]
            left = left[~here]
        return found
