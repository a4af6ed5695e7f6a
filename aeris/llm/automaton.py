"""One deterministic automaton for many byte patterns.

Patterns are sequences of parts. A part is a set of bytes with a repeat range,
or a choice of literal words. They are compiled together by subset
construction and minimised into one transition table, so that a single pass
over a text's bytes looks for all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANE_BYTES = 512
"""Texts are scanned in lanes of about this length, side by side."""

FEW_LANES = 32
"""So few lanes, which text without any reset byte makes long, are faster to scan one after the other."""


@dataclass(frozen=True)
class Part:
    """`least` to `most` bytes of the set `of` (`most` None: any number), or one of `words` (tuples of byte sets)."""

    of: frozenset[int] = frozenset()
    least: int = 1
    most: int | None = 1
    words: tuple[tuple[frozenset[int], ...], ...] = ()

    def __post_init__(self) -> None:
        if self.most is not None and self.most < self.least:
            raise ValueError("a part's largest count is below its smallest")


def one_of(chars: str, least: int = 1, most: int | None = 1) -> Part:
    return Part(frozenset(chars.encode()), least, most)


def word(*choices: str, any_case: bool = False) -> Part:
    cased = lambda c: frozenset((c.lower() + c.upper()).encode()) if any_case else frozenset(c.encode())
    return Part(words=tuple(tuple(cased(c) for c in choice) for choice in choices))


class Automaton:
    """Finds where any of the patterns may end. `table[state, byte class]` is the next state; accepting states come last."""

    def __init__(self, patterns: list[list[Part]]) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = [[]]  # of the nondeterministic automaton
        self.free: list[list[int]] = [[]]  # moves without a byte
        finals = {self._chain(parts) for parts in patterns}
        self._classes()
        table, accepting = self._subsets(finals)
        self._minimise(table, accepting)
        del self.steps, self.free

    def _state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def _chain(self, parts: list[Part]) -> int:
        at = 0
        for part in parts:
            end = self._state()
            for letters in part.words:
                here = at
                for i, letter in enumerate(letters):
                    to = end if i == len(letters) - 1 else self._state()
                    self.steps[here].append((letter, to))
                    here = to
            if not part.words:
                here = at
                for i in range(part.least if part.most is None else part.most):
                    if i >= part.least:
                        self.free[here].append(end)
                    to = self._state()
                    self.steps[here].append((part.of, to))
                    here = to
                if part.most is None:
                    loop = self._state()
                    self.free[here].append(loop)
                    self.steps[loop].append((part.of, loop))
                    here = loop
                self.free[here].append(end)
            at = end
        return at

    def _classes(self) -> None:
        """Bytes that no pattern tells apart share a class."""
        sets = list({s for steps in self.steps for s, _ in steps})
        kinds = [tuple(b in s for s in sets) for b in range(256)]
        numbers = {kind: i for i, kind in enumerate(dict.fromkeys(kinds))}
        self.byte_class = np.array([numbers[k] for k in kinds], np.int32)
        self.samples = [kinds.index(kind) for kind in numbers]

    def _closure(self, states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            new = [s for s in self.free[todo.pop()] if s not in states]
            states.update(new)
            todo += new
        return frozenset(states)

    def _subsets(self, finals: set[int]) -> tuple[np.ndarray, np.ndarray]:
        """Subset construction. State 0 is always in a subset: a match may begin anywhere. A subset that accepts stays accepting."""
        start = self._closure({0})
        moves = [
            {c: self._closure(to) for c, byte in enumerate(self.samples) if (to := {t for chars, t in steps if byte in chars})} for steps in self.steps
        ]
        numbers, subsets, rows = {start: 0}, [start], []
        for subset in subsets:
            row, parts = [], [moves[s] for s in subset if moves[s]]
            for c in range(len(self.samples)):
                to = start.union(*(move[c] for move in parts if c in move))
                if to & finals:
                    to = frozenset(finals)  # found: what follows is up to the exact check
                if to not in numbers:
                    numbers[to] = len(subsets)
                    subsets.append(to)
                row.append(numbers[to])
            rows.append(row)
        table, accepting = np.array(rows), np.array([bool(s & finals) for s in subsets])
        table[accepting] = np.arange(len(subsets))[accepting][:, None]
        return table, accepting

    def _minimise(self, table: np.ndarray, accepting: np.ndarray) -> None:
        """Merge states that no input tells apart, by refining groups until they are stable."""
        group = accepting.astype(np.int64)
        while True:
            finer = group
            for column in table.T:
                _, finer = np.unique(finer * len(table) + group[column], return_inverse=True)
            if finer.max() == group.max():
                break
            group = finer
        _, first = np.unique(group, return_index=True)
        order = np.argsort(accepting[first], kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        small = rank[group[table[first[order]]]]
        self.start, self.states, self.width = int(rank[group[0]]), len(small), small.shape[1]
        self.first_accepting = len(small) - int(accepting[first].sum())
        self.next = (small * self.width).astype(np.int32).ravel()  # states are kept times the width: one addition less a step
        # after these bytes nothing is under way, whatever came before
        self.resets = np.array([bool((small[: self.first_accepting, c] == self.start).all()) for c in self.byte_class])

    def lanes(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where to cut `raw` into lanes: at each text's start, and after a reset byte about every `LANE_BYTES`."""
        resets = np.flatnonzero(self.resets[raw]) + 1
        aims = np.arange(LANE_BYTES, len(raw), LANE_BYTES)
        spots = np.searchsorted(resets, aims)
        return np.unique(np.concatenate([starts, resets[spots[spots < len(resets)]], [0, len(raw)]]))

    def suspects(self, raw: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
        """The lanes of `raw` that hold a match of some pattern; no match reaches out of its lane."""
        cuts = self.lanes(raw, starts)
        sizes = np.diff(cuts)
        order = np.argsort(-sizes, kind="stable")  # longest first: those still running stay in front
        begins, sizes = cuts[:-1][order], sizes[order]
        classes = self.byte_class.astype(np.uint8)[raw]
        state = np.full(len(sizes), self.start * self.width, np.int32)
        running = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), side="right")
        together = int(np.count_nonzero(running > FEW_LANES))
        for step, n in enumerate(running[:together].tolist()):
            live = state[:n]
            live += classes[begins[:n] + step]
            np.take(self.next, live, out=live)
        follow = self.next.tolist()
        for lane in range(running[together] if together < len(running) else 0):
            at = int(state[lane])
            for c in classes[begins[lane] + together : begins[lane] + sizes[lane]].tobytes():
                at = follow[at + c]
            state[lane] = at
        hit = np.sort(order[state >= self.first_accepting * self.width])
        return [(int(cuts[i]), int(cuts[i + 1])) for i in hit]
