"""Sparse incidence matrices in compressed rows, and their products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Incidence:
    """A matrix of zeros and ones: row `i` has ones in the columns `columns[starts[i]:starts[i + 1]]`."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_runs(cls, lengths: np.ndarray) -> Incidence:
        """Rows that cover runs of the given lengths, end to end."""
        starts = np.concatenate([[0], np.cumsum(lengths)])
        return cls(starts, np.arange(starts[-1]))

    @classmethod
    def of_owners(cls, owners: np.ndarray) -> Incidence:
        """Rows with a single one each, in the column `owners` names."""
        return cls(np.arange(len(owners) + 1), owners)

    def product_sizes(self, other: Incidence) -> np.ndarray:
        """How many terms each row of `self` times `other` adds up."""
        terms = np.concatenate([[0], np.cumsum(np.diff(other.starts)[self.columns])])
        return np.diff(terms[self.starts])

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray]:
        """Rows and columns where `self` times `other` is not zero, in order.

        Row by row, as Gustavson's algorithm does: each one of a row adds the
        row of `other` that it points to, and equal columns are merged.
        """
        sizes = np.diff(other.starts)[self.columns]
        first = np.cumsum(sizes) - sizes
        columns = other.columns[np.repeat(other.starts[self.columns] - first, sizes) + np.arange(sizes.sum())]
        rows = np.repeat(np.arange(len(self.starts) - 1), self.product_sizes(other))
        if ((np.diff(rows) == 0) & (np.diff(columns) < 0)).any():
            order = np.lexsort((columns, rows))
            rows, columns = rows[order], columns[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
        return rows[new], columns[new]
