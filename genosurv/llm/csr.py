"""Sparse matrices in compressed rows, with Gustavson's product."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All indices of the stretches, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _starts(rows: np.ndarray, height: int) -> np.ndarray:
    """Where each row begins, and the end, from the rows of all entries."""
    return np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=height))])


@dataclass(frozen=True)
class Csr:
    """Row ``i`` has ``values`` in ``columns`` from ``starts[i]`` to ``starts[i + 1]``, in ascending columns."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @staticmethod
    def of(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Csr:
        """Gather entries in any order; those of one cell are added up."""
        cells = rows * width + columns
        if (cells[1:] < cells[:-1]).any():
            order = np.argsort(cells, kind="stable")
            cells, rows, columns, values = cells[order], rows[order], columns[order], values[order]
        new = cells[1:] != cells[:-1]
        if not new.all():
            first = np.flatnonzero(np.concatenate([[True], new]))
            rows, columns, values = rows[first], columns[first], np.add.reduceat(values, first)
        return Csr(_starts(rows, height), columns, values, width)

    @property
    def height(self) -> int:
        return len(self.starts) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(self.height), np.diff(self.starts))

    def transposed(self) -> Csr:
        order = np.argsort(self.columns, kind="stable") if (self.columns[1:] < self.columns[:-1]).any() else slice(None)
        return Csr(_starts(self.columns, self.width), self.rows[order], self.values[order], self.height)

    def __matmul__(self, other: Csr) -> Csr:
        """Each row of the product is the sum of the other's rows that its entries name, times these entries."""
        first = other.starts[self.columns]
        sizes = other.starts[self.columns + 1] - first
        at = stretches(first, sizes)
        values = np.repeat(self.values, sizes) * other.values[at]
        return Csr.of(np.repeat(self.rows, sizes), other.columns[at], values, self.height, other.width)
