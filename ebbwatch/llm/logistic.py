"""Elastic net logistic regression for a sample that fits in a single task."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ebbwatch.llm.arrays import lengths_to_offsets, run_offsets, expand_ranges

COORDINATE_DESCENT_PASSES = 4
BLOCK_CELLS = 1 << 16


def _column_blocks(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split columns into ranges of about ``BLOCK_CELLS`` entries to bound temporary array sizes."""
    return pairwise(run_offsets(np.cumsum(sizes + 64) // BLOCK_CELLS).tolist())


class Matrix(ABC):
    """A column-oriented matrix. ``offsets`` holds the number of entries before each column."""

    height: int
    offsets: np.ndarray

    @abstractmethod
    def columns(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and values of columns ``[start, end)`` in column-major order."""

    @abstractmethod
    def add_products(self, out: np.ndarray, coefs: np.ndarray) -> None:
        """Add the matrix-vector product with ``coefs`` to ``out`` in place."""

    def column(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a column's row indices and values. Index 0 is the all-ones intercept column."""
        if not index:
            return np.arange(self.height), np.ones(self.height)
        return self.columns(index - 1, index)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        margins = np.full(self.height, weights[0])
        self.add_products(margins, weights[1:])
        return margins


@dataclass(frozen=True)
class SparseMatrix(Matrix):
    """A compressed sparse column (CSC) matrix. An optional per-row ``scale`` is applied on read."""

    height: int
    offsets: np.ndarray
    rows: np.ndarray
    values: np.ndarray
    scale: np.ndarray | None = None

    def _read(self, indices: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = self.rows[indices].astype(np.intp)
        values = self.values[indices]
        if self.scale is not None:
            values = (values * self.scale.take(rows)).astype(np.float32)
        return rows, values.astype(float)

    def columns(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        return self._read(slice(self.offsets[start], self.offsets[end]))

    def add_products(self, out: np.ndarray, coefs: np.ndarray) -> None:
        nonzero = np.flatnonzero(coefs)
        offsets = self.offsets[nonzero]
        sizes = np.diff(self.offsets)[nonzero]
        coefs = coefs[nonzero]
        for start, end in _column_blocks(sizes):
            rows, values = self._read(
                expand_ranges(offsets[start:end], sizes[start:end])
            )
            np.add.at(out, rows, np.repeat(coefs[start:end], sizes[start:end]) * values)


class HStackMatrix(Matrix):
    """A zero-copy horizontal stack of equal-height matrices, which lets them share arrays."""

    def __init__(self, *parts: Matrix):
        sizes = [np.diff(part.offsets) for part in parts]
        self.height = parts[0].height
        self.offsets = lengths_to_offsets(np.concatenate(sizes))
        boundaries = lengths_to_offsets(list(map(len, sizes))).tolist()
        self._parts = list(zip(parts, pairwise(boundaries), strict=True))

    def columns(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        chunks = [
            part.columns(max(start, left) - left, min(end, right) - left)
            for part, (left, right) in self._parts
            if start < right and left < end
        ]
        return (
            chunks[0]
            if len(chunks) == 1
            else tuple(map(np.concatenate, zip(*chunks, strict=True)))
        )

    def add_products(self, out: np.ndarray, coefs: np.ndarray) -> None:
        for part, (left, right) in self._parts:
            part.add_products(out, coefs[left:right])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _active_columns(
    matrix: Matrix, weights: np.ndarray, residuals: np.ndarray, l1: float
) -> Iterator[int]:
    """Yield the active set: the indices of weights that the L1 penalty does not keep at zero.

    All columns are checked lazily, block by block, so each block sees the latest residuals.
    """
    yield 0
    for start, end in _column_blocks(np.diff(matrix.offsets)):
        offsets = matrix.offsets[start : end + 1]
        rows, values = matrix.columns(start, end)
        prefix_sums = np.append(0, np.cumsum(residuals.take(rows) * values))
        exceeds_l1 = np.abs(np.diff(prefix_sums[offsets - offsets[0]])) > l1
        is_nonzero = weights[start + 1 : end + 1] != 0
        yield from (start + 1 + np.flatnonzero(exceeds_l1 | is_nonzero)).tolist()


def fit_logistic(
    matrix: Matrix, labels: np.ndarray, l1: float, l2: float, steps: int
) -> np.ndarray:
    """Fit the intercept and coefficients using Newton steps solved by coordinate descent.

    Penalties are relative to the summed loss, not the mean. The intercept is not regularised.
    """

    def compute_objective(weights: np.ndarray) -> float:
        margins = matrix.margins(weights)
        coefs = weights[1:]
        penalty = l1 * np.abs(coefs).sum() + l2 * coefs @ coefs / 2
        return (np.logaddexp(0, margins) - labels * margins).sum() + penalty

    weights = np.zeros(len(matrix.offsets))
    for _ in range(steps):
        probs = sigmoid(matrix.margins(weights))
        residuals = probs - labels
        curvature = probs * (1 - probs) + 1e-9
        new_weights = weights.copy()
        for pass_idx in range(COORDINATE_DESCENT_PASSES):
            nonzero = np.flatnonzero(new_weights).tolist()
            for j in (
                nonzero
                if pass_idx
                else _active_columns(matrix, new_weights, residuals, l1)
            ):
                rows, values = matrix.column(j)
                weighted_values = curvature[rows] * values
                correlation = (
                    new_weights[j] * (weighted_values @ values)
                    - residuals[rows] @ values
                )
                soft_thresholded = np.sign(correlation) * max(
                    abs(correlation) - l1 * (j > 0), 0
                )
                weight = soft_thresholded / (weighted_values @ values + l2 * (j > 0))
                residuals[rows] += weighted_values * (weight - new_weights[j])
                new_weights[j] = weight
        max_objective = compute_objective(weights) + 1e-9
        while compute_objective(new_weights) > max_objective:
            new_weights = (new_weights + weights) / 2
        weights = new_weights
    return weights
