"""Epsilon grid order join within a single task.

Follows Böhm et al., "Epsilon Grid Order" (2001). Two intervals of the sorted sequence are recursively halved until
their bounding boxes are too far apart to contain a link, or they are small enough to compare by matrix product.
"""

import math
from dataclasses import dataclass

import numpy as np

from spokeflow.llm.components import union_components

_LEAF_VECTORS = 512
# Distance tolerance, so that rounding errors never prune a valid link.
_SLACK = 1e-6


def cosine_to_distance(min_cosine: float) -> float:
    """Return the maximum Euclidean distance between unit vectors with cosine similarity of at least `min_cosine`."""
    return math.sqrt(2 - 2 * min_cosine) + _SLACK


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which preserves cosines and prevents overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class Grid:
    """A grid on orthonormal `axes` through `centre`, with cell width equal to the distance threshold.

    Projection never increases a distance, so vectors that are far apart on these axes cannot be linked.
    """

    centre: np.ndarray
    axes: np.ndarray
    min_cosine: float

    def coordinates(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.centre) @ self.axes


class IntervalJoin:
    """Counts links among vectors sorted in grid order, storing a spanning forest instead of every pair.

    Each vector represents `copies` identical vectors. After `join`, `links` holds each vector's link count and
    `roots` holds the smallest index in its connected component.
    """

    def __init__(self, vectors: np.ndarray, copies: np.ndarray, grid: Grid):
        self._vectors = rescale_vectors(vectors)
        self._copies = copies
        self._min_cosine = grid.min_cosine
        self._norms = np.linalg.norm(self._vectors, axis=1)
        unit_vectors = self._vectors / self._norms[:, None]
        self._coordinates = grid.coordinates(unit_vectors)
        self._rough = unit_vectors.astype(np.float32)
        self._rough_cosine = grid.min_cosine - (vectors.shape[1] + 2) * float(
            np.finfo(np.float32).eps
        )
        self.links = np.zeros(len(vectors), np.int64)
        self.roots = np.arange(len(vectors))
        self.compared = 0

    def join(self, left: slice, right: slice) -> None:
        """Find the links between two intervals, which must be identical or disjoint."""
        if _interval_length(left) < _interval_length(right):
            left, right = right, left
        if self._gap(left, right) > cosine_to_distance(self._min_cosine):
            return
        if _interval_length(left) <= _LEAF_VECTORS:
            self._compare(left, right)
            return
        middle = (left.start + left.stop) // 2
        first = slice(left.start, middle)
        second = slice(middle, left.stop)
        self_join_pairs = [(first, first), (first, second), (second, second)]
        for pair in (
            self_join_pairs if left == right else [(first, right), (second, right)]
        ):
            self.join(*pair)

    def _gap(self, left: slice, right: slice) -> float:
        lhs = self._coordinates[left]
        rhs = self._coordinates[right]
        gaps = np.maximum(
            lhs.min(axis=0) - rhs.max(axis=0), rhs.min(axis=0) - lhs.max(axis=0)
        )
        return float(np.linalg.norm(np.maximum(gaps, 0)))

    def _compare(self, left: slice, right: slice) -> None:
        """Find candidate pairs in float32, with a margin for rounding error, then verify them in float64."""
        self.compared += _interval_length(left) * _interval_length(right)
        candidates = self._rough[left] @ self._rough[right].T >= self._rough_cosine
        if left == right:
            candidates = np.triu(candidates, 1)
        if not candidates.any():
            return
        rows = left.start + np.flatnonzero(candidates.any(axis=1))
        columns = right.start + np.flatnonzero(candidates.any(axis=0))
        cosines = (
            self._vectors[rows]
            @ self._vectors[columns].T
            / np.outer(self._norms[rows], self._norms[columns])
        )
        linked = (cosines >= self._min_cosine) & (
            (rows[:, None] < columns) | (left != right)
        )
        self.links[rows] += linked @ self._copies[columns]
        self.links[columns] += self._copies[rows] @ linked
        row_indices, column_indices = np.nonzero(
            linked & (self.roots[rows][:, None] != self.roots[columns])
        )
        self.roots = union_components(
            self.roots, rows[row_indices], columns[column_indices]
        )


def _interval_length(interval: slice) -> int:
    return interval.stop - interval.start
