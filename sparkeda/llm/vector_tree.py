"""A multiway hyperplane tree over vectors, searched for scores in a window.

Each node has up to ``WAYS`` split points and sends a vector to the closest.
It keeps, for each pair of split point and subtree, the range of distances
between them (the geometric near-neighbour access tree).  Rows whose inner
product with a query lies in a window lie in an annulus around the query: their
squared distance is the sum of both squared lengths less twice the score.  A
subtree whose ranges miss the annulus from any split point holds none of them.
The origin serves as one more split point, so ranges of lengths are kept too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

WAYS = 8
CANDIDATES = 3 * WAYS
SLACK = 1e-7


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", x, x)[:, None] + np.einsum("ij,ij->i", points, points) - 2 * (x @ points.T)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    splits: np.ndarray                # one row per subtree, and the origin
    below: list[int]                  # a node's number, or -1 - the number of a leaf
    near: np.ndarray = field(init=False)  # (subtree x split point) shortest distance, inf if the subtree is empty
    far: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.near = np.full((len(self.below), len(self.splits)), np.inf)
        self.far = np.full((len(self.below), len(self.splits)), -np.inf)


def _split_points(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Distinct points far from each other, picked from a few candidates."""
    some = np.unique(x[rng.integers(0, len(x), CANDIDATES)], axis=0)
    apart = distances(some, some)
    picked, closest = [0], apart[0]
    while len(picked) < min(WAYS, len(some)) and closest.max() > 0:
        picked.append(int(closest.argmax()))
        closest = np.minimum(closest, apart[picked[-1]])
    return some[picked]


class VectorTree:
    """Split points from a sample; the ranges must then be filled from all rows (``widen``)."""

    def __init__(self, sample: np.ndarray, leaf_size: int, seed: int = 0):
        self.nodes: list[Node] = []
        self.leaves = 0
        self.width = sample.shape[1]
        self._rng = np.random.default_rng(seed)
        self.top = self._grow(sample, leaf_size)

    def _grow(self, x: np.ndarray, leaf_size: int) -> int:
        points = _split_points(x, self._rng) if len(x) > leaf_size else x[:0]
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        number, closest = len(self.nodes), distances(x, points).argmin(axis=1)
        self.nodes.append(Node(np.concatenate((points, np.zeros((1, self.width)))), [0] * len(points)))
        for k in range(len(points)):
            self.nodes[number].below[k] = self._grow(x[closest == k], leaf_size)
        return number

    def _walk(self, x: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(node, its rows, their distances to its split points, closest one) from the top down."""
        todo = [(self.top, np.arange(len(x)))] if self.top >= 0 else []
        while todo:
            number, rows = todo.pop()
            node = self.nodes[number]
            apart = distances(x[rows], node.splits)
            closest = apart[:, :-1].argmin(axis=1)
            yield number, rows, apart, closest
            todo += [(child, own) for k, child in enumerate(node.below) if child >= 0 and len(own := rows[closest == k])]

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """Number of the leaf that each vector belongs to."""
        leaf = np.zeros(len(x), np.int64)
        for number, rows, _, closest in self._walk(x):
            below = np.array(self.nodes[number].below)[closest]
            leaf[rows[below < 0]] = -1 - below[below < 0]
        return leaf

    def ranges(self, x: np.ndarray) -> Iterator[tuple[int, int, int, float, float]]:
        """(node, subtree, split point, shortest distance, longest distance) over some rows."""
        for number, _, apart, closest in self._walk(x):
            for k in np.unique(closest):
                own = apart[closest == k]
                yield from ((number, int(k), s, float(a), float(b)) for s, (a, b) in enumerate(zip(own.min(0), own.max(0))))

    def widen(self, ranges) -> None:
        """Take in what ``ranges`` found."""
        for number, k, s, near, far in ranges:
            node = self.nodes[number]
            node.near[k, s], node.far[k, s] = min(node.near[k, s], near), max(node.far[k, s], far)

    def search(self, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, leaf) for each leaf that may hold a row whose score with the query is from ``low`` to ``high``."""
        if self.top < 0:
            return np.arange(len(x)), np.zeros(len(x), np.int64)
        found, todo = [], [(self.top, np.arange(len(x)))]
        squares = np.einsum("ij,ij->i", x, x)[:, None]
        while todo:
            number, rows = todo.pop()
            node = self.nodes[number]
            apart = distances(x[rows], node.splits)[:, None, :]
            shortest, longest = node.near[:, -1], node.far[:, -1]
            with np.errstate(invalid="ignore"):
                inner = np.sqrt(np.maximum(squares[rows] + shortest ** 2 - 2 * high[rows, None], 0))[:, :, None]
                outer = np.sqrt(np.maximum(squares[rows] + longest ** 2 - 2 * low[rows, None], 0))[:, :, None]
                slack = SLACK * (1 + apart + np.where(np.isfinite(outer), outer, 0))
                missed = (node.far < np.maximum(apart - outer, inner - apart) - slack) | (node.near > apart + outer + slack)
            open_ = ~missed.any(axis=2) & np.isfinite(shortest)
            for k, child in enumerate(node.below):
                own = rows[open_[:, k]]
                if len(own) and child >= 0:
                    todo.append((child, own))
                elif len(own):
                    found.append((own, np.full(len(own), -1 - child)))
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
