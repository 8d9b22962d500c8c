"""A tree of vectors for exact searches by inner product, for code that runs inside tasks.

Each node has several split points, and a vector belongs to the nearest one, so
that hyperplanes part the subtrees. Every split point also knows the range of its
distances to each of its siblings' vectors. A search asks for products within a
window; together with the norms this is an annulus around the query, and a
subtree goes as soon as one split point's range doesn't meet it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FANOUT = 16
LEAF = 1024
#: Split points are chosen far apart among so many vectors for each.
_CHOICE = 8
_EXACT = 2.0 ** 53
#: Room for the rounding of distances.
_SLACK = 1e-6


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of two arrays of whole numbers, exact also where doubles aren't."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < _EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, norms(a)[:, None] + norms(b) - 2.0 * products(a, b)))


def spread_points(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different vectors, each the farthest from those before it."""
    chosen = [0]
    nearest = distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


@dataclass
class Ranges:
    """Distances from split point (row) to subtree (column), and the subtrees' squared norms."""

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    small: np.ndarray
    large: np.ndarray

    def possible(self, queries: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """(query, subtree): whether the subtree can hold a product from ``least`` to ``most``."""
        own = norms(queries)[:, None]
        inner = np.sqrt(np.maximum(0, own + self.small - 2.0 * most[:, None]))[:, None, :] - _SLACK
        outer = own + self.large - 2.0 * least[:, None]
        reachable = np.sqrt(np.maximum(0, outer))[:, None, :] + _SLACK
        away = distances(queries, self.points)[:, :, None]
        meets = (np.maximum(away - self.high, self.low - away) <= reachable) & (away + self.high >= inner)
        return meets.all(axis=1) & (outer >= 0)


@dataclass
class Tree:
    """Vectors with ids and labels; ``parts`` are the subtrees, none in a leaf."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    ranges: Ranges | None
    parts: list[Tree]


def build(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """The tree of some vectors. Leaves hold at most ``LEAF``, ordered by id."""
    if len(ids) <= LEAF:
        order = np.argsort(ids)
        return Tree(ids[order], labels[order], vectors[order], None, [])
    step = max(1, len(ids) // (FANOUT * _CHOICE))
    points = spread_points(vectors[::step], FANOUT)
    away = distances(vectors, points)
    nearest = away.argmin(axis=1)
    if np.bincount(nearest).max() > 0.9 * len(ids):
        nearest = np.arange(len(ids)) * FANOUT // len(ids)  # hardly apart: equal shares
    groups = [np.flatnonzero(nearest == part) for part in np.unique(nearest)]
    low, high = (np.array([f(away[group], axis=0) for group in groups]).T for f in (np.min, np.max))
    sizes = norms(vectors)
    small, large = (np.array([f(sizes[group]) for group in groups]) for f in (np.min, np.max))
    return Tree(ids[:0], labels[:0], vectors[:0], Ranges(points, low, high, small, large),
                [build(ids[group], labels[group], vectors[group]) for group in groups])


def leaves(tree: Tree, queries: np.ndarray, least: np.ndarray, most: np.ndarray) -> Iterator[tuple[Tree, np.ndarray]]:
    """Every leaf that some queries can't rule out, with those queries' places."""
    waiting = [(tree, np.arange(len(queries)))]
    while waiting:
        node, asked = waiting.pop()
        if node.ranges is None:
            yield node, asked
            continue
        open_ = node.ranges.possible(queries[asked], least[asked], most[asked])
        waiting += [(part, asked[own]) for part, own in zip(node.parts, open_.T) if own.any()]


def best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``count`` largest finite values in each row, the first columns among equals."""
    if scores.shape[1] > count:
        cut = np.partition(scores, -count, axis=1)[:, -count, None]
        above, equal = scores > cut, scores == cut
        room = count - above.sum(axis=1, keepdims=True)
        chosen = above | (equal & (equal.cumsum(axis=1) <= room))
        return np.nonzero(chosen & np.isfinite(scores))
    return np.nonzero(np.isfinite(scores))
