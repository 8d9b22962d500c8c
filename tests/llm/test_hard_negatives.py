"""Hard negatives, against a search through all rows. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives as mining
from tarmac.llm import split_tree

SCHEMA = "vec_id long, label int, embedding array<float>, id string, part string"


def by_brute_force(vectors, is_anchor):
    """``vectors`` maps id to (label, components)."""
    whole = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, (label, v) in vectors.items()}
    out = set()
    for anchor in filter(is_anchor, whole):
        score = lambda i: sum(a * b for a, b in zip(whole[i][1], whole[anchor][1]))
        ranked = sorted((-score(i), i) for i in whole if i != anchor)
        positives = [(i, -s) for s, i in ranked if whole[i][0] == whole[anchor][0]][:5]
        for positive, high in positives:
            fits = [(i, -s) for s, i in ranked if whole[i][0] != whole[anchor][0] and 30 * high <= -100 * s <= 90 * high]
            out |= {(anchor, positive, rank, i, high, s) for rank, (i, s) in enumerate(fits[:10], 1)}
    return out


def cluster(rng, count, width=8):
    centres = rng.normal(size=(5, width))
    return {i: (int(rng.integers(3)), (centres[i % 5] + 0.4 * rng.normal(size=width)).tolist()) for i in range(count)}


@pytest.fixture
def small_parts(monkeypatch):
    """Trees with several levels and pieces. Tasks get them as sizes of what the test's session builds."""
    monkeypatch.setattr(mining, "PART", 40)
    monkeypatch.setattr(mining, "PIECE", 60)


def test_same_as_brute_force(rows, small_parts):
    vectors = cluster(np.random.default_rng(1), 400)
    vectors |= {i: (i % 2, vectors[0][1]) for i in range(400, 560)}  # many copies
    vectors |= {900: (7, [1.0] * 8), 901: (1, [0.0] * 8)}
    found = mining.hard_negatives(rows([(i, *v, None, None) for i, v in vectors.items()], SCHEMA), F.col("vec_id") % 20 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == by_brute_force(vectors, lambda i: i % 20 == 0)


def test_odd_rows(rows):
    good = {i: (i % 2, [1.0, i / 10]) for i in range(8)}
    bad = [(0, 1, [9.0, 9.0]), (20, None, [1.0, 1.0]), (21, 0, None), (22, 0, [1.0, None]), (23, 0, [float("nan"), 1.0]),
           (24, 0, [float("inf"), 1.0]), (None, 0, [1.0, 1.0])]
    table = rows([(*r, "c", "c") for r in [*((i, *v) for i, v in good.items()), *bad, (1, *good[1])]], SCHEMA)
    found = mining.hard_negatives(table, F.col("vec_id") % 4 == 0)
    assert {tuple(r) for r in found.collect()} == by_brute_force(good, lambda i: i % 4 == 0)
    assert mining.hard_negatives(table.limit(0), F.col("vec_id") > 0).collect() == []


def test_leaves_hold_all_that_fits():
    rng = np.random.default_rng(5)
    vectors = np.floor(256 * rng.normal(size=(20_000, 4)))
    tree = split_tree.build(np.arange(len(vectors)), np.zeros(len(vectors), int), vectors)
    queries = vectors[:50]
    exact = queries @ vectors.T
    most = exact.max(axis=1)
    least = 0.9 * most
    seen, visited = [set() for _ in queries], 0
    for leaf, asked in split_tree.leaves(tree, queries, least, most):
        assert len(leaf.ids) <= split_tree.LEAF
        visited += len(leaf.ids) * len(asked)
        for q in asked:
            seen[q] |= set(leaf.ids.tolist())
    for q, scores in enumerate(exact):
        assert set(np.flatnonzero((scores >= least[q]) & (scores <= most[q])).tolist()) <= seen[q]
    assert visited < 0.5 * exact.size


def test_large_numbers_stay_exact():
    a = np.array([[(1 << 26) - 1.0, 3.0]])
    assert split_tree.products(a, a).tolist() == [[((1 << 26) - 1) ** 2 + 9]]
