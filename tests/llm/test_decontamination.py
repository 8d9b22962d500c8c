"""Benchmark items planted in documents."""

import random
from collections import Counter
from math import log

import numpy as np
import pytest

from tarmac.llm import decontamination
from tarmac.llm.decontamination import RADIUS, bit_sums, contaminated_documents, fingerprints, without_contaminated

BENCHMARK = "item_id long, text string"
DOCS = "doc_id long, text string, item_id string"


def test_planted_items(rows):
    """Made-up texts with whole, slightly changed, cut and absent items of many lengths."""
    rnd = random.Random(4)
    words = lambda n: [f"w{rnd.randrange(800)}" for _ in range(n)]
    items = {i: words(n) for i, n in enumerate([1000, 60, 59, 41, 30, 23, 15, 12, 9, 8, 7, 6, 5])}
    docs, expected = [], set()
    for d in range(130):
        item = d % 13
        part = items[item].copy()
        kind = d // 13 % 5
        if kind == 1 and len(part) >= 59:
            part[len(part) // 2] = "changed"
        if kind == 2:
            part = part[:len(part) // 3]
        docs.append((d, " ".join(words(d)) + "\n" + " ".join(part).upper() + " " + " ".join(words(50)), "clash"))
        if kind != 2:
            expected.add((d, item))
    docs += [(500, None, None), (501, "", None), (502, " ", None), (None, " ".join(items[2]), None)]
    benchmark = rows([(i, " ".join(w)) for i, w in items.items()] + [(98, None), (99, ""), (2, " ".join(items[2]))], BENCHMARK)
    found = contaminated_documents(rows(docs, DOCS), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected | {(None, 2)}
    assert all(r.start_word == r.doc_id for r in found if r.doc_id is not None)
    clean = without_contaminated(rows(docs, DOCS), benchmark)
    assert {r.doc_id for r in clean.collect()} == {d for d, *_ in docs if d is not None} - {d for d, _ in expected}
    assert clean.columns == ["doc_id", "text", "item_id"]


def test_empty_tables(rows):
    some = rows([(1, "a b c d e f", None)], DOCS)
    assert contaminated_documents(some, rows([], BENCHMARK)).collect() == []
    assert contaminated_documents(rows([], DOCS), rows([(1, "a b c d e f")], BENCHMARK)).collect() == []
    assert without_contaminated(some, rows([], BENCHMARK)).count() == 1


def test_fingerprints_are_majorities():
    words = np.random.default_rng(1).integers(0, 1 << 63, 20, np.uint64)
    got = fingerprints(bit_sums(words), 5, 4)
    bits = lambda x: np.unpackbits(np.array([x], np.uint64).view(np.uint8))
    for mark, start in zip(got, (0, 4, 8, 12)):
        votes = sum(bits(w).astype(int) for w in words[start:start + 5])
        assert (bits(mark) == (votes > 2.5)).all()
    assert len(got) == 4 and RADIUS == 3


def similarity_by_words(item, passage, items):
    """Weighted similarity of two lists of words, from its definition."""
    def shingles(words):
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))

    seen = Counter(s for own in items for s in shingles(own))
    ours, theirs = shingles(item), shingles(passage)
    weight = lambda s: log(1 + len(items) / (seen[s] if s in ours else 1))
    both = sum(n * weight(s) for s, n in (ours & theirs).items())
    return both / (sum(n * weight(s) for s, n in (ours + theirs).items()) - both)


@pytest.mark.parametrize("per_pass", [20_000, 7])
def test_changed_passages_of_items_that_share_phrases(rows, monkeypatch, per_pass):
    """Made-up items from common phrases and own words; every changed copy that is similar enough is found."""
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", per_pass)
    rnd = random.Random(9)
    phrases = [[f"p{i}-{j}" for j in range(9)] for i in range(6)]
    items = []
    for i in range(30):
        item = []
        while len(item) < 30 + 7 * i:
            item += rnd.choice(phrases) if rnd.random() < 0.5 else [f"i{i}-{len(item)}-{j}" for j in range(6)]
        items.append(item)
    docs, expected = [], {}
    for d in range(600):
        item = items[d % 30]
        passage = item.copy()
        for change in range(rnd.randrange(1, 2 + len(item) // 25)):
            passage[rnd.randrange(len(item))] = f"new{change}"
        docs.append((d, " ".join(["before"] * (d % 11) + passage + ["after"] * 300), None))
        similarity = similarity_by_words(item, passage, items)
        if similarity >= 0.8:
            expected[d, d % 30] = similarity
    assert 100 < len(expected) < 590
    found = contaminated_documents(rows(docs, DOCS), rows([(i, " ".join(w)) for i, w in enumerate(items)], BENCHMARK))
    got = {(r.doc_id, r.item_id): r.similarity for r in found.collect()}
    assert set(expected) == set(got)
    assert all(abs(got[pair] - expected[pair]) < 1e-9 for pair in expected)


def test_passage_beyond_many_words(rows):
    """A made-up item near the end of a text that takes many chunks."""
    item = " ".join(f"q{i}" for i in range(40))
    text = " ".join(f"w{i % 5000}" for i in range(100_001)) + " " + item
    found = contaminated_documents(rows([(1, text, None), (1, text, None)], DOCS), rows([(5, item)], BENCHMARK)).collect()
    assert [(r.item_id, r.start_word, r.similarity) for r in found] == [(5, 100_001, 1.0)] * 2
