"""Shards and source mixes against their rules."""

import zlib
from collections import defaultdict

import pytest

from tarmac.llm import curriculum, sharding

SCHEMA = "doc_id long, text string, source string, shard string, position string"


def documents():
    """Made-up documents: many sizes, a large group of copies, nulls, blanks and repeated rows."""
    texts = [(i, f"word{i % 7} " * (i * 37 % 90 + 1), f"s{i % 4}") for i in range(300)]
    texts += [(1000 + i, "the same text again", "s0") for i in range(200)]
    return [(i, t, s, "x", "y") for i, t, s in texts + [(2000, None, None), (2001, "", None), (2002, " \n", "s1"),
                                                        (2003, "é è", None), (2003, "é è", None), (None, "a b", "s9")]]


def test_longest_first():
    assert longest_loads([7, 7, 6, 6, 5, 4, 4, 3, 3], 3) == [15, 15, 15]
    assert sharding.longest_first([(1, 5), (0, 5)], 2) == [(0, 0), (1, 1)]


def longest_loads(sizes, shards):
    loads = [0] * shards
    for group, shard in sharding.longest_first(enumerate(sizes), shards):
        loads[shard] += sizes[group]
    return sorted(loads)


def test_shards(rows):
    docs = documents()
    got = sharding.shard_listing(rows(docs, SCHEMA), 5).collect()
    size = lambda t: len((t or "").encode()) + 8
    crc = lambda t: None if t is None else zlib.crc32(t.encode())
    assert sorted(map(str, [(r.doc_id, r.size, r.text_crc32) for r in got])) == sorted(
        str((i, size(t), crc(t))) for i, t, *_ in docs)
    slots, loads, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
        homes[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 5
    assert all(len(h) == 1 for h in homes.values())
    assert max(loads.values()) - min(loads.values()) < 600
    assert sharding.shard_listing(rows([], SCHEMA), 5).collect() == []


def test_targets():
    t = curriculum.targets({"a": 100, "b": 10, "c": 890, "d": 0}, {"a": 5, "b": 2, "c": 1, "d": 5}, 3)
    assert t == {"a": 300, "b": 30, "c": 670, "d": 0}
    assert sum(curriculum.targets({"a": 50, None: 50}, {"a": 5, None: 2}, 3).values()) == 100


def test_mix(rows):
    docs = rows(documents(), SCHEMA)
    got = curriculum.mix_listing(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, curriculum.mix_listing(docs).collect()), key=str)
    assert len(got) == len(documents())
    taken = defaultdict(int)
    for r in got:
        assert r.taken <= 3 * r.size and r.taken == r.size * len(r.position)
        taken[r.target, r.source_size] += r.taken
    assert all(abs(words - target) <= 90 for (target, _), words in taken.items())
    assert curriculum.mix_listing(rows([], SCHEMA)).collect() == []


def test_mix_lays_out_every_copy(rows):
    got = curriculum.mix_listing(rows(documents(), SCHEMA)).collect()
    copies = sorted((place, at) for r in got for place, at in zip(r.place, r.position, strict=True))
    assert [place for place, _ in copies] == list(range(len(copies))) and len(copies) > 300
    assert [at for _, at in copies] == sorted(at for _, at in copies)


def test_positions_follow_the_schedule(rows):
    docs = rows([(i, "w", "a") for i in range(1000)] + [(1000 + i, "w", "b") for i in range(1000)],
                "doc_id long, text string, source string")
    schedules = {"a": [(0, 2), (1, 0)], "b": [(0, 0), (0.5, 0), (1, 4)]}
    allocated = curriculum.allocate(docs, lambda names: schedules)
    at = defaultdict(list)
    for r in allocated.collect():
        at[r.source] += r.position
    # The demand of a is used up quickly at first; b has none in the first half.
    assert sum(p < 0.5 for p in at["a"]) == pytest.approx(750, abs=2) and sum(p < 0.49 for p in at["b"][1:]) <= 1
    ordered = curriculum.arrange(docs, allocated)
    first = [r.source for r in ordered.limit(700).collect()]
    assert ordered.columns == docs.columns and ordered.count() == 2000 and first.count("a") >= 699
