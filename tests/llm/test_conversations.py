"""Repair of conversations, against every possible edit list. All turns are made up for the tests."""

import random
import re
from hashlib import sha256
from itertools import product

from tarmac.llm.conversations import cheapest_edits, repair_conversations, repaired, turns_digest

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def best_by_trying_all(turns):
    """Every order of edits with up to two insertions at each place."""
    best = None
    gaps = product(range(3), repeat=len(turns) + 1)
    for inserted in gaps:
        for edits in product("DKR", repeat=len(turns)):
            letters, cost, options = "I" * inserted[0], 3 * sum(inserted), ["ua"] * inserted[0]
            for edit, (initial, must_go, cut_off), extra in zip(edits, turns, inserted[1:]):
                if must_go and edit != "D":
                    break
                letters += edit + "I" * extra
                cost += {"D": 4, "K": 3 * cut_off, "R": 3 + 3 * cut_off}[edit]
                options += {"D": [], "K": [initial or "?"], "R": ["ua"]}[edit] + ["ua"] * extra
            else:
                if any(re.fullmatch("(s?(ua)+)?", "".join(roles)) for roles in product(*options)):
                    best = min(best or (cost, letters), (cost, letters))
    return best


def test_edits_are_the_cheapest():
    rnd = random.Random(3)
    for _ in range(150):
        turns = tuple((rnd.choice("suauax "), rnd.random() < 0.2, rnd.random() < 0.2) for _ in range(rnd.randrange(4)))
        assert cheapest_edits(turns) == best_by_trying_all(turns), turns


def test_long_conversations_keep_good_turns():
    turns = (("u", False, False), ("a", False, False)) * 2000
    assert cheapest_edits(turns) == (0, "K" * 4000)
    cost, letters = cheapest_edits(turns[:-1])
    assert (cost, letters) == (3, "K" * 3999 + "I")
    assert len(repaired([("user", "x")] * 3999, "KR" * 1999 + "KI")) == 4000


def test_conversations(rows):
    said = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
            (2, None, "user", "Hi."), (2, 4, "user", "Hi."), (2, 7, None, None), (2, 7, "assistant", "cut off"),
            (3, 0, None, None), (None, 5, "assistant", "é?")]
    found = repair_conversations(rows([(*t, "clash") for t in said], SCHEMA), rows([(3,), (4,), (4,)], "conv_id long"))
    got = {r.conv_id: r for r in found.withColumn("digest", turns_digest()).collect()}
    digest = lambda lines: sha256(lines.encode()).hexdigest()
    assert set(got) == {1, 2, 3, 4, None}
    assert (got[1].cost, got[1].audit, got[1].gaps, got[1].digest) == (0, "KK", 0, digest("user:Hi.\nassistant:Hello!"))
    two = got[2]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == (2, 1, 1, 1, 3)
    assert (two.cost, two.audit, two.digest) == (11, "KDDK", digest("user:Hi.\nassistant:cut off"))
    assert (got[3].cost, got[3].audit, got[3].digest) == (4, "D", digest(""))
    assert (got[4].cost, got[4].audit, got[4].digest, got[4].blank) == (0, "", digest(""), 0)
    assert (got[None].cost, got[None].audit) == (3, "IK")


def test_no_conversations(rows):
    assert repair_conversations(rows([], SCHEMA)).collect() == []
