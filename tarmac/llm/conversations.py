"""Repairs conversations to an optional system turn and then user and assistant in alternation.

The cheapest edits are found by a shortest path over (turn, what may come
next). Every weight is one integer: its high digits hold the cost, its
low digits, a fixed number of them, spell the edits' letters from the left, and
zeros fill the end. The plain minimum of such integers is the cheapest repair
and, among equally cheap ones, the one whose letters come first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits. A cut-off turn that stays costs ``CUT_OFF`` more.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Edits by letter: delete, insert, keep, rerole. Digits from 1 in alphabetical order; 0 is the end.
LETTERS = "DIKR"
_BITS = 3
_DELETE, _INSERT, _KEEP, _REROLE = (LETTERS.index(c) + 1 for c in "DIKR")

#: What was said last: nothing, system, user, assistant. For each, the roles that may follow.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
#: The speaker who can be put in after each, by insertion or a new role.
_SPEAKER = ("u", "u", "a", "u")
_ROLES = {"u": "user", "a": "assistant"}

_BLANKS = " \t\n\v\f\r"
#: Conversations kept in mind by their faults; short ones recur often.
_REMEMBERED = 1 << 14


@lru_cache(_REMEMBERED)
def cheapest_edits(turns: tuple[tuple[str, bool, bool], ...]) -> tuple[int, str]:
    """(cost, letters) of the best repair of (role's initial, must go?, cut off?) turns."""
    digits = 3 * len(turns) + 3  # more than a repair that is cheaper than deleting everything can have
    size = _BITS * digits
    low = (1 << size) - 1

    def edit(letter: int, cost: int, rest: int) -> int:
        """The weight of an edit followed by the edits of ``rest``, whose letters move up one digit."""
        return (((rest >> size) + cost) << size) | (letter << size - _BITS) | ((rest & low) >> _BITS)

    def with_insertions(best: list[int]) -> list[int]:
        user = min(best[_USER], edit(_INSERT, INSERT, best[_ASSISTANT]))
        assistant = min(best[_ASSISTANT], edit(_INSERT, INSERT, best[_USER]))
        return [min(best[_START], edit(_INSERT, INSERT, user)), min(best[_SYSTEM], edit(_INSERT, INSERT, user)),
                user, assistant]

    never = 1 << size + 2 * digits.bit_length() + 8
    best = with_insertions([0, never, never, 0])
    for initial, must_go, cut_off in reversed(turns):
        choices = [[edit(_DELETE, DELETE, rest)] for rest in best]
        if not must_go:
            extra = CUT_OFF * cut_off
            for state, following in enumerate(_NEXT):
                choices[state].append(edit(_REROLE, REROLE + extra, best[following[_SPEAKER[state]]]))
                if initial in following:
                    choices[state].append(edit(_KEEP, extra, best[following[initial]]))
        best = with_insertions([min(c) for c in choices])
    weight, letters = best[_START], []
    for at in range(size - _BITS, -1, -_BITS):
        if not (digit := weight >> at & 7):
            break
        letters.append(LETTERS[digit - 1])
    return weight >> size, "".join(letters)


def repaired(turns: list[tuple[str, str]], letters: str) -> list[dict[str, str]]:
    """The (role, text) turns after the edits."""
    rest, out, state = iter(turns), [], _START
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        if letter != "K":
            role = _ROLES[_SPEAKER[state]]
        state = _NEXT[state][role[0]]
        out.append({"role": role, "text": text})
    return out


def _repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    known = {n for n in numbers if n is not None}
    faults, seen = [], set()
    for role, text in turns:
        end = text.rstrip(_BLANKS)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else
                      "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    cost, letters = cheapest_edits(tuple(
        (role[:1], fault in ("blank", "duplicate"), fault == "truncated") for (role, _), fault in zip(turns, faults)))
    pairs = zip(turns, turns[1:])
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs),
            "cost": cost, "audit": letters, "repaired": repaired(turns, letters)}


_RESULT = pa.schema([*((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                     ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and its repair.

    Turns are taken by number, those without one first; equal numbers by role
    and text. ``blank``, ``duplicate`` and ``truncated`` count each turn's
    first fault: no visible character, said before, no final mark. ``gaps``
    are missing numbers, ``illegal`` neighbours whose roles can't follow each
    other. ``audit`` has a letter for each edit (Delete, Insert, Keep, Rerole),
    ``cost`` what they cost, and ``repaired`` the resulting turns.

    Null roles and texts count as empty. Turns without conv_id form one
    conversation. Conversations of ``conversations`` (conv_id) that have no
    turns get zeros and empty results. Each task holds one conversation at a time.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    conversation = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conversation, F.lit(True).alias("said"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    if conversations is not None:
        nothing = F.lit("")
        rows = rows.union(conversations.select(conversation).distinct().select(
            "conv_id", F.lit(False), F.lit(None).cast("long"), nothing, nothing))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns))

        ids, out = [], []
        for conversation, own in groupby(listed(), lambda row: row[0]):
            said = [row for row in own if row[1]]
            ids.append(conversation)
            out.append(_repair([row[2] for row in said], [row[3:] for row in said]))
            if len(out) == 1000:
                yield result(ids, out)
                ids, out = [], []
        yield result(ids, out)

    def result(ids: list, out: list[dict]) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pylist(out, _RESULT)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *batch.columns], ["conv_id", *_RESULT.names])

    numbers = ", ".join(f"{name} long" for name in ("conv_id", *_RESULT.names[:6]))
    return rows.mapInArrow(repair, f"{numbers}, audit string, repaired array<struct<role: string, text: string>>")


def turns_digest(turns: str = "repaired") -> F.Column:
    """SHA-256 of an array of turns as lines ``role:text``."""
    return F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n"), 256)
