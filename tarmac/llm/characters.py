"""Hashed character n-grams of whole texts, for code that runs inside tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: N-grams are counted in this many buckets.
BUCKETS = 1 << 16
#: Characters looked at together; bounds the memory that a very long text takes.
PIECE = 1 << 20
_ODD = np.uint32(0x9E3779B1)


@lru_cache
def letters() -> np.ndarray:
    """For each code point, its lower-case letter, or a space if it isn't a letter."""
    table = np.full(sys.maxunicode + 1, 32, np.uint32)
    for code in range(sys.maxunicode + 1):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


@lru_cache
def shapes() -> np.ndarray:
    """For each code point, a mark for lower-case letters, capitals, digits and blanks; others stay as they are."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            table[code] = ord("A") if char.isupper() else ord("a")
        elif char.isdigit():
            table[code] = ord("0")
        elif char.isspace() and char != "\n":
            table[code] = ord(" ")
    return table


def gram_buckets(text: str, table: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of 1 to ``longest`` characters, after mapping each character by ``table``.

    Runs of blanks count as one. Yields an array per length and piece of the text.
    """
    for at in range(0, len(text), PIECE):
        piece = text[at:at + PIECE + longest - 1]
        codes = table[np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)]
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
        grams = np.zeros(len(codes) + 1, np.uint32)
        for _ in range(longest):
            n = len(grams) - 1
            if n <= 0:
                break
            grams = (grams[:n] ^ codes[len(codes) - n:]) * _ODD
            grams ^= grams >> np.uint32(15)
            yield grams >> np.uint32(16)
