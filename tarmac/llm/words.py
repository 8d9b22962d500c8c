"""Words, word hashes and shingles of UTF-8 texts, for code that runs inside tasks.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. No byte of a multi-byte UTF-8 character has one
of these values, so texts can be cut as bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

#: The same words as a regular expression for SQL functions.
WORD = r"[^\x20\x09-\x0D]+"

_ODD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 / golden ratio, as in Fibonacci hashing
_HALF = np.uint64(32)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at a time: what a task builds from their texts takes many times their size."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The column's texts as bytes."""
    return column.cast(pa.binary()).to_pylist()


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word, in order."""
    return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of every run of ``k`` words; a shorter text is one run, an empty one none."""
    if len(words) == 0:
        return words
    k = min(k, len(words))
    n = len(words) - k + 1
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = (out ^ words[i:i + n]) * _ODD
        out ^= out >> _HALF
    return out
