"""Finds benchmark items inside documents, whole or slightly changed.

Items and documents are cut into windows whose lengths follow the items' sizes.
Each window has a 64-bit SimHash of its words. Two fingerprints that differ in
at most ``RADIUS`` bits agree on at least one of ``RADIUS + 1`` blocks, so
looking up each block finds every pair within the radius; these candidates are
then compared exactly, by weighted word shingles.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.llm.words import shingle_hashes, small_batches, utf8, word_hashes

RADIUS = 3
BLOCK_BITS = 16
#: Documents are fingerprinted at every ``STRIDE``-th word, items at every word, so one pair always lines up.
STRIDE = 4
#: Words that are fingerprinted at once, of one document or of many short ones.
CHUNK = 1 << 13
#: Benchmark items compared in one pass over the documents. Larger benchmarks take more passes.
ITEMS_PER_PASS = 20_000


def unchanged_run(words: int, shingle_words: int, similarity: float) -> int:
    """Words in a row that every similar enough passage shares with an item of ``words`` words, at least.

    A foreign shingle weighs as much as any of the item's, so at most ``most``
    of the passage's shingles are foreign. A changed word makes
    ``shingle_words`` of them, less near an end. The run is shortest if the
    changes part the passage evenly.
    """
    shingles = words - shingle_words + 1
    most = int(max(0, shingles) * (1 - similarity) + 1e-9)
    return min(-(-(words - c - (most - shingle_words * c)) // (c + 1)) for c in range(most // shingle_words + 1))


def window_length(run: int) -> tuple[int, int]:
    """(length, stride) of windows of which one lies inside any ``run`` words; few lengths serve all items."""
    if run < 2 * STRIDE:
        return run, 1
    length = STRIDE
    while max(length + 1, length * 5 // 4) <= run - STRIDE + 1:
        length = max(length + 1, length * 5 // 4)
    return length, STRIDE


def bit_sums(words: np.ndarray) -> np.ndarray:
    """How many of the words before each place have each bit set, modulo 2**16."""
    bits = np.unpackbits(np.ascontiguousarray(words).view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(words) + 1, 64), np.uint16)
    np.cumsum(bits, axis=0, dtype=np.uint16, out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, length: int, stride: int) -> np.ndarray:
    """The SimHash of each window of ``length`` words that starts at a multiple of ``stride``.

    Bit i is set where more than half of the window's word hashes have it set.
    """
    if len(sums) <= length:
        return np.zeros(0, np.uint64)
    counts = sums[length::stride] - sums[:len(sums) - length:stride]
    return np.packbits(counts > length // 2, axis=1).view(np.uint64).ravel()


class BenchmarkIndex:
    """Looks up windows of documents among a block of benchmark items.

    ``items`` are (item_id, text, items that have each of its shingles), ``total`` counts the whole benchmark.
    """

    def __init__(self, items: list[tuple[int, bytes, dict[int, int]]], total: int, shingle_words: int, similarity: float):
        self.shingle_words, self.similarity = shingle_words, similarity
        self.ids, self.sizes, self.shingles, self.weights = [], [], [], []
        #: What a shingle weighs that isn't the item's.
        self.foreign = log(1 + total)
        windows = defaultdict(list)
        for i, (item, text, seen) in enumerate(items):
            words = word_hashes(text)
            self.ids.append(item)
            self.sizes.append(len(words))
            self.shingles.append(Counter(shingle_hashes(words, shingle_words).tolist()))
            # A shingle that many items share says less about any one of them.
            self.weights.append({shingle: log(1 + total / n) for shingle, n in seen.items()})
            length, stride = window_length(unchanged_run(len(words), shingle_words, similarity))
            windows[length, stride] += [(mark, i, offset) for offset, mark in
                                        enumerate(fingerprints(bit_sums(words), length, 1).tolist())]
        self.rungs = []
        for (length, stride), entries in sorted(windows.items()):
            marks, item, offset = (np.array(x, kind) for x, kind in zip(zip(*entries), (np.uint64, int, int)))
            blocks = []
            for b in range(RADIUS + 1):
                values = self.block(marks, b)
                order = np.argsort(values, kind="stable")
                blocks.append((np.bincount(values, minlength=1 << BLOCK_BITS) > 0, values[order], order))
            self.rungs.append((length, stride, marks, item, offset, blocks))

    @staticmethod
    def block(marks: np.ndarray, b: int) -> np.ndarray:
        return ((marks >> np.uint64(BLOCK_BITS * b)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)

    def candidates(self, words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, item, place in ``words``) wherever fingerprints are within the radius; texts stop at ``ends``."""
        found = [np.zeros((3, 0), np.int64)]
        longest = max((rung[0] for rung in self.rungs), default=0)
        for at in range(0, len(words), CHUNK):
            sums = bit_sums(words[at:at + CHUNK + longest])
            for length, stride, marks, item, offset, blocks in self.rungs:
                own = fingerprints(sums, length, stride)
                for b, (known, values, order) in enumerate(blocks):
                    mine = self.block(own, b)
                    hits = np.flatnonzero(known[mine])
                    if len(hits) == 0:
                        continue
                    first = np.searchsorted(values, mine[hits], "left")
                    counts = np.searchsorted(values, mine[hits], "right") - first
                    windows = np.repeat(hits, counts)
                    steps = np.arange(len(windows)) - np.repeat(counts.cumsum() - counts, counts)
                    entry = order[np.repeat(first, counts) + steps]
                    near = np.bitwise_count(own[windows] ^ marks[entry]) <= RADIUS
                    start, entry = at + windows[near] * stride, entry[near]
                    text = np.searchsorted(ends, start, "right")
                    inside = start + length <= ends[text]
                    found.append(np.array([text, item[entry], start - offset[entry]])[:, inside])
        return np.unique(np.concatenate(found, axis=1), axis=1).T.tolist()

    def compare(self, words: np.ndarray, item: int, start: int) -> float:
        """Weighted Jaccard similarity of an item and the passage of its length at ``start``."""
        passage = words[max(0, start):max(0, start + self.sizes[item])]
        theirs, ours, weights = Counter(shingle_hashes(passage, self.shingle_words).tolist()), self.shingles[item], self.weights[item]
        weigh = lambda shingles: sum(n * weights.get(s, self.foreign) for s, n in shingles.items())
        both = weigh(theirs & ours)
        return both / (weigh(theirs) + weigh(ours) - both)

    def matches(self, texts: list[bytes | None]) -> list[dict[int, tuple[float, int]]]:
        """For each text, the best (similarity, start word) of each item that it holds."""
        words = [word_hashes((text or b"").lower()) for text in texts]
        ends = np.cumsum([len(w) for w in words])
        best: list[dict[int, tuple[float, int]]] = [{} for _ in texts]
        if not texts:
            return best
        for text, item, place in self.candidates(np.concatenate(words), ends):
            start = max(0, place - int(ends[text]) + len(words[text]))
            similarity = self.compare(words[text], item, start)
            if similarity >= self.similarity:
                known = best[text].get(item, (0.0, 0))
                best[text][item] = max(known, (similarity, start), key=lambda m: (m[0], -m[1]))
        return best


def _items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """(row, item_id, text, seen) of items with words, lower-cased; ``seen`` counts the items that have each shingle."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.lower() for text in utf8(batch.column("text"))]
            shingles = [np.unique(shingle_hashes(word_hashes(text), shingle_words)).view(np.int64) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(texts, pa.binary()),
                                              pa.array(shingles, pa.list_(pa.int64()))], ["item_id", "text", "shingles"])

    rows = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
            .mapInArrow(cut, "item_id long, text binary, shingles array<long>"))
    each = rows.select("item_id", "text", F.explode("shingles").alias("shingle"))
    seen = each.groupBy("shingle").agg(F.count("*").alias("n"))
    return each.join(seen, "shingle").groupBy("item_id", "text").agg(F.collect_list(F.struct("shingle", "n")).alias("seen"))


def _indexes(benchmark: DataFrame, shingle_words: int, similarity: float) -> Iterator[Broadcast]:
    """The benchmark's items, ``ITEMS_PER_PASS`` at a time, ready for lookups in tasks."""
    context = benchmark.sparkSession.sparkContext
    found = stored(_items(benchmark, shingle_words), "benchmark-items")
    total = found.count()
    items = found.orderBy("item_id", "text").toLocalIterator()
    unsigned = (1 << 64) - 1
    while block := [(item, bytes(text), {shingle & unsigned: n for shingle, n in seen})
                    for item, text, seen in islice(items, ITEMS_PER_PASS)]:
        yield context.broadcast(BenchmarkIndex(block, total, shingle_words, similarity))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5,
                           similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, start_word) for each benchmark item that a document holds.

    ``docs`` has (doc_id, text), ``benchmark`` (item_id, text). The similarity
    is that of the best passage of the item's length, which starts at word
    ``start_word``, from 0. Letters A-Z count as lower case. Null and wordless
    texts match nothing; equal items are each reported. The documents are read
    once per ``ITEMS_PER_PASS`` items and never shuffled.
    """
    schema = "doc_id long, item_id long, similarity double, start_word long"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def found(index: Broadcast) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                found = index.value.matches(utf8(batch.column("text")))
                rows = [(doc, index.value.ids[i], s, start)
                        for doc, own in zip(batch.column("doc_id").to_pylist(), found)
                        for i, (s, start) in sorted(own.items())]
                columns = list(zip(*rows)) or [()] * 4
                types = [pa.int64(), pa.int64(), pa.float64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["doc_id", "item_id", "similarity", "start_word"])

        return docs.mapInArrow(scan, schema)

    none = docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, map(found, _indexes(benchmark, shingle_words, similarity)), none)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5,
                         similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns."""
    def clean(docs: DataFrame, index: Broadcast) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                found = index.value.matches(utf8(batch.column("text")))
                yield batch.filter(pa.array([not own for own in found], pa.bool_()))

        return docs.mapInArrow(keep, docs.schema)

    return reduce(clean, _indexes(benchmark, shingle_words, similarity), docs)
