"""Similar documents by the Jaccard similarity of their word shingles, as connected components.

A document's shingles are put into one global order, rarest first. Two
documents that are similar enough must share tokens within a short prefix of
that order, and sharing ``k`` of them is certain once both prefixes are
``k - 1`` tokens longer. Each document picks the prefix length whose expected
candidate cost is lowest; a pair is compared only if it shares as many prefix
tokens as the lengths of its prefixes and sets promise. A short parity sketch of
each set bounds from below how much two sets differ, which refutes most pairs of
texts made from one template before their shared tokens are counted.

Only connections matter, not all pairs, so large groups of near copies are
joined up first through one leader per shared token, and later steps compare
documents of different groups only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tarmac.llm.components import connected_components
from tarmac.llm.storage import stored
from tarmac.llm.words import shingle_hashes, small_batches, utf8, word_hashes

#: Counters of the frequency table, as a power of two. It is summed over all documents and has this
#: size for any corpus; more counters order the shingles of a larger corpus more finely.
COUNTER_BITS = 21
_PARTS = 64
#: Most prefix tokens that a pair can be asked to share.
MOST_SHARED = 8
_NO_BITS = bytes(1 << 20)
#: Other documents that are expected to share even a token that looks unique.
CHANCE = 0.1
#: 64-bit words of the sketch that tells whether a set has an odd number of shingles in each of 256 classes.
SKETCH = ("w0", "w1", "w2", "w3")


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text, its letters A-Z lower-cased."""
    return np.unique(shingle_hashes(word_hashes(text.lower()), shingle_words))


def _sketches(sets: list[np.ndarray]) -> pa.Array:
    """Parity sketches. Two of them differ in no more bits than their sets differ in shingles."""
    odd = [np.bincount((tokens >> np.uint64(56)).astype(np.intp), minlength=256) & 1 for tokens in sets]
    words = np.packbits(np.array(odd, np.uint8).reshape(-1, 256), axis=1).view(np.int64)
    return pa.StructArray.from_arrays([pa.array(w) for w in words.T], SKETCH)


def _frequency_levels(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """For each counter, how many documents have one of its shingles, on a scale of four steps per doubling."""
    size = 1 << COUNTER_BITS
    mask = np.uint64(size - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.uint32)
        for batch in small_batches(batches):
            for text in utf8(batch.column("text")):
                if text:
                    counts[shingle_set(text, shingle_words) & mask] += np.uint32(1)
        if counts.any():
            # Byte planes: the upper bytes are nearly all zero and compress away in the shuffle.
            planes = [x.view(np.uint8).reshape(-1, 4).T.tobytes() for x in np.split(counts, _PARTS)]
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(_PARTS), pa.int32()), "counts": planes})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, planes in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                counts = np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
                total[part] = total.get(part, 0) + counts.astype(np.int64)
        for part, counts in total.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [counts.tobytes()]})

    schema = "part int, counts binary"
    rows = (docs.select("text").mapInArrow(count, schema).repartition(_PARTS, "part")
            .mapInArrow(add, schema).collect())
    counts = np.zeros((_PARTS, size // _PARTS))
    for part, summed in rows:
        counts[part] = np.frombuffer(summed, np.int64)
    return np.minimum(127, 4 * np.log2(1 + counts.ravel())).astype(np.uint8)


def _signatures(docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Per document: set size, digest of the set, its sketch, and prefix tokens with their number."""
    levels = _frequency_levels(docs, shingle_words)
    noise = 2.0 ** (float(np.median(levels)) / 4)  # what unrelated shingles add to a counter
    others = np.maximum(CHANCE, 2.0 ** (np.arange(128) / 4) - noise)
    shared = docs.sparkSession.sparkContext.broadcast(levels)
    mask = np.uint64((1 << COUNTER_BITS) - 1)

    def prefix(tokens: np.ndarray) -> np.ndarray:
        n = len(tokens)
        overlap = -(-min_percent * n // 100)
        most = min(MOST_SHARED, overlap)
        keys = (shared.value[tokens & mask].astype(np.uint64) << np.uint64(56)) | (tokens >> np.uint64(8))
        first = n - overlap + 1
        longest = first + most - 1
        keys = np.sort(keys if longest >= n else np.partition(keys, longest)[:longest])
        expected = others[(keys >> np.uint64(56)).astype(np.intp)].cumsum()[first - 1:]
        # Scanning the lists, and comparing whole sets for those that share enough tokens.
        cost = expected + n * expected / np.arange(1, most + 1)
        need = int(np.argmin(cost)) + 1
        return keys[:first + need - 1].view(np.int64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(text or b"", shingle_words) for text in utf8(batch.column("text"))]
            sizes = [len(tokens) for tokens in sets]
            digests = [xxh3_128_digest(tokens.tobytes()) if len(tokens) else None for tokens in sets]
            prefixes = [prefix(tokens) if len(tokens) else tokens.view(np.int64) for tokens in sets]
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *prefixes])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 _sketches(sets), pa.array(map(len, prefixes), pa.int32()), tokens],
                ["doc_id", "n_shingles", "digest", "sketch", "length", "prefix"])

    sketch = ", ".join(f"{w}: long" for w in SKETCH)
    return docs.mapInArrow(
        sign, f"doc_id long, n_shingles long, digest binary, sketch struct<{sketch}>, length int, prefix array<long>")


def _verified(pairs: DataFrame, docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough.

    Texts don't move: a table of bits, of one size for any corpus, tells the
    tasks which documents are in a pair; the few that it lets in by chance
    drop out in the join.
    """
    wanted = F.pmod(F.xxhash64("doc_id"), F.lit(8 * len(_NO_BITS))).alias("slot")
    slots = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).select(wanted)
    bits = bytearray(_NO_BITS)
    for block, part in (slots.groupBy(F.bitmap_bucket_number(F.col("slot") + 1).alias("block"))
                        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("slot") + 1))).collect()):
        bits[(block - 1) * len(part):block * len(part)] = part
    shared = docs.sparkSession.sparkContext.broadcast(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").astype(bool))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            batch = batch.filter(pa.array(shared.value[batch.column("slot").to_numpy()]))
            tokens = [shingle_set(text or b"", shingle_words).view(np.int64) for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tokens, pa.list_(pa.int64()))],
                                             ["node", "tokens"])

    found = stored(docs.select("doc_id", "text", wanted).mapInArrow(sets, "node long, tokens array<long>"), "shingle-sets")
    both = (pairs.join(found.select(F.col("node").alias("a"), F.col("tokens").alias("x")), "a")
            .join(found.select(F.col("node").alias("b"), F.col("tokens").alias("y")), "b")
            .select("a", "b", F.size(F.array_intersect("x", "y")).alias("both"),
                    (F.size("x") + F.size("y")).alias("sum")))
    return both.where(100 * F.col("both") >= min_percent * (F.col("sum") - F.col("both"))).select("a", "b")


def similar_text_components(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked when their shingle sets' Jaccard similarity is at
    least ``min_percent`` / 100; ``component_id`` is the smallest doc_id that
    links lead to. Letters A-Z count as lower case. A text with fewer words
    than a shingle has one shingle, all of it. Null texts and texts without
    words have none and are linked with nothing. A doc_id that repeats with
    other texts keeps a component per text, found by the links of any of them;
    a row with a null doc_id takes part only as a copy of others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(_signatures(docs, shingle_words, min_percent), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("digest")
    # Tokens travel alone with the text's id. Those that only one text has go before anything joins them.
    postings = (classes.agg(F.min("doc_id").alias("node"), F.first("prefix").alias("prefix")).where("node is not null")
                .select("node", F.posexplode("prefix").alias("pos", "token")))
    texts = F.count("*").over(Window.partitionBy("token"))
    shared = postings.withColumn("texts", texts).where("texts > 1").drop("texts")
    sizes = stored(classes.agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("length").alias("len"),
                               F.first("sketch").alias("sketch")), "sizes")
    # Two texts that share a prefix token have no more in common than the tokens from there on, and
    # those before it that are in any other prefix too.
    before = F.row_number().over(Window.partitionBy("node").orderBy("pos")) - 1
    shared = shared.select("token", "node", "pos", before.alias("before")).join(sizes, "node").select(
        "token", "node", "n", "sketch", "len", "before", (F.col("n") - F.col("pos")).alias("rest"))
    shared = stored(shared.where(f"100 * (before + rest) >= {min_percent} * n"), "open-texts")
    overlap = f"ceil({min_percent} * (a.n + b.n) / {100 + min_percent})"
    apart = " + ".join(f"bit_count(a.sketch.{w} ^ b.sketch.{w})" for w in SKETCH)
    possible = F.expr(f"{overlap} <= least(a.before, b.before) + least(a.rest, b.rest)"
                      f" and {apart} <= a.n + b.n - 2 * {overlap}")
    # Of the two prefixes, the one that ends first in the global order lacks no shared token up to its end.
    promised = F.expr(f"{overlap} - greatest(a.n - a.len, b.n - b.len)").alias("need")

    def enough(pairs: DataFrame) -> DataFrame:
        return (pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"), promised)
                .groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("need").alias("need"))
                .where("shared >= need").select("a", "b"))

    # The leader is the text with the fewest words of its own, which most copies resemble.
    order = F.struct(F.expr("before + rest - n"), F.xxhash64("node"))
    leaders = shared.groupBy("token").agg(F.max_by(F.struct("node", "n", "sketch", "len", "before", "rest"), order).alias("b"))
    stars = shared.alias("a").join(leaders.select("token", "b.*").alias("b"), "token").where("a.node <> b.node")
    stars = stored(enough(stars.where(possible)), "pairs")
    links = stored(_verified(stars, docs, shingle_words, min_percent), "links")
    groups = stored(connected_components(links), "groups")
    grouped = (shared.join(groups, "node", "left")
               .select("token", "node", "n", "sketch", "len", "before", "rest", F.coalesce("component", "node").alias("group")))

    # Tokens that link different groups. The largest group of a list is never paired with itself.
    parts = grouped.groupBy("token", "group").agg(F.count("*").alias("docs"))
    mixed = (parts.groupBy("token").agg(F.max(F.struct("docs", "group")).alias("top"), F.count("*").alias("groups"))
             .where("groups > 1").select("token", F.col("top.group").alias("main")))
    open_ = stored(grouped.join(mixed, "token"), "open-tokens")
    a, b = open_.where("group <> main").alias("a"), open_.alias("b")
    different = F.expr("a.token = b.token and a.group <> b.group and (b.group = b.main or a.node < b.node)")
    pairs = enough(a.join(b, different & possible))
    rest = stored(_verified(stored(pairs, "pairs"), docs, shingle_words, min_percent), "links")
    linked = connected_components(links.union(rest))
    ids = sizes.select("digest", "node").join(linked, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    return signed.join(ids, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
