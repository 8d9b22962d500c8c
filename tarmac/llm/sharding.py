"""Shards of nearly equal bytes that never split a group of equal texts.

Longest-processing-time scheduling: groups are taken from the largest to the
smallest, and each goes to the shard that has the least so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.running_totals import add_running_total
from tarmac.llm.storage import stored

#: Groups are scheduled in this many bundles, so the schedule has one size for any corpus. Equal texts
#: share a bundle, and a bundle's share of the bytes is what shards can differ by.
BUNDLES = 1 << 16
#: Bytes that a document takes besides its text.
OVERHEAD = 8


def longest_first(sizes: Iterable[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """(group, shard) for (group, size) pairs: the largest group first, always to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for group, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append((group, shard))
    return placed


def _size() -> F.Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + OVERHEAD


def _bundle() -> F.Column:
    return F.pmod(F.xxhash64("text"), F.lit(BUNDLES)).cast("int")


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` (with a column text) plus ``shard``, from 0; a column of that name is replaced.

    Equal texts share a shard, null texts too. No row moves: the schedule, at
    most one row per bundle, is sent to the rows.
    """
    sizes = docs.groupBy(_bundle().alias("bundle")).agg(F.sum(_size()).alias("size")).collect()
    schedule = docs.sparkSession.createDataFrame(longest_first(sizes, shards), "_bundle int, shard int")
    return (docs.drop("shard").withColumn("_bundle", _bundle())
            .join(F.broadcast(schedule), "_bundle").drop("_bundle"))


def shard_listing(docs: DataFrame, shards: int = 24) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard): where each document goes.

    ``size`` counts the text's UTF-8 bytes (none for a null text) plus
    ``OVERHEAD``; ``slot`` numbers the documents of a shard from 0 without
    gaps. Adding a shard reschedules everything, so ``grown_shard`` is null.
    Rows equal in every column get slots of their own.
    """
    placed = stored(assign_shards(docs.select("doc_id", "text"), shards).select(
        "doc_id", _size().alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"), "shard"), "shards")
    numbered = add_running_total(placed.withColumn("_one", F.lit(1)), "shard", "_one",
                                 ["doc_id", "text_crc32", "size"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                           F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
