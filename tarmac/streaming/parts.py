"""A table of current rows that is kept in parts, to which batches are added as pieces.

A row's part follows from a hash of its key. A merge files the rows of its batch under
their parts and then writes a numbered list that says which folders each part consists of. Rows
with equal keys meet when the table is read, and for good once a part has ``PIECES`` pieces of
one size: these become one piece of the next size. So a row is rewritten a few times at most, not
with every later batch. A merge that stops half-way leaves no list, so the table stays as it was.
As long as ``reduce`` picks rows by a maximum, merging a batch twice changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.plans.sink import FileSystem, join

#: Parts of a new table. A batch with few keys adds to few of them.
PARTS = 16
#: Pieces of one size that a part may have before they are merged: two years of monthly batches.
PIECES = 24

Reduce = Callable[[DataFrame], DataFrame]


def _current(fs: FileSystem, root: str) -> tuple[int, int, dict[str, list[list]]]:
    """(number of the last merge, parts, the ``[size, folder]`` of each piece of every part that has rows)."""
    lists = sorted(name for name in fs.children(join(root, "versions")) if name.endswith(".json"))
    if not lists:
        return 0, 0, {}
    found = json.loads(fs.read_text(join(root, "versions", lists[-1])))
    return int(lists[-1].removesuffix(".json")), found["parts"], found["pieces"]


def read_parts(spark: SparkSession, root: str, schema: T.StructType, reduce: Reduce) -> DataFrame:
    """The current rows."""
    paths = [join(root, folder) for pieces in _current(FileSystem(spark, root), root)[2].values() for _, folder in pieces]
    return reduce(spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema))


def merge_parts(batch: DataFrame, root: str, key: Sequence[str], reduce: Reduce, parts: int = PARTS) -> list[str]:
    """Merge ``batch`` into the table under ``root`` and return the parts that it has rows for.

    ``reduce`` brings rows down to the current ones; rows with equal ``key`` meet in one call.
    ``parts`` counts for a new table only.
    """
    spark = batch.sparkSession
    fs = FileSystem(spark, root)
    last, known, pieces = _current(fs, root)
    run = f"data/{last + 1:010d}-{uuid.uuid4().hex}"
    part = F.pmod(F.xxhash64(*key), F.lit(known or parts)).alias("part")

    def add(rows: DataFrame, size: int) -> list[str]:
        folder = f"{run}/size={size}"
        rows.select("*", part).write.partitionBy("part").parquet(join(root, folder))
        found = [child.removeprefix("part=") for child in fs.children(join(root, folder)) if child.startswith("part=")]
        for p in found:
            pieces.setdefault(p, []).append([size, f"{folder}/part={p}"])
        return found

    touched, size = add(batch, 0), 0
    while full := [p for p in pieces if sum(s == size for s, _ in pieces[p]) >= PIECES]:
        merged = [join(root, folder) for p in full for s, folder in pieces[p] if s == size]
        for p in full:
            pieces[p] = [piece for piece in pieces[p] if piece[0] != size]
        size += 1
        add(reduce(spark.read.schema(batch.schema).parquet(*merged)), size)
    if touched:
        draft = join(root, "versions", f"{uuid.uuid4().hex}.draft")
        fs.write_text(draft, json.dumps({"parts": known or parts, "pieces": pieces}))
        if not fs.rename(draft, join(root, "versions", f"{last + 1:010d}.json")):
            raise RuntimeError(f"another merge into {root} finished first")
    return touched


def outdated_folders(spark: SparkSession, root: str) -> list[str]:
    """Data folders that no part needs any more. They can be removed once nobody reads an older list."""
    fs = FileSystem(spark, root)
    needed = {folder.split("/")[1] for pieces in _current(fs, root)[2].values() for _, folder in pieces}
    return [join(root, "data", name) for name in fs.children(join(root, "data")) if name not in needed]
