"""Mixes sources by weights that change over the course of training.

Each source has a weight schedule over training progress, from 0 to 1. Its
integral is the source's share of all words; documents are laid end to end
along that demand, repeated where it exceeds what the source has, and each
copy's training position is the progress at which the source's cumulative
demand reaches it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.running_totals import add_running_total
from tarmac.llm.storage import stored, with_stored_order
from tarmac.llm.words import utf8

#: (progress, weight) points joined by straight lines; the first at 0, the last at 1.
Schedule = Sequence[tuple[float, float]]


def integral(schedule: Schedule) -> float:
    """The area under a schedule: the source's weight over the whole training."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float],
            most_repeats: float) -> dict[str | None, float]:
    """Words to take from each source: all words shared by weight, none above ``most_repeats`` times its size."""
    out: dict[str | None, float] = {}
    rest, left = float(sum(sizes.values())), {s for s in sizes if weights[s] > 0}
    while left:
        unit = rest / sum(weights[s] for s in left)
        full = {s for s in left if unit * weights[s] > most_repeats * sizes[s]}
        for s in full or left:
            out[s] = most_repeats * float(sizes[s]) if full else unit * weights[s]
        rest -= sum(out[s] for s in full)
        left = left - full if full else set()
    return {s: out.get(s, 0.0) for s in sizes}


def _counted(docs: DataFrame) -> DataFrame:
    """(doc_id, key, source, size in words); ``key`` tells documents apart and orders them by chance."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pa.array([len((text or b"").split()) for text in utf8(batch.column("text"))], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], size], ["doc_id", "key", "source", "size"])

    return (docs.select("doc_id", F.xxhash64("doc_id", "source", "text").alias("key"), "source", "text")
            .mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key long, source string, size long"))


def source_sizes(counted: DataFrame) -> dict[str | None, int]:
    """Words per source. Sources are what a mix names one by one, so the list is short."""
    return {r[0]: r[1] for r in counted.groupBy("source").agg(F.sum("size")).collect()}


def allocate(docs: DataFrame, schedule_of, most_repeats: float = 3) -> DataFrame:
    """What the mix takes of each document (columns doc_id, text, source).

    ``schedule_of`` gets the sorted list of sources (null last) and returns a
    schedule for each. Returns (doc_id, key, source, size, source_size,
    target, copies, position): ``copies`` is how often the document is taken
    whole, ``position`` the array of its copies' training positions. A source's
    last document is taken if at least half of it is within the target.
    Documents without words are never taken.
    """
    spark = docs.sparkSession
    counted = stored(_counted(docs), "word-counts")
    sizes = source_sizes(counted)
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    schedules = schedule_of(names)
    wanted = targets(sizes, {s: integral(schedules[s]) for s in names}, most_repeats)

    table = spark.createDataFrame(
        [(i, s, sizes[s], wanted[s], [float(t) for t, _ in schedules[s]], [float(w) for _, w in schedules[s]])
         for i, s in enumerate(names)],
        "source_no int, name string, source_size long, target double, times array<double>, weights array<double>")
    rows = (counted.join(F.broadcast(table.select("source_no", "name")), F.col("source").eqNullSafe(F.col("name")))
            .drop("name"))
    rows = add_running_total(rows, "source_no", "size", ["key", "doc_id", "size"], "before")
    rows = rows.join(F.broadcast(table.drop("name")), "source_no")
    room = F.col("target") - F.col("before") - F.col("size") / 2
    copies = F.when((F.col("size") > 0) & (room > 0), F.ceil(room / F.col("source_size"))).otherwise(0).cast("int")
    return rows.withColumn("copies", copies).select(
        "doc_id", "key", "source", "size", "source_size", "target", "copies", F.expr(_POSITIONS).alias("position"))


#: The inverse of a source's cumulative demand, for the start of each copy. Within a segment of the
#: schedule, demand is a quadratic in progress; folding over segments finds the one that holds the start.
_POSITIONS = """
    case when copies > 0 then transform(sequence(0, copies - 1), c -> aggregate(
        sequence(0, size(times) - 2),
        named_struct('left', (c * source_size + before) / target * aggregate(sequence(0, size(times) - 2), 0D,
                       (a, i) -> a + (times[i + 1] - times[i]) * (weights[i] + weights[i + 1]) / 2),
                     'at', cast(null as double)),
        (s, i) -> named_struct(
            'left', s.left - (times[i + 1] - times[i]) * (weights[i] + weights[i + 1]) / 2,
            'at', case when s.at is not null then s.at
                       when s.left <= (times[i + 1] - times[i]) * (weights[i] + weights[i + 1]) / 2
                            or i = size(times) - 2
                       then least(times[i + 1], times[i] + coalesce(try_divide(2 * greatest(s.left, 0D), weights[i]
                            + sqrt(greatest(0D, weights[i] * weights[i] + 2 * greatest(s.left, 0D)
                                   * (weights[i + 1] - weights[i]) / (times[i + 1] - times[i])))), 0D)) end),
        s -> s.at))
    else cast(array() as array<double>) end"""


def arrange(docs: DataFrame, allocated: DataFrame) -> DataFrame:
    """The documents in training order: every copy that the mix takes, range-sorted by position.

    Has the columns of ``docs`` (one named ``position`` decides nothing and stays).
    Rows equal in doc_id, source and text are repeated alike.
    """
    keys = allocated.where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"),
                                                F.col("position").alias("_positions")).dropDuplicates(["_id", "_key"])
    taken = docs.withColumn("_own", F.xxhash64("doc_id", "source", "text")).join(
        keys, (F.col("_own") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    return (taken.select(*[docs[c] for c in docs.columns], F.explode("_positions").alias("_position"))
            .orderBy("_position", "doc_id").drop("_position"))


def cycling_schedules(names: list[str | None], weights: Sequence[float] = (5, 2, 1)) -> dict[str | None, Schedule]:
    """Weights in turn over the sources: the first kind fades out, the second is steady, the third grows."""
    slopes = (-0.5, 0.0, 0.5)
    return {s: [(0.0, w * (1 - d)), (1.0, w * (1 + d))]
            for s, w, d in ((s, weights[i % len(weights)], slopes[i % 3]) for i, s in enumerate(names))}


def mix_listing(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken, position, place) for a 5:2:1 curriculum over the sources.

    The copies that the mix takes are laid out in training order, as by
    :func:`arrange`. ``place`` has where each copy of the document stands in it,
    from 0 without gaps, and ``taken`` counts the words of these copies. A null
    or blank text has no words and no place; copies at one position go by doc_id.
    """
    allocated = stored(allocate(docs, cycling_schedules), "allocated")
    rows = with_stored_order(allocated, allocated.columns, "row")
    copies = rows.select("row", "doc_id", "key", F.explode("position").alias("at")).orderBy("at", "doc_id", "key", "row")
    places = (with_stored_order(stored(copies.select("row"), "training-order"), ["row"], "_place")
              .groupBy("row").agg(F.sort_array(F.collect_list("_place")).alias("_places")))
    place = F.coalesce("_places", F.array().cast("array<long>"))
    return rows.join(places, "row", "left").select(
        "doc_id", "size", "source_size", "target", (F.size(place) * F.col("size")).alias("taken"), "position", place.alias("place"))
