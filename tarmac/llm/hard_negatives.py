"""Mines hard negatives: vectors of another label that are close to an anchor, but not as close as its positives.

Two exact searches over all vectors, first for each anchor's positives, then
for the negatives in a window below each positive's score. The vectors are parted
by split points as the root of a tree (see ``split_tree``), and each part becomes
a subtree in one task. An anchor travels only to the parts that the split
points' distance ranges don't rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.split_tree import Ranges, best, build, distances, leaves, norms, products, spread_points
from tarmac.llm.storage import stored

#: Split points of the root: one for so many vectors, within a bound for any table.
PART, MOST_PARTS = 4096, 64
#: Vectors in one task's subtree, at most; larger parts are cut by a hash of the id.
PIECE = 1 << 17
#: Vectors that the split points are chosen from. They also give a first bound for the positives.
SAMPLE = 2048
#: Anchors searched for at once.
TOGETHER = 256
#: Whole-number components stay below this, so that sums of products fit in 64 bits.
LIMIT = 1 << 26

_SLOTS = "slots array<struct<slot: long, score: long, least: long, most: long>>"
_ANY = 1 << 62


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(id, label, vector) with each component x as floor(``scale`` * x) in 32 bits, without damaged rows."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for vector in batch.column("embedding"):
                x = np.floor(scale * vector.values.to_numpy(zero_copy_only=False).astype(float))
                found.append(x.astype("<i4").tobytes() if (np.abs(x) < LIMIT).all() else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.binary())], ["id", "label", "vector"])

    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding")).dropna()
    whole = rows.mapInArrow(convert, "id long, label long, vector binary").dropna()
    return whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stored vectors as rows of doubles; missing components are 0."""
    joined = b"".join(v.ljust(width, b"\0") for v in vectors.to_pylist())
    return np.frombuffer(joined, "<i4").reshape(-1, width // 4).astype(float)


class Root:
    """The first level of the tree, over all vectors."""

    def __init__(self, rows: DataFrame):
        count, width = rows.agg(F.count("*"), F.max(F.length("vector"))).first()
        self.width = max(4, width or 0)
        self.sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow().combine_chunks()
        self.vectors = _matrix(self.sample["vector"], self.width)
        self.points = spread_points(self.vectors, min(MOST_PARTS, -(-count // PART))) if count else self.vectors

    def part(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the number of the nearest split point."""
        points, width = self.points, self.width

        def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = distances(_matrix(batch.column("vector"), width), points).argmin(axis=1)
                yield batch.append_column("part", pa.array(parts, pa.int32()))

        return rows.mapInArrow(nearest, "id long, label long, vector binary, part int")

    def measure(self, parted: DataFrame) -> None:
        """Take the distance ranges between all split points and parts, and cut large parts into pieces."""
        points, width = self.points, self.width

        def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors, parts = _matrix(batch.column("vector"), width), batch.column("part").to_numpy()
                away, sizes = distances(vectors, points), norms(vectors)
                for part in np.unique(parts):
                    own = parts == part
                    yield pa.RecordBatch.from_pydict({
                        "part": np.full(len(points), part, np.int32), "point": np.arange(len(points), dtype=np.int32),
                        "low": away[own].min(axis=0), "high": away[own].max(axis=0),
                        "small": np.full(len(points), sizes[own].min()), "large": np.full(len(points), sizes[own].max()),
                        "n": np.full(len(points), own.sum())})

        found = (parted.mapInArrow(measured, "part int, point int, low double, high double, small double, large double, n long")
                 .groupBy("part", "point").agg(F.min("low"), F.max("high"), F.min("small"), F.max("large"), F.sum("n")).collect())
        shape = (len(points), len(points))
        low, high = np.full(shape, np.inf), np.full(shape, -np.inf)
        small, large, sizes = np.full(len(points), np.inf), np.full(len(points), -np.inf), [0] * len(points)
        for part, point, nearest, farthest, least, most, n in found:
            low[point, part], high[point, part] = nearest, farthest
            small[part], large[part], sizes[part] = least, most, n
        self.pieces = [-(-n // PIECE) for n in sizes]
        self.starts = list(accumulate(self.pieces, initial=0))[:-1]
        self.ranges = Ranges(points, low, high, small, large)

    def piece(self) -> Column:
        """The piece that a parted row belongs to."""
        of = lambda values: F.array(*map(F.lit, values or [0]))[F.col("part")]
        return (of(self.starts) + F.pmod(F.xxhash64("id"), of([max(1, n) for n in self.pieces]))).cast("int").alias("piece")

    def least_positive(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
        """A score that at least ``count`` rows of an anchor's label reach, as the sample shows."""
        scores = products(vectors, self.vectors)
        known, own = self.sample["label"].to_numpy(), self.sample["id"].to_numpy()
        scores = np.where((labels[:, None] == known) & (ids[:, None] != own), scores, -_ANY)
        return np.partition(scores, -count, axis=1)[:, -count] if len(known) >= count else np.full(len(ids), -_ANY)


def _sent(anchors: DataFrame, root: Root, positives: int | None) -> DataFrame:
    """The anchors, once for each piece that may hold what their slots ask for."""
    shared = anchors.sparkSession.sparkContext.broadcast(root)
    slots = pa.list_(pa.struct([(name, pa.int64()) for name in ("slot", "score", "least", "most")]))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = shared.value
        for whole in batches:
            for at in range(0, len(whole), TOGETHER):
                batch = whole.slice(at, TOGETHER)
                vectors = _matrix(batch.column("vector"), root.width)
                if positives:
                    least = root.least_positive(batch.column("id").to_numpy(), batch.column("label").to_numpy(), vectors, positives)
                    most = np.full(len(least), _ANY)
                    asked = [[{"slot": 0, "score": 0, "least": a, "most": _ANY}] for a in least.tolist()]
                    batch = batch.append_column("slots", pa.array(asked, slots))
                else:
                    windows = batch.column("slots").to_pylist()
                    least = np.array([min(s["least"] for s in own) for own in windows])
                    most = np.array([max(s["most"] for s in own) for own in windows])
                rows, parts = np.nonzero(root.ranges.possible(vectors, least, most))
                number = np.array(root.pieces)[parts]
                first = np.repeat(np.array(root.starts)[parts] - number.cumsum() + number, number)
                sent = batch.take(pa.array(np.repeat(rows, number)))
                yield sent.append_column("piece", pa.array(first + np.arange(len(first)), pa.int32()))

    return anchors.mapInArrow(send, f"id long, label long, vector binary, {_SLOTS}, piece int")


def _search(rows: DataFrame, anchors: DataFrame, root: Root, same: bool, count: int, positives: int | None = None) -> DataFrame:
    """(id, slot, slot_score, found, score, rank): the first ``count`` rows for each anchor's slot.

    Only rows with the anchor's label count, or only the others. Each task
    builds the tree of one piece at a time, then streams the anchors sent there.
    """
    width = root.width
    nothing = F.lit(None).cast(_SLOTS.split(" ", 1)[1])
    both = (rows.select("piece", F.lit(False).alias("asks"), "id", "label", "vector", nothing.alias("slots"))
            .union(_sent(anchors, root, positives).select("piece", F.lit(True), "id", "label", "vector", "slots"))
            .repartition("piece").sortWithinPartitions("piece", "asks"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
        for batch in batches:
            keys = 2 * batch.column("piece").to_numpy().astype(np.int64) + batch.column("asks").to_numpy(zero_copy_only=False)
            ends = [*np.flatnonzero(np.diff(keys)) + 1, len(keys)]
            for start, end in zip([0, *ends], ends):
                if end > start:
                    yield divmod(int(keys[start]), 2), batch.slice(start, end - start)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, tree = None, None
        for (own, asks), parts in groupby(runs(batches), lambda run: run[0]):
            if not asks:
                table = pa.Table.from_batches([batch for _, batch in parts])
                piece, tree = own, build(table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"], width))
                continue
            if piece != own:
                continue
            for _, batch in parts:
                for at in range(0, len(batch), TOGETHER):
                    yield found(tree, batch.slice(at, TOGETHER))

    def found(tree, batch: pa.RecordBatch) -> pa.RecordBatch:
        slots = batch.column("slots")
        owner = np.repeat(np.arange(len(batch)), slots.value_lengths().to_numpy())
        slot, score, least, most = (column.to_numpy() for column in slots.flatten().flatten())
        vectors = _matrix(batch.column("vector"), width)
        ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
        hits = [np.zeros((3, 0), np.int64)]
        for leaf, asked in leaves(tree, vectors[owner], least, most):
            anchors, place = np.unique(owner[asked], return_inverse=True)
            scores = products(vectors[anchors], leaf.vectors)[place]
            mine = owner[asked, None]
            fits = ((scores >= least[asked, None]) & (scores <= most[asked, None])
                    & ((labels[mine] == leaf.labels) == same) & (ids[mine] != leaf.ids))
            row, column = best(np.where(fits, scores, -np.inf), count)
            hits.append(np.array([asked[row], scores[row, column], leaf.ids[column]]))
        asked, scores, others = np.concatenate(hits, axis=1)
        order = np.lexsort((others, -scores, asked))
        asked, scores, others = asked[order], scores[order], others[order]
        first = np.arange(len(asked)) - np.searchsorted(asked, asked) < count
        asked, scores, others = asked[first], scores[first], others[first]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[owner[asked]], slot[asked], score[asked], others, scores)],
                                          ["id", "slot", "slot_score", "found", "score"])

    rank = F.row_number().over(Window.partitionBy("id", "slot").orderBy(F.desc("score"), "found"))
    return (both.mapInArrow(search, "id long, slot long, slot_score long, found long, score long")
            .withColumn("rank", rank).where(F.col("rank") <= count))


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from (vec_id, label, embedding).

    Anchors are the rows where ``anchor``, an expression over vec_id, holds. A score is
    the inner product after every component x became floor(``scale`` * x). An
    anchor's positives are the other rows of its label with the highest scores,
    a positive's negatives those of other labels whose score is within
    ``percent`` of the positive's. Higher scores come first, then smaller ids.

    Rows take no part if id, label, vector or a component is null, or if a
    component isn't finite or, scaled, reaches ``LIMIT``. Of rows that share an
    id, the one with the least label and vector counts. Shorter vectors are
    filled with zeros.
    """
    rows = stored(whole_vectors(vectors, scale), "vectors")
    root = Root(rows)
    parted = stored(root.part(rows), "parted-vectors")
    root.measure(parted)
    rows = parted.select("id", "label", "vector", root.piece())
    anchors = parted.withColumnRenamed("id", "vec_id").where(anchor).select(F.col("vec_id").alias("id"), "label", "vector")
    near = stored(_search(rows, anchors, root, True, positives, positives), "positives")
    least, most = percent
    window = F.struct(F.col("found").alias("slot"), "score", F.expr(f"({least} * score + 99) div 100").alias("least"),
                      F.expr(f"{most} * score div 100").alias("most"))
    # A negative score has no window: nine tenths of it are more than three tenths.
    slots = near.where("score >= 0").groupBy("id").agg(F.collect_list(window).alias("slots"))
    found = _search(rows, anchors.join(slots, "id"), root, False, negatives)
    return found.select(F.col("id").alias("anchor_id"), F.col("slot").alias("positive_id"), "rank",
                        F.col("found").alias("negative_id"), F.col("slot_score").alias("positive_score"),
                        F.col("score").alias("negative_score"))
