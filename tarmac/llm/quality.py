"""Quality grades by ordinal cumulative-link regression on hashed text.

One set of weights scores a text; ordered thresholds cut the scores into
grades: P(grade <= k) = logistic(threshold[k] - score). From these come the
expected grade and the chance of reaching a grade, by which texts are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.characters import BUCKETS, gram_buckets, shapes
from tarmac.llm.samples import class_sample
from tarmac.llm.words import word_hashes

LONGEST = 4
#: Rated texts per grade that are learned from, at most.
PER_GRADE = 3000
#: Hashed words follow the n-grams of letter shapes; the last weight counts words that repeat the one before.
FEATURES = 2 * BUCKETS + 1


def _parts(text: str) -> Iterator[tuple[np.ndarray, float]]:
    """Feature numbers, and what each is worth: shares of all n-grams and of all words."""
    for grams in gram_buckets(text, shapes(), LONGEST):
        yield grams, 10 / (LONGEST * len(text))
    words = word_hashes(text.encode("utf-8", "replace"))
    if len(words):
        yield (words >> np.uint64(48)) + np.uint64(BUCKETS), 1 / len(words)
        yield np.full(int((words[1:] == words[:-1]).sum()), FEATURES - 1), 10 / len(words)


def _features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    parts = list(_parts(text or ""))
    if not parts:
        return np.zeros(0, np.int32), np.zeros(0)
    at, place = np.unique(np.concatenate([p.astype(np.int32) for p, _ in parts]), return_inverse=True)
    return at, np.bincount(place, np.concatenate([np.full(len(p), worth) for p, worth in parts]))


def _logistic(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class GradeModel:
    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray  # one fewer than grades, ascending

    def reach(self, text: str | None) -> np.ndarray:
        """The chance that the text's grade is at least each of the grades."""
        score = sum(worth * self.weights.take(p.astype(np.int64)).sum() for p, worth in _parts(text or ""))
        return np.append(1.0, 1 - _logistic(self.thresholds - score))


def fit(examples: list[tuple[int, float, np.ndarray, np.ndarray]], grades: list[int], passes: int = 6,
        rate: float = 0.5) -> GradeModel:
    """Learn from (grade number, row weight, feature numbers, values) with adaptive gradient steps."""
    weights, squares = np.zeros(FEATURES), np.full(FEATURES, 1e-6)
    share = np.bincount([e[0] for e in examples], [e[1] for e in examples], len(grades)).cumsum()
    below = np.clip(share[:-1] / share[-1], 0.01, 0.99)
    cuts = np.concatenate([[-np.inf], np.log(below / (1 - below)), [np.inf]])
    cut_squares = np.ones(len(cuts))
    mean = share[-1] / len(examples)
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            grade, weight, at, values = examples[i]
            score = values @ weights[at]
            upper, lower = _logistic(cuts[grade + 1] - score), _logistic(cuts[grade] - score)
            weight = min(weight / mean, 10.0)
            step = weight * (upper + lower - 1) * values
            squares[at] += step ** 2
            weights[at] += rate * step / np.sqrt(squares[at])
            likely = max(upper - lower, 1e-6)
            for cut, push in ((grade + 1, upper * (1 - upper) / likely), (grade, -lower * (1 - lower) / likely)):
                if 0 < cut < len(cuts) - 1:
                    cut_squares[cut] += (weight * push) ** 2
                    cuts[cut] += rate * weight * push / np.sqrt(cut_squares[cut])
            cuts = np.maximum.accumulate(cuts)
    return GradeModel(grades, weights, cuts[1:-1])


def train(docs: DataFrame, ratings: DataFrame, grade: str = "quality") -> GradeModel:
    """Learn from the texts of ``docs`` whose doc_id has a grade in ``ratings`` (doc_id, ``grade``)."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_features(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("grade"), batch.column("weight"), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                 pa.array([r[1] for r in rows], pa.list_(pa.float64()))], ["grade", "weight", "at", "worth"])

    chosen = class_sample(ratings.select("doc_id", F.col(grade).cast("long").alias("grade")), "grade", "doc_id", PER_GRADE)
    # The sample has a fixed size, so it can be sent to the documents.
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "weight", "text")
             .mapInArrow(features, "grade long, weight double, at array<int>, worth array<double>").toArrow())
    grades = sorted(set(found.column("grade").to_pylist()))
    if not grades:
        raise ValueError("no document has a grade to learn from")
    examples = [(grades.index(g), w, at.values.to_numpy(), worth.values.to_numpy()) for batch in found.to_batches()
                for g, w, at, worth in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2], batch[3])]
    examples.sort(key=lambda e: (e[0], len(e[2]), e[2].tobytes(), e[3].tobytes()))
    return fit(examples, grades)


def grade_documents(docs: DataFrame, model: GradeModel, least: int = 1, chance: float = 0.5) -> DataFrame:
    """(doc_id, expected_grade, tail_probability, kept) for every document.

    ``tail_probability`` is the chance that the grade is at least ``least``; a
    document is kept if it is ``chance`` or more. Null and empty texts score as
    texts without features. Equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        steps = np.diff(model.grades, prepend=0)
        first = int(np.searchsorted(model.grades, least))
        for batch in batches:
            reach = [model.reach(text) for text in batch.column("text").to_pylist()]
            tail = [float(r[first]) if first < len(r) else 0.0 for r in reach]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([float(r @ steps) for r in reach], pa.float64()),
                 pa.array(tail, pa.float64()), pa.array([t >= chance for t in tail], pa.bool_())],
                ["doc_id", "expected_grade", "tail_probability", "kept"])

    schema = docs.select("doc_id").schema.add("expected_grade", "double").add("tail_probability", "double").add("kept", "boolean")
    return docs.select("doc_id", "text").mapInArrow(grade, schema)
