"""Toxicity scores by gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The lexicon is learned too: word beginnings that labelled toxic texts have much
more often than others, which also covers inflected forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tarmac.llm.characters import PIECE, shapes
from tarmac.llm.language_id import held_out
from tarmac.llm.samples import class_sample
from tarmac.llm.storage import stored

#: Labelled texts per class that are learned from, at most.
PER_CLASS = 3000
#: Lengths of the word beginnings that can enter the lexicon.
STEMS = (4, 5, 6)
#: A lexicon entry is at least this much likelier in toxic texts, as a logarithm of the ratio.
LEAST_ODDS = 1.5
#: The log odds of an entry are at least so many of their standard errors, which a few copies of a text can't reach.
LEAST_EVIDENCE = 2.5
#: Words on either side within which a second person counts as addressed.
NEARBY = 3
#: Pronouns and possessives of the second person in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen ihr euch euer eure "
    "tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros vuestro vuestra".split())
#: Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi", "*.-_|")

_WORD = re.compile(r"[^\W\d_]+")
#: Starts only where letters start, so that a very long word is read once.
_DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:[\d@$!*.|_-]++[^\W\d_]++)+")


def _pieces(text: str) -> Iterator[str]:
    return (text[i:i + PIECE] for i in range(0, len(text), PIECE))


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Word beginnings and their log odds of being toxic, from (toxic, text) rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                words = {w for piece in _pieces(text or "") for w in _WORD.findall(piece.lower())}
                seen[toxic].update({w[:n] for w in words for n in STEMS if len(w) >= n})
        terms = sorted(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(
            pa.array([seen[c][t] for t in terms], pa.int64()) for c in (0, 1))], ["term", "clean", "toxic"])

    sizes = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    rate = lambda column, size: (F.col(column) + 0.5) / (size + 1)
    odds = F.log(rate("toxic", sizes.get(1, 0)) / rate("clean", sizes.get(0, 0)))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    terms = (labelled.select("toxic", "text").mapInArrow(count, "term string, clean long, toxic long")
             .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .withColumn("odds", odds)
             .where((F.col("odds") >= LEAST_ODDS) & (F.col("odds") >= LEAST_EVIDENCE * error)))
    # The texts are a sample of a fixed size, and an entry needs several of them.
    return {r.term: r.odds for r in terms.select("term", "odds").collect()}


class Features:
    """Turns a text into its dense features."""

    NAMES = ("strong_density", "weak_density", "strongest", "addressed", "capitals", "punctuation", "exclamations",
             "disguised", "disguised_hits")

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.starts = {term[:STEMS[0]] for term in lexicon}
        self.strong = max(lexicon.values(), default=0) * 2 / 3

    def odds(self, word: str) -> float:
        return max(self.lexicon.get(word[:n], 0.0) for n in STEMS)

    def __call__(self, text: str | None) -> list[float]:
        words = letters = capitals = marks = strong = weak = addressed = exclamations = disguised = hidden = 0
        strongest = 0.0
        for piece in _pieces(text or ""):
            kinds = shapes()[np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)]
            upper, lower = int((kinds == ord("A")).sum()), int((kinds == ord("a")).sum())
            other = int(((kinds == ord(" ")) | (kinds == ord("\n")) | (kinds == ord("0"))).sum())
            letters, capitals, marks = letters + upper + lower, capitals + upper, marks + len(kinds) - upper - lower - other
            exclamations += piece.count("!")
            found = _WORD.findall(piece.lower())
            words += len(found)
            for i in [i for i, w in enumerate(found) if w[:STEMS[0]] in self.starts]:
                odds = self.odds(found[i])
                strongest = max(strongest, odds)
                strong += odds >= self.strong
                weak += 0 < odds < self.strong
                near = found[max(0, i - NEARBY):i + NEARBY + 1]
                addressed += odds >= self.strong and not SECOND_PERSON.isdisjoint(near)
            for word in _DISGUISED.findall(piece):
                disguised += 1
                hidden += self.odds(word.lower().translate(DISGUISES)) >= self.strong > 0
        per_word, length = 100 / max(1, words), max(1, len(text or ""))
        return [strong * per_word, weak * per_word, strongest, addressed * per_word, capitals / max(1, letters),
                marks / length, exclamations / length, disguised * per_word, hidden * per_word]


def with_features(docs: DataFrame, features: Features, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` plus the vector ``features`` of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(features)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shared.value(text) for text in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, pa.list_(pa.float64()))],
                                             [*columns, "features"])

    kept = docs.select(*columns, F.col("text").alias("_text"))
    schema = kept.drop("_text").schema.add("features", ArrayType(DoubleType()))
    return kept.mapInArrow(extract, schema).withColumn("features", array_to_vector("features"))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted) for every document, learned from the 0/1 column toxic of ``labels``.

    ``score`` is the calibrated chance of label 1 and ``predicted`` is 1 from
    ``threshold`` on. Null and empty texts score as texts without features.
    Equal texts get equal scores. If the labels name one class only, or no
    document, every score is that class's share of the labels, or 0.
    """
    chosen = class_sample(labels.select("doc_id", "toxic"), "toxic", "doc_id", PER_CLASS)
    # The sample has a fixed size, so it can be sent to the documents. Copies of a text add weight, not rows.
    part = F.pmod(F.xxhash64("text", F.lit("calibration")), F.lit(4)) == 0
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
                    .groupBy("text", "toxic").agg(F.sum("weight").alias("weight")).withColumn("tuning", part),
                    "labelled-texts")
    parts = {tuple(r) for r in sample.select("tuning", "toxic").distinct().collect()}
    classes = {toxic for _, toxic in parts}
    if len(classes) < 2:
        score = F.lit(float(max(classes, default=0)))
        return docs.select("doc_id", score.alias("score"), (score >= threshold).cast("int").alias("predicted"))

    # Calibration needs texts that the trees haven't learned from; the lexicon needs all it can get. Where labels
    # are too few for both classes in both parts, all of them serve for both.
    learning, tuning = ("not tuning", "tuning") if len(parts) == 4 else ("true", "true")
    features = Features(learn_lexicon(sample))
    rows = stored(with_features(sample.withColumn("toxic", F.col("toxic").cast("double")), features,
                                ["toxic", "weight", "tuning"]), "toxicity-features")
    trees = GBTClassifier(labelCol="toxic", weightCol="weight", maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(
        rows.where(learning))
    raw = vector_to_array("probability")[1].alias("raw")
    calibration = IsotonicRegression(labelCol="toxic", weightCol="weight", featuresCol="raw", predictionCol="score").fit(
        trees.transform(rows.where(tuning)).select("toxic", "weight", raw))
    scored = trees.transform(with_features(docs, features, ["doc_id"])).select("doc_id", raw)
    # Calibration has flat steps; a small part of the raw score keeps their order.
    score = 0.99 * F.col("score") + 0.01 * F.col("raw")
    return calibration.transform(scored).select("doc_id", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_listing(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; the labels of a third are kept from training."""
    held = held_out("doc_id", 3, 1)
    return score_toxicity(docs, labels.where(~held)).select("doc_id", held.alias("held_out"), "score", "predicted")
