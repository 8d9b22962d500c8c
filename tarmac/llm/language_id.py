"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Trained with follow-the-regularised-leader updates under an elastic-net
penalty, which leaves most weights at exactly zero; then one temperature is
fitted on rows that training didn't see, so that scores are probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.characters import BUCKETS, gram_buckets, letters
from tarmac.llm.samples import class_sample
from tarmac.llm.words import small_batches

LONGEST = 3
#: Training documents per language, at most. Document frequencies are counted over all of them.
PER_LANGUAGE = 1500
UNKNOWN = "und"


def _counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's n-grams and how often each comes among a hundred."""
    grams = list(gram_buckets(text or "", letters(), LONGEST))
    buckets, counts = np.unique(np.concatenate(grams) if grams else np.zeros(0, np.uint32), return_counts=True)
    return buckets.astype(np.int32), (100 * counts / max(1, counts.sum())).astype(np.float32)


def _document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each bucket occurs, and the number of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in small_batches(batches):
            for text in batch.column("text").to_pylist():
                mine = np.zeros(BUCKETS, bool)
                for grams in gram_buckets(text or "", letters(), LONGEST):
                    mine[grams] = True
                seen[:-1] += mine
                seen[-1] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(seen[used])], ["bucket", "n"])

    out = np.zeros(BUCKETS + 1, np.int64)
    summed = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in summed.collect():
        out[bucket] = n
    return out[:-1], int(out[-1])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def ftrl(examples: list[tuple[int, np.ndarray, np.ndarray]], classes: int, passes: int = 3, rate: float = 0.1,
         damping: float = 1.0, l1: float = 0.05, l2: float = 0.01) -> np.ndarray:
    """Weights (bucket, class) learned from (class, buckets, values) examples."""
    z = np.zeros((BUCKETS, classes))
    n = np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(0, np.abs(z) - l1) / ((damping + np.sqrt(n)) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            label, at, values = examples[i]
            own_z, own_n = z[at], n[at]
            w = weights(own_z, own_n)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            squares = own_n + gradient ** 2
            z[at] = own_z + gradient - (np.sqrt(squares) - np.sqrt(own_n)) / rate * w
            n[at] = squares
    return weights(z, n)


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``scores`` that makes the labels likeliest."""
    if len(labels) == 0:
        return 1.0
    rows = np.arange(len(labels))
    loss = lambda t: -np.log(_softmax(scores / t)[rows, labels] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 20, 121), key=loss))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (language, bucket), with inverse document frequencies and temperature applied

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``UNKNOWN`` and 0 without a letter or a learned language."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        scores, total = np.zeros(len(self.languages)), 0
        for grams in gram_buckets(text, letters(), LONGEST):
            scores += [w.take(grams).sum(dtype=np.float64) for w in self.weights]
            total += len(grams)
        odds = _softmax(100 * scores / total)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best])


def train(docs: DataFrame, key: str = "doc_id", label: str = "lang") -> LanguageModel:
    """Learn from the texts and labels of ``docs``; ``key`` only picks the sample."""
    docs = docs.where(F.col(label).isNotNull())
    seen, documents = _document_frequencies(docs)
    rarity = np.log((1 + documents) / (1 + seen)) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [_counts(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                 pa.array([r[1] for r in rows], pa.list_(pa.float32()))], ["label", "buckets", "counts"])

    sample = (class_sample(docs.select(key, F.col(label).alias("label"), "text"), "label", key, PER_LANGUAGE)
              .select("label", "text").mapInArrow(features, "label string, buckets array<int>, counts array<float>")
              .toArrow())
    languages = sorted(set(sample.column("label").to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32))
    place = {language: i for i, language in enumerate(languages)}
    examples = []
    for batch in sample.to_batches():
        for name, buckets, counts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            at = buckets.values.to_numpy()
            examples.append((place[name], at, counts.values.to_numpy() * rarity[at]))
    # Arrival order differs between runs; training must not.
    examples.sort(key=lambda e: (e[0], len(e[1]), e[1].tobytes(), e[2].tobytes()))
    tuning = examples[::5]
    weights = ftrl([e for i, e in enumerate(examples) if i % 5], len(languages))
    scores = np.array([values @ weights[at] for _, at, values in tuning])
    heat = temperature(scores, np.array([e[0] for e in tuning]))
    return LanguageModel(languages, np.ascontiguousarray((weights * rarity[:, None] / heat).T, np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``columns`` of ``docs`` plus (lang_pred, score), from the whole of each text.

    Null texts and texts without a letter are ``UNKNOWN`` with score 0. Equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [shared.value.predict(text) for text in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([r[0] for r in rows], pa.string()),
                 pa.array([r[1] for r in rows], pa.float64())], [*columns, "lang_pred", "score"])

    kept = docs.select(*columns, F.col("text").alias("_text"))
    schema = kept.drop("_text").schema.add("lang_pred", "string").add("score", "double")
    return kept.mapInArrow(predict, schema)


def held_out(key: str, parts: int, part: int) -> F.Column:
    """Whether a row is kept from training: the CRC-32 of its key as text, modulo ``parts``, is ``part``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def language_listing(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every document; a fifth of them is kept from training."""
    model = train(docs.where(~held_out("doc_id", 5, 0)))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
