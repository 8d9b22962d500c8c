"""Quality rules over lines: a conditional random field marks each line as content or boilerplate.

The field is a linear chain with two labels. Viterbi decoding finds the
likeliest labels of a document's lines together, and the document stays if
enough of its words are in content lines.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.samples import class_sample
from tarmac.llm.words import shingle_hashes, utf8, word_hashes

#: Rated texts per class that are learned from, at most.
PER_CLASS = 1500
#: Training texts are cut into runs of so many lines.
RUN = 32
#: Share of a kept document's words that are in content lines, at least.
LEAST_CONTENT = 0.5

_BLANKS = b" \t\n\v\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_MARKS = b"!?;:=/\\_~^{}[]()+-"
_DIGITS = string.digits.encode()


def _number(text: bytes, of: bytes) -> int:
    return len(text) - len(text.translate(None, of))


def line_features(lines: list[bytes]) -> np.ndarray:
    """(line, feature) for lines that have a word. Shares are given by their roots, as a few symbols say much already."""
    rows, seen = [], set()
    for line in lines:
        words, n = line.split(), len(line)
        shares = (_number(line, marks) / n for marks in (_SYMBOLS, _CAPITALS, _MARKS, _DIGITS))
        rows.append((1.0, *map(sqrt, shares), sqrt(1 - len(set(words)) / len(words)), log1p(len(words)) / 5,
                     words[-1][-1:] in b".?!\"'", line in seen))
        seen.add(line)
    return np.array(rows, float).reshape(len(rows), 9)


@dataclass
class LineModel:
    weights: np.ndarray  # what each feature says for content
    steps: np.ndarray    # (label before, label), 0 boilerplate, 1 content

    def content(self, features: np.ndarray) -> list[bool]:
        """The likeliest labels of a document's lines, by Viterbi decoding."""
        (stay0, to1), (to0, stay1) = self.steps.tolist()
        bad, good, back = 0.0, 0.0, []
        for i, score in enumerate((features @ self.weights).tolist()):
            if i:
                from0, from1 = good + to0 > bad + stay0, good + stay1 >= bad + to1
                back.append((from0, from1))
                bad, good = max(bad + stay0, good + to0), max(bad + to1, good + stay1)
            good += score
        label = good >= bad
        labels = [label]
        for step in reversed(back):
            label = step[label]
            labels.append(label)
        return labels[::-1]


Run = tuple[np.ndarray, np.ndarray]  # of successive lines, whether each is content, and their features


def mixed_runs(good: list[np.ndarray], poor: list[np.ndarray], seed: int = 0) -> list[Run]:
    """Each run of good lines with some successive poor lines set in at some place, as menus and adverts are in articles."""
    rnd, mixed = np.random.default_rng(seed), []
    for i in range(max(len(good), len(poor)) if good and poor else 0):
        lines, strange = good[i % len(good)], poor[i % len(poor)]
        start = rnd.integers(len(strange))
        strange = strange[start:rnd.integers(start, len(strange)) + 1]
        at = rnd.integers(len(lines) + 1)
        label = np.ones(len(lines) + len(strange), int)
        label[at:at + len(strange)] = 0
        mixed.append((label, np.concatenate([lines[:at], strange, lines[at:]])))
    return mixed


def fit(runs: list[Run], rounds: int = 150, rate: float = 0.5, decay: float = 1e-3) -> LineModel:
    """Maximise the likelihood of the labels of all ``runs``; good, poor and mixed ones weigh the same together."""
    count, longest = len(runs), max(len(f) for _, f in runs)
    x = np.zeros((longest, count, runs[0][1].shape[1]))
    there = np.zeros((longest, count), bool)
    label = np.zeros((longest, count), int)
    for i, (labels, features) in enumerate(runs):
        x[:len(features), i], there[:len(features), i], label[:len(features), i] = features, True, labels
    _, kind, sizes = np.unique([labels.min() + labels.max() for labels, _ in runs], return_inverse=True, return_counts=True)
    balance = 1 / (len(sizes) * sizes[kind])
    model = np.zeros(x.shape[2] + 4)
    squares = np.full(len(model), 1e-8)
    for _ in range(rounds):
        weights, steps = model[:-4], model[-4:].reshape(2, 2)
        scores = np.stack([np.zeros(there.shape), x @ weights], axis=1)  # (line, label, run)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, longest):
            moved = np.logaddexp(ahead[t - 1, 0] + steps[0][:, None], ahead[t - 1, 1] + steps[1][:, None]) + scores[t]
            ahead[t] = np.where(there[t], moved, ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            later = scores[t + 1] + behind[t + 1]
            behind[t] = there[t + 1] * np.logaddexp(later[0] + steps[:, :1], later[1] + steps[:, 1:])
        total = np.logaddexp(*ahead[-1])
        good = np.exp(ahead[:, 1] + behind[:, 1] - total)
        gradient = np.zeros_like(model)
        gradient[:-4] = np.tensordot(there * (label - good) * balance, x, 2)
        for a in (0, 1):
            for b in (0, 1):
                pair = np.exp(ahead[:-1, a] + steps[a, b] + scores[1:, b] + behind[1:, b] - total)
                seen = ((label[:-1] == a) & (label[1:] == b)) - pair
                gradient[len(weights) + 2 * a + b] = (there[1:] * seen * balance).sum()
        gradient -= decay * model
        squares += gradient ** 2
        model = model + rate * gradient / np.sqrt(squares)
    return LineModel(model[:-4], model[-4:].reshape(2, 2))


def _lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip(_BLANKS)]


def train(docs: DataFrame, ratings: DataFrame) -> LineModel:
    """Learn from documents rated 1 (good) or 0 in the column quality of ``ratings``.

    Lines of good texts count as content and those of poor ones as
    boilerplate. Poor lines are also set in among good ones, so that the model
    learns where one kind ends and the other begins. Repeated documents count
    as often as they come. Raises ``ValueError`` if no rated document has a
    line with a word.
    """
    chosen = class_sample(ratings.select("doc_id", "quality").where("quality in (0, 1)"), "quality", "doc_id", PER_CLASS)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(bool(good), f[i:i + RUN].ravel()) for good, text in
                    zip(batch.column("quality").to_pylist(), utf8(batch.column("text")))
                    for f in [line_features(_lines(text or b""))] for i in range(0, len(f), RUN)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.bool_()),
                                              pa.array([r[1] for r in rows], pa.list_(pa.float64()))], ["good", "x"])

    # The sample has a fixed size, so it can be sent to the documents.
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
             .mapInArrow(features, "good boolean, x array<double>").toArrow())
    runs = [(good, x.values.to_numpy().reshape(-1, 9)) for batch in found.to_batches()
            for good, x in zip(batch[0].to_pylist(), batch[1])]
    if not runs:
        raise ValueError("no document has a rating to learn from")
    runs.sort(key=lambda r: (r[0], len(r[1]), r[1].tobytes()))
    # Sorted by length, so the poor ones are dealt anew.
    order = np.random.default_rng(1).permutation(len(runs))
    good, poor = ([runs[i][1] for i in order if runs[i][0] == kind] for kind in (True, False))
    return fit([(np.full(len(x), int(kind)), x) for kind, x in runs] + mixed_runs(good, poor))


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, lines equal to an earlier one, words in repeated runs of three)."""
    words = word_hashes(text)
    lines = _lines(text)
    repeated = 0
    if len(words) > 3:
        _, place, times = np.unique(shingle_hashes(words, 3), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[place] > 1)
        inside = np.zeros(len(words), bool)
        for i in range(3):
            inside[starts + i] = True
        repeated = int(inside.sum())
    return (len(words), len(text.translate(None, _BLANKS + _CONTINUATION)), _number(text, _SYMBOLS),
            len(lines) - len(set(lines)), repeated)


def check_lines(docs: DataFrame, model: LineModel) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, content_share).

    A document fails the base rules with fewer than 50 words, or if more than
    half of them are in runs of three words that the text has twice or more.
    Others are kept if ``LEAST_CONTENT`` of their words are in lines that
    ``model`` marks as content. A null text counts as empty.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in utf8(batch.column("text")):
                lines = _lines(text or b"")
                counts = text_counts(text or b"")
                sizes = [len(line.split()) for line in lines]
                content = sum(n for n, good in zip(sizes, shared.value.content(line_features(lines))) if good)
                share = content / max(1, counts[0])
                failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
                rows.append((*counts, failed, not failed and share >= LEAST_CONTENT, share))
            types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
            columns = list(zip(*rows)) or [()] * 8
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             ["doc_id", *names, "base_failed", "kept", "content_share"])

    schema = docs.select("doc_id").schema
    for name in names:
        schema = schema.add(name, "long")
    schema = schema.add("base_failed", "boolean").add("kept", "boolean").add("content_share", "double")
    return docs.select("doc_id", "text").mapInArrow(check, schema)
