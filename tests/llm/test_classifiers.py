"""Classifiers by their accuracy on rows kept from training, and on odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import jobs, language_id, line_rules, quality, toxicity

ODD = [(900001, None), (900002, ""), (900003, " \n\t"), (900004, "123 !?"), (900005, "a"), (900006, "x" * 300_000), (None, "the")]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    return read("documents"), read("labels")


def test_languages(spark, data_root, tables, rows):
    docs, _ = tables
    got = jobs.document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out and lang is not null")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    model = language_id.train(docs)
    odd = {r.doc_id: r for r in language_id.identify_languages(rows(ODD, "doc_id long, text string"), model).collect()}
    assert [odd[i].lang_pred for i in range(900001, 900005)] == ["und"] * 4
    assert odd[900005].lang_pred != "und" and all(0 <= r.score <= 1 for r in odd.values())
    nothing = language_id.language_listing(docs.limit(0))
    assert nothing.collect() == []


def test_quality(tables, rows):
    docs, labels = tables
    held = language_id.held_out("doc_id", 4, 0)
    model = quality.train(docs, labels.where(~held))
    got = quality.grade_documents(docs, model).join(labels.where(held), "doc_id")
    assert got.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))).first()[0] > 0.95
    odd = quality.grade_documents(rows(ODD, "doc_id long, text string"), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.expected_grade <= 1 for r in odd)
    with pytest.raises(ValueError):
        quality.train(docs, labels.limit(0))


def test_ordered_grades(rows):
    """Made-up ratings from 1 to 4: the more often a text says good, the higher."""
    rnd = random.Random(2)
    docs, ratings = [], []
    for i in range(400):
        grade = i % 4 + 1
        docs.append((i, " ".join("good" if rnd.random() < 0.2 * grade else "poor" for _ in range(80))))
        ratings.append((i, grade))
    docs, ratings = rows(docs, "doc_id long, text string"), rows(ratings, "doc_id long, stars int")
    model = quality.train(docs, ratings.where("doc_id < 300"), "stars")
    assert (np.diff(model.thresholds) > 0).all() and model.grades == [1, 2, 3, 4]
    got = quality.grade_documents(docs, model, least=3).where("doc_id >= 300").join(ratings, "doc_id").collect()
    assert np.mean([abs(r.expected_grade - r.stars) for r in got]) < 0.5
    assert np.mean([r.kept == (r.stars >= 3) for r in got]) > 0.85


def test_toxicity(spark, data_root, tables, rows):
    docs, labels = tables
    got = jobs.toxicity_scores(spark, f"{data_root}/sf0.01").join(labels, "doc_id").where("held_out")
    assert got.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0] > 0.93
    extra = rows(ODD, "doc_id long, text string")
    odd = toxicity.score_toxicity(docs.select("doc_id", "text").union(extra), labels).where("doc_id > 900000 or doc_id is null")
    assert all(0 <= r.score <= 1 for r in odd.collect()) and odd.count() == len(ODD)
    assert {r.score for r in toxicity.score_toxicity(extra, labels.limit(0)).collect()} == {0.0}


def test_toxicity_keeps_the_share_of_each_class(rows, monkeypatch):
    """Made-up texts that say nothing about their labels, of which a tenth are toxic: so is the mean score."""
    monkeypatch.setattr(toxicity, "PER_CLASS", 150)
    rnd = random.Random(5)
    docs = rows([(i, " ".join(f"word{rnd.randrange(50)}" for _ in range(20))) for i in range(3000)], "doc_id long, text string")
    labels = rows([(i, int(i % 10 == 0)) for i in range(3000)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, labels).agg(F.avg("score")).first()[0] == pytest.approx(0.1, abs=0.06)


def brute_counts(text):
    import re
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_line_rules(spark, data_root, tables, rows):
    docs, labels = tables
    sample = [r.text for r in docs.where("length(text) < 3000").orderBy("doc_id").limit(150).collect() if r.text]
    for text in sample + ["", "a", "a b c a b c a b", "a\x85b c\x1cd e", "é\r\né\r\n\n\nx |#|", "a a a a"]:
        assert line_rules.text_counts(text.encode()) == brute_counts(text)
    held = language_id.held_out("doc_id", 4, 0)
    model = line_rules.train(docs, labels.where(~held))
    got = line_rules.check_lines(docs, model).join(labels.where(held), "doc_id").where("not base_failed")
    assert got.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))).first()[0] > 0.95
    odd = line_rules.check_lines(rows(ODD, "doc_id long, text string"), model).collect()
    assert len(odd) == len(ODD) and all(r.base_failed and not r.kept for r in odd)


def test_boilerplate_among_content_is_marked(tables):
    """Lines of poor held-out texts, set into good ones by the test; their first line is often clean."""
    docs, labels = tables
    held = language_id.held_out("doc_id", 4, 0)
    model = line_rules.train(docs, labels.where(~held))
    texts = docs.join(labels.where(held), "doc_id").where("length(text) < 20000").orderBy("doc_id").select("quality", "text").collect()
    lines = {q: [[x for x in r.text.encode().split(b"\n") if len(x.split()) > 4] for r in texts if r.quality == q] for q in (0, 1)}
    rnd, found = random.Random(4), {0: [], 1: []}
    for good in [x for x in lines[1] if len(x) > 3]:
        poor = rnd.choice([x for x in lines[0] if len(x) > 1])[1:4]
        at = rnd.randrange(len(good) + 1)
        got = model.content(line_rules.line_features(good[:at] + poor + good[at:]))
        found[0] += got[at:at + len(poor)]
        found[1] += got[:at] + got[at + len(poor):]
    assert np.mean(found[0]) < 0.25 and np.mean(found[1]) > 0.95


def test_viterbi_finds_the_best_labels():
    rnd = np.random.default_rng(3)
    for _ in range(50):
        model = line_rules.LineModel(rnd.normal(size=2), rnd.normal(size=(2, 2)))
        x = rnd.normal(size=(6, 2))
        worth = lambda y: sum(y[i] * (x[i] @ model.weights) for i in range(6)) + sum(model.steps[a, b] for a, b in zip(y, y[1:]))
        best = max((tuple(i >> k & 1 for k in range(6)) for i in range(64)), key=worth)
        assert tuple(map(int, model.content(x))) == best
