"""The conditional random field against brute force, and held-out accuracy of what it labels."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from altcredit.llm import crf
from altcredit.llm.languages import document_languages, fit_languages, keep_known_languages, label_languages
from altcredit.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity


def _brute_force(scores, transitions):
    labels = scores.shape[1]
    each, moves, total = np.zeros_like(scores), np.zeros((labels, labels)), 0.0
    for path in itertools.product(range(labels), repeat=len(scores)):
        weight = np.exp(sum(scores[i, y] for i, y in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for i, y in enumerate(path):
            each[i, y] += weight
        for a, b in zip(path, path[1:]):
            moves[a, b] += weight
    return each / total, moves / total


@pytest.mark.parametrize("stretch", [2, 3, 256])
def test_probabilities_match_brute_force(stretch, monkeypatch):
    monkeypatch.setattr(crf, "STRETCH", stretch)
    rng = np.random.default_rng(1)
    lengths = [5, 1, 7, 0, 3, 6, 2]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    scores, transitions = rng.normal(size=(bounds[-1], 3)) * 2, rng.normal(size=(3, 3))
    found, moves = crf.forward_backward(scores, bounds, transitions, count_moves=True)
    expected = [_brute_force(scores[a:b], transitions) for a, b in zip(bounds, bounds[1:]) if b > a]
    assert np.allclose(found, np.concatenate([e[0] for e in expected]))
    assert np.allclose(moves, sum(e[1] for e in expected))


ENGLISH = "the house on the hill was quiet and nobody had been there for many years when they came back"
GERMAN = "das haus auf dem berg war still und niemand war seit vielen jahren dort gewesen als sie kamen"


def _known(table):
    words = {"en": ENGLISH.split(), "de": GERMAN.split()}
    rng = np.random.default_rng(6)
    return table([(i, " ".join(rng.choice(words[lang], 15)), lang) for i, lang in enumerate(["en", "de"] * 40)])


def test_words_of_two_languages_in_one_text(table):
    rows = [(1, f"{ENGLISH} {GERMAN} {GERMAN}"), (2, None), (3, "123 %%"), (4, ""), (None, "the house"), (5, "haus " * 30_000)]
    documents, model = table(rows), fit_languages(_known(table))
    found = {r.doc_id: r for r in label_languages(documents, model).collect()}
    assert found[1].lang_pred == "de" and abs(found[1].words["en"] - 18) <= 2
    assert [(found[i].lang_pred, found[i].score) for i in (2, 3, 4)] == [("und", 0.0)] * 3
    assert found[None].lang_pred == "en" and found[5].words == {"de": 30_000}
    kept = keep_known_languages(documents, model)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {1, None, 5}


def test_without_known_languages(table):
    assert fit_languages(table([(1, "text", None)])) is None
    assert label_languages(table([]), None).count() == 0
    assert [(r.lang_pred, r.score) for r in label_languages(table([(1, "text")]), None).collect()] == [("und", 0.0)]


def test_toxic_words_are_found_where_they_are(spark, table):
    # Labelled texts made up for this test; "blorg" and "znarf" stand for insults.
    rng, words = np.random.default_rng(3), ENGLISH.split()
    rows = []
    for i in range(200):
        text = list(rng.choice(words, 20))
        if i % 2:
            text[int(rng.integers(20))] = ["blorg", "znarf!"][i // 2 % 2]
        rows.append((" ".join(text), i % 2))
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    tests = [(1, "you are a BLORG, he said"), (2, "the quiet house"), (3, None), (4, ""), (None, "znarf"), (5, "the house " * 20_000)]
    found = {r.doc_id: r for r in score_toxicity(table(tests), model).collect()}
    assert found[1].score > 0.5 and found[1].toxic_at == [(10, 16)] and found[None].toxic_at == [(0, 5)]
    assert {i: (round(found[i].score), found[i].toxic_at) for i in (2, 3, 4, 5)} == {i: (0, []) for i in (2, 3, 4, 5)}
    assert fit_toxicity(spark.createDataFrame([("x", 0)], "text string, toxic int")) is None
    assert score_toxicity(table([(1, "x")]), None).first().score == 0.0


def _folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_held_out_languages(spark):
    known = spark.read.parquet(f"{_folder()}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, _folder()).filter("held_out").join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.98


def test_held_out_toxicity(spark):
    labels = spark.read.parquet(f"{_folder()}/labels.parquet")
    found = document_toxicity(spark, _folder()).filter("held_out").join(labels, "doc_id").toPandas()
    toxic, clean = found[found.toxic == 1].score, found[found.toxic == 0].score
    assert np.mean([np.mean(clean < s) + np.mean(clean == s) / 2 for s in toxic]) >= 0.95
    assert (toxic >= 0.5).mean() >= 0.85 and (clean >= 0.5).mean() <= 0.02


def test_training_samples_are_bounded_and_hold_no_copies(table):
    rows = [(i, "one text" if i % 3 else f"text {i}", "en" if i % 2 else "de") for i in range(3000)]
    sample = crf.bounded_sample(table(rows), "lang", "text", 100).collect()
    assert len({(r.lang, r.text) for r in sample}) == len(sample) and 0 < len(sample) < 250
