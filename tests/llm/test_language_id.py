"""Language identification: its parts against plain versions, the whole on held-out texts."""

import collections
import random

import numpy as np
import pytest

from lakeward.llm import language_id

WORDS = {"en": "the and with that have this from they".split(), "de": "der und nicht mit sich auch eine über".split(), "fy": "fan en dat foar mei har wurdt ûnder".split()}


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts in three languages, one of them rare, and odd rows."""
    rng = random.Random(2)
    rows = []
    for k in range(900):
        name = "fy" if k % 30 == 0 else ("de" if k % 3 else "en")
        rows.append((k, " ".join(rng.choices(WORDS[name], k=rng.randrange(3, 40))), name, "own"))
    odd = [None, "", "123 !?", "漢字 und", "THE AND WITH", "x" * 300_000]
    return spark.createDataFrame([*rows, *[(1000 + k, t, None, "own") for k, t in enumerate(odd)]], "doc_id long, text string, lang string, score string").repartition(4)


def test_held_out_texts_get_their_language(docs):
    model = language_id.train(docs, max_rows=300)
    assert model.languages == ["de", "en", "fy"]
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    truth = {r.doc_id: r.lang for r in docs.collect()}
    assert len(got) == len(truth)
    held = [r for r in got.values() if r.held_out and truth[r.doc_id]]
    right = collections.Counter(truth[r.doc_id] for r in held if r.lang_pred == truth[r.doc_id])
    assert right.total() >= 0.98 * len(held) and right["fy"] > 5
    # Calibrated: the mean probability is close to the share of right answers.
    assert np.mean([r.score for r in held]) == pytest.approx(right.total() / len(held), abs=0.05)
    assert [(got[i].lang_pred, got[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert got[1004].lang_pred == "en" and got[1005].lang_pred in model.languages


def test_nothing_to_learn_from(docs):
    model = language_id.train(docs.where("lang is null"))
    assert {r.lang_pred for r in language_id.identify(docs, model).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), model).count() == 0


def test_grams_and_weights_match_their_definition():
    text = "Ab, ab!\n12 ÀB"
    spaced = " ab ab àb "
    want = collections.Counter(spaced[i : i + n] for n in range(1, 5) for i in range(len(spaced) - n + 1))
    buckets, counts = language_id.grams(text)
    # Few n-grams, so hardly any share a bucket.
    assert counts.sum() == want.total() and abs(len(buckets) - len(want)) <= 1
    assert (language_id.grams("ab ab Àb")[0] == buckets).all()
    rarity = np.linspace(1, 3, language_id.BUCKETS)
    x = language_id.weigh(buckets, counts, rarity)
    assert x @ x == pytest.approx(1)
    assert x[0] / x[1] == pytest.approx(np.log1p(counts[0]) * rarity[buckets[0]] / (np.log1p(counts[1]) * rarity[buckets[1]]))


def test_regression_keeps_uninformative_weights_at_zero():
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 600)
    # Bucket 1 or 2 tells the class, bucket 3 is always there, 4 to 40 are noise.
    rows = [(np.array([1 + y, 3, 4 + n]), np.array([0.6, 0.6, 0.5])) for y, n in zip(labels, rng.integers(0, 37, 600))]
    weights, bias = language_id.fit(rows, labels, 2, first=1.0)
    assert all((bias + x @ weights[at]).argmax() == y for (at, x), y in zip(rows, labels))
    assert weights[1, 0] > 0.5 > abs(weights[4:41]).max()
    assert (weights[4:41] == 0).mean() > 0.8


def test_temperature_is_recovered():
    rng = np.random.default_rng(5)
    z = rng.normal(0, 1, (20_000, 3))
    labels = np.array([rng.choice(3, p=p) for p in language_id.softmax(z)])
    assert language_id.fit_temperature(z * 4, labels) == pytest.approx(4, rel=0.1)
    assert language_id.fit_temperature(np.zeros((0, 3)), np.zeros(0, int)) == 1.0
