"""Classifiers on small made-up texts: held-out accuracy and odd rows."""

import random

import numpy as np
import pytest

from orderloom.llm import mixture
from orderloom.llm.char_ngrams import inverse_document_frequencies
from orderloom.llm.language import identify_language, language_model
from orderloom.llm.mixture import mixing_rates
from orderloom.llm.quality import quality_model, score_quality
from orderloom.llm.toxicity import score_toxicity, toxicity_model

SYLLABLES = {"aa": ["ba", "lo", "mi", "ter", "an"], "bb": ["sch", "ung", "öd", "kei", "pf"]}
ODD = [(900, None), (901, ""), (902, " \n"), (903, "123 !!"), (None, "balo miter"), (904, "x" * 200_000), (904, "balo")]


def sentence(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rng():
    return random.Random(8)


def test_language(spark, rng):
    rows = [(i, sentence(rng, lang), lang, "kept") for i, lang in enumerate(["aa", "bb"] * 60)]
    schema = "doc_id long, text string, lang string, score string"
    model = language_model(spark.createDataFrame(rows[:80], schema))
    found = identify_language(spark.createDataFrame(rows[80:], schema), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)
    odd = {(r.doc_id, r.text): r for r in identify_language(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()}
    assert len(odd) == len(ODD)
    assert [odd[r].lang_pred for r in ODD[:4]] == ["und"] * 4 and odd[ODD[4]].lang_pred == "aa"
    nothing = language_model(spark.createDataFrame([], schema))
    assert {r.lang_pred for r in identify_language(spark.createDataFrame(ODD, "doc_id long, text string"), nothing).collect()} == {"und"}


def labelled(rng, damage, number=160):
    rows = []
    for i in range(number):
        words = sentence(rng, "aa").split()
        if i % 2:
            words = damage(words)
        rows.append((i, " ".join(words), i % 2))
    return rows


@pytest.mark.parametrize("fit, score, damage", [
    (toxicity_model, score_toxicity, lambda w: [*w[:10], "grukko", *w[10:20], "fwezzap", *w[20:]]),  # invented slurs
    (quality_model, score_quality, lambda w: [x + "%%#" for x in w]),
])
def test_two_labels(spark, rng, fit, score, damage):
    rows = labelled(rng, damage)
    known = spark.createDataFrame(rows[:120], "doc_id long, text string, label int")
    marks = known.select("doc_id", "label").union(spark.createDataFrame([(None, 1), (5, None), (9999, 1)], "doc_id long, label int"))
    model = fit(known.select("doc_id", "text"), marks)
    truth = {r[0]: r[2] for r in rows[120:]}
    found = score(spark.createDataFrame(rows[120:], "doc_id long, text string, score int"), model).collect()
    assert sum((r.score >= 0.5) == bool(truth[r.doc_id]) for r in found) >= 38
    odd = score(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    nothing = spark.createDataFrame([], "doc_id long, text string, label int")
    empty = fit(nothing, nothing)
    assert all(0 <= r.score <= 1 for r in score(spark.createDataFrame(ODD, "doc_id long, text string"), empty).collect())


def test_mixture_meets_targets(spark, rng):
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate((["aa"] * 4 + ["bb"]) * 24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    found = mixing_rates(docs, docs, {"aa": 1, "bb": 1}).collect()
    total = sum(r.n_tokens for r in found)
    for domain in ("aa", "bb"):
        assert sum(r.rate * r.n_tokens * r.domains[domain] for r in found) == pytest.approx(total / 2, rel=1e-3)
    assert all(r.rate >= 0 and r.copies in (int(r.rate), int(r.rate) + 1) for r in found)
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    assert mixing_rates(odd, docs).count() == len(ODD)
    assert {r.rate for r in mixing_rates(odd, docs.limit(0)).collect()} == {1.0}


def test_mixture_weighs_features_by_all_documents(spark, rng, monkeypatch):
    docs = spark.createDataFrame([(i, sentence(rng, "aa"), "aa") for i in range(60)], "doc_id long, text string, label string")
    seen, train = [], mixture.train
    monkeypatch.setattr(mixture, "SAMPLE_PER_DOMAIN", 10)
    monkeypatch.setattr(mixture, "train", lambda texts, labels, idf: seen.append(idf) or train(texts, labels, idf))
    mixing_rates(docs, docs)
    assert np.array_equal(seen[0], inverse_document_frequencies(docs))


def test_mixture_of_domains_that_are_hard_to_tell_apart(spark, monkeypatch):
    class Unsure:
        labels = ["aa", "bb"]

        def probabilities(self, texts):
            return np.array([[0.6, 0.4] if t == "a" else [0.4, 0.6] for t in texts])

    monkeypatch.setattr(mixture, "train", lambda *_: Unsure())
    docs = spark.createDataFrame([(i, "ab"[i % 2], "ab"[i % 2]) for i in range(100)], "doc_id long, text string, label string")
    found = mixing_rates(docs, docs, {"aa": 0.525, "bb": 0.475}).collect()
    assert sum(r.rate * r.domains["aa"] for r in found) == pytest.approx(52.5, rel=2e-4)
    with pytest.warns(UserWarning, match="No rates meet the targets"):
        found = mixing_rates(docs, docs, {"aa": 1}).collect()
    assert all((r.rate > 0) == (r.doc_id % 2 == 0) for r in found)


@pytest.mark.parametrize("seed", range(8))
def test_rates_are_as_good_as_many_plain_gradient_steps(seed):
    """Made-up memberships; every other set of targets is out of reach."""
    draw = np.random.default_rng(seed)
    membership, tokens = draw.dirichlet([0.3 + seed] * 4, 300), draw.integers(1, 900, 300).astype(float)

    def rates_after(steps):
        rates = np.ones(300)
        for step in steps:
            rates = np.maximum(0, rates + membership @ step)
        return rates

    def totals(steps, tried):
        every = [rates_after([*steps, step]) for step in tried]
        return np.array([np.vstack([(tokens * r) @ membership, (membership.T * (tokens * (r > 0))) @ membership]) for r in every])

    start = totals([], [np.zeros(4)])[0]
    natural = start[0]
    wanted = np.array([0.9, 0.1, 0, 0]) * natural.sum() if seed % 2 else (tokens * draw.exponential(1, 300)) @ membership
    steps, left = mixture.fit_steps(totals, start, wanted)
    assert len(steps) < 60 and (seed % 2 or left < mixture.TOLERANCE)
    rates = np.ones(300)
    for _ in range(1000):
        rates = np.maximum(0, rates + membership @ ((wanted - (tokens * rates) @ membership) / natural))
    misses = [(((tokens * r) @ membership - wanted) ** 2 / natural).sum() for r in (rates_after(steps), rates)]
    assert misses[0] <= 1.1 * misses[1] + 1e-6 * natural.sum()


def test_few_labelled_texts_still_rank_toxic_ones_higher(spark):
    rng = random.Random(8)
    texts = [sentence(rng, "aa", 60) + (" grukko fwezzap" if i % 8 == 0 else "") for i in range(120)]  # invented slurs
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(80)], "doc_id long, label int")
    model = toxicity_model(docs, labels)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert model.slope > 0
    assert min(scores[i] for i in range(80, 120) if i % 8 == 0) > max(scores[i] for i in range(80, 120) if i % 8)
