import math
from collections import Counter

import pytest

from orderloom.llm import language_model as lm

TRAINING = ["the cat sat on the mat", "The cat ran", None, "a dog and a cat", ""] * 3
TEXTS = [(1, "the cat sat"), (2, None), (3, ""), (4, "unseen words only"), (4, "the the\tthe"), (None, "A dog"), (7, "x " * 3000)]


def expected(text):
    """Token counts and the exact base score, computed word by word."""
    split = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for t in TRAINING for w in split(t))
    total, tokens = sum(counts.values()), split(text)
    base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
    return len(tokens), sum(w in counts for w in tokens), total, base


@pytest.mark.parametrize("common", [lm.COMMON_WORDS, 2])
def test_base_scores_are_exact(spark, monkeypatch, common):
    monkeypatch.setattr(lm, "COMMON_WORDS", common)
    training = spark.createDataFrame([(t,) for t in TRAINING], "text string")
    rows = lm.score_texts(spark.createDataFrame(TEXTS, "doc_id long, text string"), training).collect()
    found = sorted(((r.doc_id or 0, *tuple(r)[1:4], round(r.base_score, 6)) for r in rows))
    assert found == sorted((d or 0, *expected(t)[:3], round(expected(t)[3], 6)) for d, t in TEXTS)
    scores = {r.doc_id: (r.score, r.base_score) for r in rows}
    assert scores[1][0] > scores[1][1]  # word pairs seen in training help
    assert all(r.score < 0 for r in rows)


def test_counts_are_shuffled_as_arrays(spark, monkeypatch):
    found, store = {}, lm.stored

    def spy(df, label):
        found[label] = store(df, label)
        if label == "counts":
            found["plan"] = df._jdf.queryExecution().executedPlan().toString()
        return found[label]

    monkeypatch.setattr(lm, "stored", spy)
    monkeypatch.setattr(lm, "SLICE_BYTES", 8)
    training = spark.createDataFrame([(t,) for t in TRAINING], "text string").repartition(3)
    lm.score_texts(training.selectExpr("1 AS doc_id", "text"), training)
    words = Counter(w for t in TRAINING for w in [*(t or "").lower().split(), None])
    assert sorted(r.uses for r in found["counts"].where("size = 1").collect()) == sorted(words.values())
    assert "HashAggregate" not in found["plan"]


def test_portions_add_up(spark, monkeypatch):
    monkeypatch.setattr(lm, "SEGMENT_BITS", 2**9)
    texts = spark.createDataFrame([(i, f"w{i} w{i + 1} w{i % 7} w{i % 5}") for i in range(60)], "doc_id long, text string")
    score = lambda: {r.doc_id: r.score for r in lm.score_texts(texts, texts).collect()}
    whole = score()
    monkeypatch.setattr(lm, "PORTION_BYTES", 2**9 // 8 * 3)
    assert score() == pytest.approx(whole)


def test_without_training_text(spark):
    texts = spark.createDataFrame(TEXTS[:3], "doc_id long, text string")
    assert [r.train_tokens for r in lm.score_texts(texts, texts.limit(0)).collect()] == [0] * 3
    assert lm.score_texts(texts.limit(0), texts).count() == 0
