"""Toxic text by comparing two class-conditional Kneser-Ney language models.

Each model gives the letters of a word one after the other. Long letter contexts
are counted for toxic and ordinary text apart; contexts too rare to judge fall
back on short ones whose counts both models share. A word speaks for toxicity by how
far its log-likelihood under the toxic model exceeds that under the ordinary one. Small
differences are chance and count for nothing; the mean over the text's words makes
length not count. A logistic curve turns this evidence into a probability. It is fitted
to all labelled texts, each judged by models that have not read it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderloom.llm.char_ngrams import sample_by_labels
from orderloom.llm.words import Memo, split_words

SAMPLE_PER_LABEL = 2000
ORDER = 5             # letters in the longest n-gram
SHARED_ORDER = 2      # n-grams up to this length are counted over both classes
DISCOUNT = 0.75
LETTERS = 200         # size of the alphabet that the shortest context spreads over
NEUTRAL_WORDS = 15    # words without evidence added to each text, so that a few words alone decide little
TELLING, CLEAR = 6.0, 12.0  # log-likelihood differences from which a word counts, and beyond which it counts no more
FOLDS = 3             # parts of the labelled texts, each judged by models of the others
LEAST_SLOPE = 0.1     # more evidence never makes a text less likely to be toxic


class _Counts:
    """Kneser-Ney counts: how often an n-gram occurs or, below ORDER, after how many letters.

    N-grams of more than ``longest`` letters serve to count the shorter ones and are then dropped.
    """

    def __init__(self, *words: Counter, longest: int = ORDER):
        self.uses = Counter()
        for word, times in chain.from_iterable(found.items() for found in words):
            for gram in _grams(word):
                self.uses[gram] += times
        for length in range(ORDER, 1, -1):
            for gram in [g for g in self.uses if len(g) == length]:
                self.uses[gram[1:]] += 1
                if length > longest:
                    del self.uses[gram]
        self.total, self.kinds = Counter(), Counter()
        for gram, times in self.uses.items():
            self.total[gram[:-1]] += times
            self.kinds[gram[:-1]] += 1


def _grams(word: str) -> list[str]:
    framed = f"\x02{word}\x03"
    return [framed[max(0, i - ORDER + 1) : i + 1] for i in range(1, len(framed))]


@dataclass
class ToxicityModel:
    toxic: _Counts
    ordinary: _Counts
    shared: _Counts
    slope: float = 1.0
    offset: float = 0.0

    def _probability(self, counts: _Counts, gram: str) -> float:
        if not gram:
            return 1 / LETTERS
        used = self.shared if len(gram) <= SHARED_ORDER else counts
        shorter, context = self._probability(counts, gram[1:]), gram[:-1]
        total = used.total[context]
        if not total:
            return shorter
        return (max(used.uses[gram] - DISCOUNT, 0) + DISCOUNT * used.kinds[context] * shorter) / total

    def word_evidence(self, word: bytes) -> float:
        """Log-likelihood of a word under the toxic model less that under the ordinary one."""
        return sum(map(self.grams.__getitem__, _grams(word.decode("utf-8", "replace"))))

    def _gram_evidence(self, gram: str) -> float:
        return float(np.log(self._probability(self.toxic, gram) / self._probability(self.ordinary, gram)))

    def scorer(self) -> Callable[[str | None], float]:
        """A function that scores texts and remembers the words it has met."""
        evidence = self._evidence()
        return lambda text: float(1 / (1 + np.exp(-np.clip(self.slope * evidence(text) + self.offset, -500, 500))))

    def _evidence(self) -> Callable[[str | None], float]:
        self.grams = Memo(self._gram_evidence)
        known = Memo(self.word_evidence)

        def mean(text):
            words = split_words(text)
            found = np.fromiter(map(known.__getitem__, words), float, len(words))
            # A word said again and again in a row is one statement.
            told = np.concatenate([found[:1], found[1:][found[1:] != found[:-1]]])
            return float(np.sqrt((np.clip(told, TELLING, CLEAR) - TELLING).sum() / (len(told) + NEUTRAL_WORDS)))

        return mean


def toxicity_model(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learn from the ``text`` of documents whose ``doc_id`` has a ``label`` (1 toxic, 0 not).

    The models are fitted to about ``per_label`` documents of each label.
    """
    texts, labels = sample_by_labels(documents, labels, per_label)
    truth = np.array(labels, int)
    fold = np.zeros(len(texts), int)
    for label in (0, 1):  # every fold gets its share of both labels
        fold[truth == label] = np.arange((truth == label).sum()) % FOLDS
    slope, offset = 1.0, -2.0
    if 0 < truth.sum() < len(truth):
        evidence = np.zeros(len(texts))
        for part in range(FOLDS):
            measure = _fitted(texts, truth, fold != part)._evidence()
            evidence[fold == part] = [measure(t) for t, f in zip(texts, fold) if f == part]
            del measure
        slope, offset = _logistic_curve(evidence, truth.astype(float))
    model = _fitted(texts, truth, fold >= 0)
    model.slope, model.offset = slope, offset
    return model


def _fitted(texts: list[str], truth: np.ndarray, chosen: np.ndarray) -> ToxicityModel:
    """Language models of the toxic and the ordinary ones among the chosen texts."""
    ordinary, toxic = Counter(), Counter()
    for i in np.flatnonzero(chosen):
        (toxic if truth[i] else ordinary).update(w.decode("utf-8", "replace") for w in split_words(texts[i]))
    return ToxicityModel(_Counts(toxic), _Counts(ordinary), _Counts(toxic, ordinary, longest=SHARED_ORDER))


def _logistic_curve(values: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method with a small ridge."""
    scale = values.std() or 1.0
    rows, found = np.column_stack([values / scale, np.ones(len(values))]), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        slope = rows.T @ (p - truth) + 0.01 * found
        found -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2), slope)
    return max(float(found[0] / scale), LEAST_SLOPE), float(found[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher for toxic text) to every document with a ``text``.

    Missing and empty texts carry no evidence and get the curve's value at 0. Rows that
    repeat an id are each scored by their own text; a column named ``score`` is replaced.
    """

    def predict(batches):
        score = model.scorer()
        for batch in batches:
            scores = pa.array([score(t) for t in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    rows = documents.drop("score")
    return rows.mapInArrow(predict, T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType())]))
