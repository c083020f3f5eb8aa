"""Sparse multinomial logistic regression over character n-grams.

Trained with follow-the-regularised-leader updates under an elastic-net
penalty, which leaves most weights at exactly zero; a temperature fitted on rows
the weights have not seen turns the outputs into calibrated probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from orderloom.llm.char_ngrams import DIMENSIONS, vectors

STEP = 1.0            # size of the first updates
SMOOTHING = 1.0       # slows the decay of the step for rare features
L1, L2 = 0.05, 0.01   # elastic-net penalty
EPOCHS = 4
CALIBRATION_SHARE = 5  # every fifth row sets the temperature


@dataclass
class SoftmaxModel:
    labels: list
    weights: np.ndarray
    bias: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """One row per text, one column per label."""
        found = np.zeros((len(texts), len(self.labels)))
        for block, rows in vectors(texts, self.idf):
            found[block] = _softmax((rows @ self.weights + self.bias) / self.temperature)
        return found


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _weights(gradients: np.ndarray, squares: np.ndarray) -> np.ndarray:
    shrunk = np.sign(gradients) * L1 - gradients
    return np.where(np.abs(gradients) <= L1, 0, shrunk / ((SMOOTHING + np.sqrt(squares)) / STEP + L2))


def train(texts: list[str], labels: list, idf: np.ndarray) -> SoftmaxModel:
    """Fit the model to a sample; without any row it has no label to predict."""
    names = sorted(set(labels))
    truth = np.array([names.index(label) for label in labels], int)
    rows = np.vstack([np.zeros((0, DIMENSIONS), np.float32), *(r for _, r in vectors(texts, idf))])
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    held = np.arange(len(rows)) % CALIBRATION_SHARE == 0 if len(rows) >= 10 * CALIBRATION_SHARE else np.zeros(len(rows), bool)
    gradients, squares = np.zeros((DIMENSIONS + 1, len(names))), np.zeros((DIMENSIONS + 1, len(names)))
    order = np.random.default_rng(3)
    for _ in range(EPOCHS):
        for i in order.permutation(np.flatnonzero(~held)):
            used = np.flatnonzero(rows[i])
            weights, values = _weights(gradients[used], squares[used]), rows[i, used]
            slope = np.outer(values, _softmax(values @ weights) - np.eye(len(names))[truth[i]])
            grown = squares[used] + slope**2
            gradients[used] += slope - (np.sqrt(grown) - np.sqrt(squares[used])) / STEP * weights
            squares[used] = grown
    weights = _weights(gradients, squares).astype(np.float32)
    model = SoftmaxModel(names, weights[:-1], weights[-1], idf)
    if held.any():
        scores = rows[held] @ weights
        losses = {t: -np.log(_softmax(scores / t)[np.arange(held.sum()), truth[held]] + 1e-12).mean()
                  for t in np.geomspace(0.25, 5, 60)}
        model.temperature = min(losses, key=losses.get)
    return model
