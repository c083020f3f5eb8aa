"""Text quality by a vote of the most similar labelled documents.

Labelled texts are placed in a latent-semantic space (the leading singular
directions of their TF-IDF vectors). Every document is compared with all of them
by exact cosine, in blocks, and its nearest neighbours vote with their labels,
weighted by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.char_ngrams import inverse_document_frequencies, sample_by_labels, vectors

SAMPLE_PER_LABEL = 1500
TOPICS = 48
NEIGHBOURS = 15
SHARPNESS = 8  # power of the similarity in a neighbour's vote


@dataclass
class NeighbourModel:
    idf: np.ndarray
    topics: np.ndarray
    places: np.ndarray
    labels: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Weighted share of neighbours labelled 1; the share of all labelled rows for an empty text."""
        found = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        if not len(self.labels):
            return found
        nearest = min(NEIGHBOURS, len(self.labels))
        for block, rows in vectors(texts, self.idf):
            cosines = _units(rows @ self.topics) @ self.places.T
            near = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
            votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(float) ** SHARPNESS
            total = votes.sum(axis=1)
            found[block] = np.where(total > 0, (votes * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-30), found[block])
        return np.clip(found, 0, 1)


def _units(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def quality_model(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> NeighbourModel:
    """Learn from the ``text`` of documents whose ``doc_id`` has a ``label`` (0 or 1).

    Document frequencies cover every document. About ``per_label`` documents of each
    label are kept as voters, so the model that workers receive stays within
    a few megabytes whatever the table's size.
    """
    idf = inverse_document_frequencies(documents)
    texts, labels = sample_by_labels(documents, labels, per_label)
    rows = np.vstack([np.zeros((0, len(idf)), np.float32), *(r for _, r in vectors(texts, idf))])
    _, spread = np.linalg.eigh(rows @ rows.T)
    topics = rows.T @ spread[:, ::-1][:, :TOPICS]
    topics = topics / np.maximum(np.linalg.norm(topics, axis=0), 1e-9)
    return NeighbourModel(idf, topics.astype(np.float32), _units(rows @ topics).astype(np.float32), np.array(labels, float))


def score_quality(documents: DataFrame, model: NeighbourModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better text) of every document.

    Missing and empty texts get the share of good rows among the voters. Rows that
    repeat an id are each scored by their own text.
    """

    def predict(batches):
        for batch in batches:
            scores = pa.array(model.scores(batch.column("text").to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, score double")
