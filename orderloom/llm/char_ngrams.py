"""TF-IDF vectors of hashed character n-grams, and bounded labelled samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 2**13
TEXTS_AT_ONCE = 256
_SHIFT = np.uint32(32 - 13)
_NEXT, _SPREAD = np.uint32(0x01000193), np.uint32(0x9E3779B1)


def ngram_counts(text: str | None) -> np.ndarray:
    """Counts of the text's one- to three-character strings, by hashed feature.

    A word that repeats the one before it counts as a feature too.
    """
    if not text:
        return np.zeros(DIMENSIONS, np.int64)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    pairs = codes[:-1] * _NEXT + codes[1:] + np.uint32(1)
    triples = pairs[:-1] * _NEXT + codes[2:] + np.uint32(2)
    counts = np.bincount((np.concatenate([codes, pairs, triples]) * _SPREAD) >> _SHIFT, minlength=DIMENSIONS)
    words = text.split()
    counts[0] += sum(map(str.__eq__, words, words[1:]))
    return counts


def vectors(texts: list[str | None], idf: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Blocks of unit TF-IDF rows, with the texts they belong to; zero for an empty text."""
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        block = slice(start, min(start + TEXTS_AT_ONCE, len(texts)))
        rows = np.sqrt(np.array([ngram_counts(t) for t in texts[block]], np.float32)) * idf
        yield block, rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _document_counts(batches):
    found, texts = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            found += ngram_counts(text) > 0
            texts += 1
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(-1, DIMENSIONS), pa.int32()), pa.array([texts, *found.tolist()], pa.int64())], ["feature", "texts"])


def inverse_document_frequencies(documents: DataFrame) -> np.ndarray:
    """IDF weight of every feature over all texts of ``documents``."""
    counted = documents.select("text").mapInArrow(_document_counts, "feature int, texts long")
    found = {r.feature: r.texts for r in counted.groupBy("feature").agg(F.sum("texts").alias("texts")).collect()}
    total = found.pop(-1, 0)
    return _idf(total, np.array([found.get(i, 0) for i in range(DIMENSIONS)]))


def inverse_frequencies_of(texts: list[str]) -> np.ndarray:
    """IDF weight of every feature over texts at hand."""
    return _idf(len(texts), sum(((ngram_counts(t) > 0).astype(int) for t in texts), np.zeros(DIMENSIONS, int)))


def _idf(total: int, texts: np.ndarray) -> np.ndarray:
    return np.log((1 + total) / (1 + texts) + 1).astype(np.float32)


def _drawn(rows: DataFrame, per_label: int) -> DataFrame:
    """About ``per_label`` rows for each value of ``label``, with the number ``draw`` that chose them.

    Rows are chosen by a hash of ``doc_id``, so the choice does not depend on how
    the table is stored.
    """
    rows = rows.withColumn("draw", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)))
    counts = rows.groupBy("label").count().withColumn("share", 1_000_000 * per_label / F.col("count"))
    return rows.join(F.broadcast(counts.select("label", "share")), "label").where("draw < share").drop("share")


def labelled_sample(documents: DataFrame, per_label: int) -> tuple[list[str], list]:
    """Texts and labels of about ``per_label`` rows for each value of ``label``.

    Rows without a text or a label take no part.
    """
    rows = documents.where("text IS NOT NULL AND label IS NOT NULL").select("doc_id", "text", "label")
    found = _drawn(rows, per_label).orderBy("draw", "text").select("text", "label").collect()
    return [r.text for r in found], [r.label for r in found]


def sample_by_labels(documents: DataFrame, labels: DataFrame, per_label: int) -> tuple[list[str], list]:
    """Texts and labels of about ``per_label`` documents for each value in a table of labels.

    ``labels`` has ``doc_id`` and ``label``. The sample is drawn there, and only its
    ids meet the texts, so that no text is shuffled. Labels of missing documents or
    texts give nothing; of documents that repeat an id, one counts.
    """
    marks = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
    chosen = _drawn(marks, per_label).distinct()
    texts = documents.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = texts.groupBy("doc_id", "label", "draw").agg(F.min("text").alias("text")).orderBy("draw", "text").collect()
    return [r.text for r in found], [r.label for r in found]
