"""Mix documents so that the expected tokens of each domain match target weights.

No document belongs wholly to one domain: a classifier learned from labelled rows
gives each a probability of every domain. Nonnegative rates, how often to use a
document, are then fitted by least squares with projected gradient steps from 1 on.
A step moves each rate by the document's probabilities times one number per domain,
and not below 0. So the rates follow from the few numbers of all steps. A step needs
only the totals of domains and of their overlaps from the cluster; the rates themselves
never leave it.
"""

from __future__ import annotations

import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.char_ngrams import inverse_document_frequencies, labelled_sample
from orderloom.llm.softmax import train
from orderloom.llm.stored import stored

SAMPLE_PER_DOMAIN = 500
FLATTENING = 0.7     # default targets are the natural shares raised to this power
TOLERANCE = 1e-4     # largest difference left, as a share of a domain's tokens
LENGTHS = (1, 4, 16, 64)
LEAST_GAIN = 0.01    # a step counts if it takes away this share of the squared differences


def _totals(rows: DataFrame, steps: list[np.ndarray], tried: list[np.ndarray]) -> np.ndarray:
    """For each of the steps ``tried`` after ``steps``: tokens of each domain, then overlaps of domains in use."""
    size = len(tried[0])

    def add(batches):
        found = np.zeros((len(tried), size + 1, size))
        for batch in batches:
            membership = batch.column("membership").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            tokens = batch.column("n_tokens").to_numpy(zero_copy_only=False).astype(float)
            before = np.ones(len(tokens))
            for step in steps:
                before = np.maximum(0, before + membership @ step)
            for totals, step in zip(found, tried):
                rates = np.maximum(0, before + membership @ step)
                totals[0] += (tokens * rates) @ membership
                totals[1:] += (membership.T * (tokens * (rates > 0))) @ membership
        yield pa.RecordBatch.from_arrays([pa.array(range(found.size), pa.int32()), pa.array(found.ravel())], ["place", "total"])

    found = np.zeros(len(tried) * (size + 1) * size)
    parts = rows.select("n_tokens", "membership").mapInArrow(add, "place int, total double")
    for place, total in parts.groupBy("place").agg(F.sum("total")).collect():
        found[place] = total
    return found.reshape(len(tried), size + 1, size)


def fit_steps(totals, start: np.ndarray, wanted: np.ndarray) -> tuple[list[np.ndarray], float]:
    """Steps whose rates bring domains to the wanted totals, and the largest difference left.

    ``totals(steps, tried)`` is what ``_totals`` gives; ``start`` is its result at rates of 1.
    Differences count by their share of a domain's tokens. The plain gradient step never
    overshoots, but is short where domains are hard to tell apart. So longer ones are tried with it,
    and those scaled by the overlaps, which are best as long as no further rate reaches 0.
    One pass tries them all. The fit ends when none helps.
    """
    natural = start[0]
    sizes = np.maximum(natural, 1e-6 * natural.sum())
    weight = 1 / np.sqrt(sizes)
    steps: list[np.ndarray] = []
    now = start
    while np.abs((now[0] - wanted) / sizes).max() >= TOLERANCE:
        missing = wanted - now[0]
        scaled = np.linalg.lstsq(now[1:] * weight[:, None], missing * weight, rcond=1e-9)[0]
        tried = [scaled / n for n in LENGTHS] + [missing / sizes * n for n in LENGTHS]
        found = totals(steps, tried)
        misses = (((found[:, 0] - wanted) * weight) ** 2).sum(axis=1)
        best = int(misses.argmin())
        if misses[best] > (1 - LEAST_GAIN) * ((missing * weight) ** 2).sum():
            break
        steps, now = [*steps, tried[best]], found[best]
    return steps, np.abs((now[0] - wanted) / sizes).max()


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``domains``, ``rate`` and ``copies`` of every document.

    ``documents`` has ``doc_id`` and ``text``; ``labelled`` has ``doc_id``,
    ``text`` and ``label``, the domain. ``targets`` gives the wanted share of
    tokens by domain, in any unit; without it, natural shares are flattened so
    that small domains are seen more often. The total number of tokens stays.
    Where no rates meet the targets, the closest ones are used and a warning gives the
    difference left.

    The classifier learns from about SAMPLE_PER_DOMAIN labelled texts of each domain;
    how much a feature weighs comes from all of ``documents``.

    ``domains`` maps each domain to the document's probability of it. ``copies``
    is the rate rounded up or down by a draw that depends on ``doc_id`` alone, so
    that its expected value is the rate. Texts without words have rate 1 and do
    not count; without labelled rows or tokens every rate is 1. Rows that repeat
    an id are mixed row by row.
    """
    texts, labels = labelled_sample(labelled, SAMPLE_PER_DOMAIN)
    model = train(texts, [str(x) for x in labels], inverse_document_frequencies(documents))
    domains = model.labels

    def posteriors(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = model.probabilities(texts).tolist() if domains else [[]] * len(texts)
            tokens = [len((t or "").split()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tokens, pa.int64()), pa.array(found, pa.list_(pa.float64()))],
                ["doc_id", "n_tokens", "membership"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = stored(documents.select("doc_id", "text").mapInArrow(
        posteriors, f"doc_id {kind}, n_tokens long, membership array<double>"), "membership")

    rate = F.lit(1.0)
    start = _totals(rows, [], [np.zeros(len(domains))])[0] if domains else np.zeros((1, 0))
    if start[0].sum() > 0:
        wanted = np.array([targets.get(d, 0.0) for d in domains]) if targets else start[0]**FLATTENING
        wanted = wanted * (start[0].sum() / wanted.sum())
        steps, left = fit_steps(lambda steps, tried: _totals(rows, steps, tried), start, wanted)
        if left >= TOLERANCE:
            warnings.warn(f"No rates meet the targets: up to {left:.2%} of a domain's tokens are missing or too many")
        for step in steps:
            rate = F.greatest(F.lit(0.0), sum((F.col("membership")[i] * m for i, m in enumerate(step.tolist())), rate))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) / 1_000_000
    return rows.select(
        "doc_id", "n_tokens",
        F.map_from_arrays(F.array(*[F.lit(d) for d in domains]).cast("array<string>"), "membership").alias("domains"),
        F.when(F.col("n_tokens") > 0, rate).otherwise(1.0).alias("rate"),
    ).withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))
