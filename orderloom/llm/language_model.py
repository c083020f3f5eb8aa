"""Score texts with an n-gram language model kept in a log-frequency Bloom filter.

The filter stores no n-grams, only bits: a count is cut to a level on a
logarithmic scale, and the n-gram is entered once for every level up to its own.
Probing level after level until one is missing gives the level back. Workers hold
the filter in memory and mix word and word-pair frequencies from it.

The filter grows with the corpus. Pair counts are therefore broadcast in portions
of at most PORTION_BYTES; every portion scores the pairs that belong to it, and a
text's score is the sum. Word counts, about six bytes for each distinct word, go
along with every portion.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.stored import stored
from orderloom.llm.words import hash_words, mix, split_words

SEGMENT_BITS = 2**20        # bits filled, and sent to the driver, as one piece
BITS_PER_ENTRY = 10
PROBES = 5
LEVEL_BASES = {1: 1.25, 2: 2.0}  # ratio of neighbouring levels for words and for pairs
PAIR_WEIGHT = 0.3           # share of a word's probability that comes from the pair
PORTION_BYTES = 256 * 2**20
COMMON_WORDS = 400_000      # words whose exact counts every worker holds
TOKENS_AT_ONCE = 500_000
SLICE_BYTES = 16 * 2**20    # training text for each slice of n-grams that is counted as one piece

_END = np.uint64(1)         # ends every text, and stands before its first word
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _tokens(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Hashes of the words of several texts, each with an end."""
    hashes = hash_words([word for text in texts for word in text])
    ends = np.cumsum([len(text) for text in texts])
    return np.split(np.insert(hashes, ends, _END), (ends + np.arange(1, len(texts) + 1))[:-1])


def _blocks(batches, *columns):
    """Token arrays of consecutive rows, about TOKENS_AT_ONCE together, with the rows' other columns."""
    for batch in batches:
        values, found, held = [batch.column(c) for c in columns], [], 0
        for i, text in enumerate(batch.column("text").to_pylist()):
            found.append(split_words(text))
            held += len(found[-1]) + 1
            if held >= TOKENS_AT_ONCE or i == batch.num_rows - 1:
                first = i + 1 - len(found)
                yield [v.slice(first, len(found)) for v in values], _tokens(found)
                found, held = [], 0


def _pairs(tokens: list[np.ndarray]) -> np.ndarray:
    """A hash of each token with the one before it; texts follow one another."""
    words = np.concatenate(tokens)
    return mix(np.concatenate([[_END], words[:-1]]).astype(np.uint64) * _STEP + words)


def _count(slices: int):
    """Counts of each block of texts as arrays, one row for each slice of the range of hashes."""
    bounds = np.array([i * 2**64 // slices for i in range(1, slices)], np.uint64)

    def count(batches):
        for _, tokens in _blocks(batches):
            for size, grams in ((1, np.concatenate(tokens)), (2, _pairs(tokens))):
                values, uses = np.unique(grams, return_counts=True)
                cuts = [0, *np.searchsorted(values, bounds), len(values)]
                rows = [(i, values[a:b].tobytes(), uses[a:b].astype(np.int32).tobytes())
                        for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                part, values, uses = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size] * len(rows), pa.int8()), pa.array(part, pa.int64()), pa.array(values), pa.array(uses)],
                    ["size", "slice", "grams", "uses"])
    return count


def _add_up(key: tuple[pa.Scalar, ...], counts: pa.Table) -> pa.Table:
    """The sums of all blocks' counts for one slice, a row for each n-gram."""
    grams, uses = (np.frombuffer(b"".join(counts[c].to_pylist()), kind) for c, kind in (("grams", np.int64), ("uses", np.int32)))
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    sums = np.add.reduceat(uses[order], first, dtype=np.int64)
    return pa.table({"size": pa.array(np.full(len(first), key[0].as_py(), np.int8)), "gram": grams[first], "uses": sums})


def _levels(size, uses: Column) -> Column:
    """How many levels a count takes; a count of one takes one."""
    return (F.floor(F.log(uses.cast("double")) / float(np.log(LEVEL_BASES[size])) + 1e-9) + 1).cast("int")


def _level_counts(size: int) -> np.ndarray:
    """The count that each level stands for: 0 for none, then the middle of its range."""
    base = LEVEL_BASES[size]
    counts = base ** np.arange(200.0)
    return np.concatenate([[0.0, 1.0], counts[1:] * base**0.5])


def _bits(grams: np.ndarray, level: int) -> np.ndarray:
    """PROBES positions inside a segment for every n-gram at one level."""
    seeds = mix(grams + np.uint64(level * int(_STEP) % 2**64))
    steps = (seeds >> np.uint64(32)) | np.uint64(1)
    return (seeds + np.arange(PROBES, dtype=np.uint64)[:, None] * steps) & np.uint64(SEGMENT_BITS - 1)


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    bits = np.zeros(SEGMENT_BITS, bool)
    grams, levels = rows.gram.to_numpy().view(np.uint64), rows.levels.to_numpy()
    for level in range(1, levels.max() + 1):
        bits[_bits(grams[levels >= level], level)] = True
    return pd.DataFrame({"segment": [rows.segment.iloc[0]], "bits": [np.packbits(bits).tobytes()]})


class LogFrequencyFilter:
    """Levels of n-grams of one size, for the segments that this copy holds."""

    def __init__(self, size: int, segments: int, held: dict[int, bytes]):
        self.counts, self.segments = _level_counts(size), segments
        self.first = min(held, default=0)
        empty = bytes(SEGMENT_BITS // 8)
        self.last = max(held, default=-1)
        self.bits = np.frombuffer(b"".join(held.get(i, empty) for i in range(self.first, self.last + 1)), np.uint8)

    def covers(self, grams: np.ndarray) -> np.ndarray:
        home = (grams % np.uint64(self.segments)).astype(np.int64)
        return (home >= self.first) & (home <= self.last)

    def count(self, distinct: np.ndarray) -> np.ndarray:
        """The quantised count of every n-gram whose segment is held."""
        start = (distinct % np.uint64(self.segments) - np.uint64(self.first)) * np.uint64(SEGMENT_BITS)
        levels, left, level = np.zeros(len(distinct), int), np.arange(len(distinct)), 1
        while len(left) and len(self.bits):
            at = _bits(distinct[left], level) + start[left]
            found = (self.bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1
            left = left[found.all(axis=0)]
            levels[left] = level
            level += 1
        return self.counts[levels]


def _filters(counts: DataFrame, size: int):
    """Filters that hold all n-grams of one size between them, built one after the other."""
    rows = counts.where(F.col("size") == size).select("gram", _levels(size, F.col("uses")).alias("levels"))
    entries = rows.agg(F.coalesce(F.sum("levels"), F.lit(0))).first()[0]
    segments = 1 + entries * BITS_PER_ENTRY // SEGMENT_BITS
    # The segment is the unsigned hash modulo the number of segments, as workers compute it.
    low = F.pmod(F.col("gram"), F.lit(segments))
    segment = F.when(F.col("gram") >= 0, low).otherwise(F.pmod(low + 2**64 % segments, F.lit(segments)))
    filled = stored(rows.withColumn("segment", segment).groupBy("segment").applyInPandas(
        _fill, "segment long, bits binary"), "filter")
    portion = PORTION_BYTES * 8 // SEGMENT_BITS if size > 1 else segments
    for first in range(0, segments, portion):
        held = {r.segment: r.bits for r in filled.where(F.col("segment").between(first, first + portion - 1)).collect()}
        if size > 1:  # so that empty segments at the ends are covered too
            empty = bytes(SEGMENT_BITS // 8)
            held = {first: empty, min(first + portion, segments) - 1: empty} | held
        yield LogFrequencyFilter(size, segments, held)


def _sum_by_text(values: np.ndarray, tokens: list[np.ndarray]) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum([0, *map(len, tokens[:-1])]))


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every text under a model of the ``training`` texts.

    Both tables have ``text``, ``documents`` a ``doc_id`` too. Returns one row per
    document: ``doc_id``, ``n_tokens`` (its words and one end), ``n_known`` (those
    that occur in training), ``train_tokens``, ``base_score`` (exact word
    frequencies with half a count added to each) and ``score`` (the model's).

    A missing text is an empty one, a single end token. With no training text
    every token is unknown and equally likely. Rows that repeat an id are scored
    each by its own text.
    """
    spark = documents.sparkSession
    length = training.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    counts = stored(
        training.select("text").mapInArrow(
            _count(1 + length // SLICE_BYTES), "size byte, slice long, grams binary, uses binary")
        .groupBy("size", "slice").applyInArrow(_add_up, "size byte, gram long, uses long"), "counts")
    words = counts.where("size = 1")
    total, kinds = words.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")).first()
    spread = total + 0.5 * (kinds + 1)

    least, held = 1, 0
    for uses, number in words.groupBy("uses").count().orderBy(F.desc("uses")).collect():
        held += number
        if held > COMMON_WORDS:
            least = uses + 1
            break
    common = words.where(F.col("uses") >= least).select("gram", "uses").toArrow().sort_by("gram")
    common = spark.sparkContext.broadcast((common["gram"].to_numpy(), common["uses"].to_numpy()))
    [word_filter] = _filters(counts, 1)
    word_filter = spark.sparkContext.broadcast(word_filter)

    def smoothed(tokens: list[np.ndarray], places: np.ndarray, words: np.ndarray, pair: LogFrequencyFilter) -> pa.Array:
        """Scores of the pairs that ``pair`` covers; token i is ``words[places[i]]``."""
        after = word_filter.value.count(words)[places]
        before = np.concatenate([[word_filter.value.count(np.array([_END]))[0]], after[:-1]])
        pair_places, pairs = pd.factorize(_pairs(tokens))
        ours = pair.covers(pairs)
        together = np.zeros(len(pairs))
        together[ours] = pair.count(pairs[ours])
        follows = np.minimum(1, together[pair_places] / np.maximum(1, before))
        scores = np.log10((1 - PAIR_WEIGHT) * (after + 0.5) / spread + PAIR_WEIGHT * follows)
        return pa.array(_sum_by_text(np.where(ours[pair_places], scores, 0), tokens))

    def exact_and_smoothed(batches):
        grams, uses = common.value
        for (ids, texts), tokens in _blocks(batches, "doc_id", "text_key"):
            places, words = pd.factorize(np.concatenate(tokens))
            found = words.view(np.int64)
            at = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
            known = grams[at] == found if len(grams) else np.zeros(len(found), bool)
            logs = np.zeros(len(found))
            logs[known] = np.log10((uses[at[known]] + 0.5) / spread)
            ends = np.cumsum([len(t) for t in tokens])[:-1]
            rare = [np.unique(t[~k], return_counts=True) for t, k in zip(
                np.split(found[places], ends), np.split(known[places], ends))]
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.array([uuid.uuid4().hex for _ in tokens]), ids, texts, pa.array([len(t) for t in tokens], pa.int64()),
                pa.array(_sum_by_text(known[places].astype(np.int64), tokens)), pa.array(_sum_by_text(logs[places], tokens)),
                smoothed(tokens, places, words, first_pairs.value),
                pa.array([g.tolist() for g, _ in rare], longs), pa.array([n.tolist() for _, n in rare], longs),
            ], ["row", "doc_id", "text_key", "n_tokens", "n_known", "base_score", "score", "rare", "times"])

    def only_smoothed(pair_filter):
        def score(batches):
            for (texts,), tokens in _blocks(batches, "text_key"):
                places, words = pd.factorize(np.concatenate(tokens))
                yield pa.RecordBatch.from_arrays(
                    [texts, smoothed(tokens, places, words, pair_filter.value)], ["text_key", "more"])
        return score

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.md5("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    portions = _filters(counts, 2)
    first_pairs = spark.sparkContext.broadcast(next(portions))
    scored = stored(texts.mapInArrow(
        exact_and_smoothed, f"row string, doc_id {kind}, text_key string, n_tokens long, n_known long, base_score double, "
        "score double, rare array<long>, times array<long>"), "scores")
    for portion in portions:
        more = texts.mapInArrow(only_smoothed(spark.sparkContext.broadcast(portion)), "text_key string, more double")
        scored = stored(scored.join(more.groupBy("text_key").agg(F.min("more").alias("more")), "text_key")
                        .withColumn("score", F.col("score") + F.col("more")).drop("more"), "scores")

    # Words too rare to be held by every worker are looked up in the exact counts.
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select(
        "row", F.col("r.rare").alias("gram"), "r.times")
    log = F.log10((F.coalesce("uses", F.lit(0)) + 0.5) / F.lit(float(spread)))
    looked_up = rare.join(words.select("gram", "uses"), "gram", "left").groupBy("row").agg(
        F.sum(F.when(F.col("uses").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * log).alias("rare_score"))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")
