"""Nearest vectors by inner product, found through low-dimensional stable projections.

Vectors are projected onto a few Gaussian directions, in which squared distances
follow a chi-square law scaled by the true ones. A kd-tree over the projections
hands out neighbours of a query in order; their true distances are computed until
the test says that an unseen vector closer than the current last result would, with
high probability, have turned up by now.

The inner product becomes a distance by one more component that gives all vectors
the same length. Queries meet the vectors in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.stored import stored

DIRECTIONS = 6         # even, so that the chi-square law has a closed form
CONFIDENCE = 0.97      # chance that a closer vector would have turned up
LEAF_VECTORS = 64
BLOCK_VECTORS, BLOCK_QUERIES = 65_536, 16_384
LEAST_PARTS, SMALL_PART = 12, 1024  # few queries are still spread over this many tasks


def _chi_square(values: np.ndarray) -> np.ndarray:
    """Probability that a chi-square variable of DIRECTIONS degrees is at most ``values``."""
    half = np.minimum(values / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(DIRECTIONS // 2))


class _Tree:
    """Leaves of a kd-tree: which rows they hold, and their bounding boxes."""

    def __init__(self, points: np.ndarray):
        self.leaves, open_parts = [], [np.arange(len(points))]
        while open_parts:
            part = open_parts.pop()
            if len(part) <= LEAF_VECTORS:
                self.leaves.append(part)
                continue
            widest = np.ptp(points[part], axis=0).argmax()
            part = part[np.argpartition(points[part, widest], len(part) // 2)]
            open_parts += [part[: len(part) // 2], part[len(part) // 2 :]]
        self.low = np.array([points[leaf].min(axis=0) for leaf in self.leaves])
        self.high = np.array([points[leaf].max(axis=0) for leaf in self.leaves])

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of every point (one row each) to the box of every leaf."""
        found = np.zeros((len(points), len(self.leaves)))
        for axis in range(points.shape[1]):
            at = points[:, axis, None]
            found += np.maximum(0, np.maximum(self.low[:, axis] - at, at - self.high[:, axis])) ** 2
        return found


class _Vectors:
    """Vectors in the order of their ids, and the tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, neighbours: int, longest: float):
        # Of equal vectors only the first few can be among the results.
        copies = pd.Series([v.tobytes() for v in vectors])
        useful = (copies.groupby(copies).cumcount() <= neighbours).to_numpy()
        self.ids, self.vectors, self.neighbours, self.longest = ids[useful], vectors[useful], neighbours, longest
        size = vectors.shape[1]
        directions = np.random.default_rng(5).standard_normal((size + 1, DIRECTIONS))
        filled = np.sqrt(np.maximum(0, longest**2 - (self.vectors**2).sum(axis=1)))
        self.directions = directions[:size]
        self.tree = _Tree(np.column_stack([self.vectors, filled]) @ directions)

    def project(self, queries: np.ndarray) -> np.ndarray:
        """Projections of the queries, brought to the length that all vectors have in the tree."""
        return queries * (self.longest / np.linalg.norm(queries, axis=1, keepdims=True)) @ self.directions

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> list[tuple[int, int, float]]:
        """Results of queries that lie close together, so that they want the same leaves first."""
        lengths = np.linalg.norm(queries, axis=1)
        gaps = self.tree.distances(self.project(queries))
        order = np.argsort(gaps.min(axis=0))
        gaps = gaps[:, order]
        # The smallest distance among the leaves from each place on.
        unseen = np.minimum.accumulate(gaps[:, ::-1], axis=1)[:, ::-1]
        found = [(np.zeros(0, int), np.zeros(0)) for _ in queries]
        least, active = np.full(len(queries), -np.inf), np.arange(len(queries))
        done, step = 0, 4
        while done < len(order) and len(active):
            fresh = np.concatenate([self.tree.leaves[i] for i in order[done : done + step]])
            done, step = done + step, 2 * step
            # Products of whole blocks differ in the last digits from those of single rows.
            margin = 1e-12 * self.longest * lengths[active]
            hopeful = queries[active] @ self.vectors[fresh].T >= (least[active] - margin)[:, None]
            for i, row in zip(active, hopeful):
                rows = fresh[row]
                rows = rows[self.ids[rows] != query_ids[i]]
                seen = np.concatenate([found[i][0], rows])
                scores = np.concatenate([found[i][1], (self.vectors[rows] * queries[i]).sum(axis=1)])
                best = np.lexsort((self.ids[seen], -scores))[: self.neighbours]
                found[i] = seen[best], scores[best]
                if len(best) == self.neighbours:
                    least[i] = scores[best[-1]]
            if done < len(order):
                last = 2 * self.longest**2 - 2 * least[active] * self.longest / lengths[active]
                active = active[_chi_square(unseen[active, done] / np.maximum(last, 1e-12)) < CONFIDENCE]
        return [(q, self.ids[i], s) for q, (seen, scores) in zip(query_ids, found) for i, s in zip(seen, scores)]


def _search(query_rows: pd.DataFrame, rows: pd.DataFrame, neighbours: int, longest: float) -> pd.DataFrame:
    found = []
    if len(query_rows) and len(rows):
        rows = rows.sort_values("vec_id")
        known = _Vectors(rows.vec_id.to_numpy(), np.stack(rows.vector).astype(float), neighbours, longest)
        ids, queries = query_rows.vec_id.to_numpy(), np.stack(query_rows.vector).astype(float)
        for near in _Tree(known.project(queries)).leaves:
            found += known.search(ids[near], queries[near])
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = 20) -> DataFrame:
    """For each query, the rows of ``vectors`` with the largest inner products.

    ``vectors`` has a whole number ``vec_id`` and an array ``embedding``;
    ``is_query`` picks the queries among its rows. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the inner product in double precision; ties
    go to the smaller id. A row is never its own neighbour.

    Vectors that are missing, all zero or hold a missing or infinite component take
    no part, nor do rows without an id. Vectors must have one length. Rows that
    repeat an id with the same vector count once.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable("embedding"))
    # A repeated row would take up places among the results.
    rows = stored(usable.groupBy("vec_id", F.col("embedding").alias("vector")).agg(F.max(is_query).alias("asks")), "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    count, queries, longest = rows.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max(norm), F.lit(1.0))).first()
    blocks = max(1, -(-count // BLOCK_VECTORS))
    parts = max(1, -(-queries // BLOCK_QUERIES), min(LEAST_PARTS, -(-queries // SMALL_PART)))

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    held = rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                       every(parts).alias("part"))
    asked = rows.where("asks").select("vec_id", "vector", every(blocks).alias("block"), F.pmod(
        F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"))
    found = asked.groupBy("block", "part").cogroup(held.groupBy("block", "part")).applyInPandas(
        lambda q, r: _search(q, r, neighbours, longest), "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")
