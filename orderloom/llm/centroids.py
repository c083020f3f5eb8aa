"""Cluster vectors around centroids in exact whole-number arithmetic.

Comparing every vector with every centroid is most of the work of k-means. Here a
few vectors serve as pivots, and the distances of a vector to them are turned once
into the apex of a simplex over the pivots: a short vector of as many coordinates
as there are pivots. Of two apexes, the plain distance is a lower bound for the
distance of the originals, and the distance with one apex mirrored at the base an
upper bound. A centroid whose lower bound exceeds the smallest upper bound can't be
the nearest; only the others are compared exactly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.stored import stored

SCALE = 256             # steps per unit that components are rounded down to
LARGEST = 2**27         # components beyond this size count as this size, so that distances fit 63 bits
PIVOTS = 16
FLATTEST = 1e-3         # least height of a pivot over those before it, relative to their distance
ROWS_AT_ONCE = 1024
_RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row to each of a few others."""
    return np.stack([((rows - other) ** 2).sum(axis=1) for other in others], axis=1)


@dataclass
class Simplex:
    """Pivots and their coordinates, each with one coordinate more than the one before."""

    pivots: np.ndarray
    corners: np.ndarray

    @classmethod
    def over(cls, candidates: np.ndarray, most: int = PIVOTS) -> Simplex:
        """Take the first candidate, then whichever lies highest over those taken, up to ``most``."""
        found = cls(candidates[:1], np.zeros((1, 0)))
        while len(found.pivots) < most:
            apexes = found.apexes(candidates)
            highest = int(np.argmax(apexes[:, -1]))
            if apexes[highest, -1] <= FLATTEST * np.sqrt((apexes**2).sum(axis=1).max()):
                break  # the rest lies within the span of the pivots
            corners = np.hstack([found.corners, np.zeros((len(found.corners), 1))])
            found = cls(np.vstack([found.pivots, candidates[highest]]), np.vstack([corners, apexes[highest]]))
        return found

    def apexes(self, rows: np.ndarray) -> np.ndarray:
        """Coordinates over the pivots; the last is the height, never negative."""
        squares = squared_distances(rows, self.pivots).astype(float)
        sides = (squares[:, :1] - squares[:, 1:] + (self.corners[1:] ** 2).sum(axis=1)) / 2
        base = np.linalg.solve(self.corners[1:], sides.T).T if len(self.pivots) > 1 else sides
        height = np.sqrt(np.maximum(squares[:, 0] - (base**2).sum(axis=1), 0))
        return np.column_stack([base, height])


def nearest_centroids(rows: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
                      centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of every row's nearest centroid; ties go to the smaller number."""
    lower = ((apexes[:, None] - centroid_apexes) ** 2).sum(axis=2)
    upper = lower + 4 * apexes[:, -1:] * centroid_apexes[:, -1]
    rounding = 1e-9 * ((apexes**2).sum(axis=1, keepdims=True) + (centroid_apexes**2).sum(axis=1).max()) + 1e-3
    possible = lower <= upper.min(axis=1, keepdims=True) + rounding
    row, centroid = np.nonzero(possible)
    exact = np.full(possible.shape, np.iinfo(np.int64).max)
    exact[row, centroid] = ((rows[row] - centroids[centroid]) ** 2).sum(axis=1)
    nearest = exact.argmin(axis=1)
    return nearest, exact[np.arange(len(rows)), nearest]


def _matrix(column: pa.Array, kind) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return values.reshape(len(column), -1)


def _blocks(batches):
    """Ids, vectors and apexes of at most ROWS_AT_ONCE rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(start, ROWS_AT_ONCE)
            yield rows.column(0), _matrix(rows.column(1), np.int64), _matrix(rows.column(2), float)


def whole_number_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and the ``parts`` of every vector of that many finite components, as whole numbers."""
    part = F.col("embedding")
    usable = (F.size(part) == dimensions) & F.forall(
        part, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(
        part, lambda x: F.least(F.greatest(F.floor(x.cast("double") * SCALE), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int")
    ).alias("parts"))


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, dimensions: int, seed: int = 0) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` rounds of k-means.

    Takes ``vec_id`` (whole number) and ``embedding``; other columns are ignored. Each
    component is multiplied by SCALE and rounded down. The first centroids are the
    vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. A round gives every vector
    to its nearest centroid, then moves each centroid to the mean of its vectors, rounded
    down; one without vectors stays. Returns ``vec_id``, ``cluster``, the squared
    ``distance``, its sum over the cluster (``cluster_inertia``) and over all vectors
    (``inertia``), and ``centroid_sha256`` of the centroid's comma-joined components.

    Vectors that are missing, of another length or not wholly finite take no part.
    Repeated rows count and are returned each; rows without an id are assigned but
    start no cluster. With fewer vectors than clusters there are fewer clusters, and
    an empty table gives an empty result. A sum beyond 63 bits is NULL.
    """
    spark = vectors.sparkSession
    whole = whole_number_vectors(vectors, dimensions)
    first = (
        whole.where("vec_id IS NOT NULL")
        .withColumn("place", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256))
        .orderBy("place", "parts").limit(clusters).collect()
    )
    if not first:
        return spark.createDataFrame([], _RESULT)
    centroids = np.array([r.parts for r in first], np.int64)
    simplex = Simplex.over(centroids)

    def add_apexes(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                apexes = simplex.apexes(_matrix(rows.column(1), np.int64))
                ends = pa.array(np.arange(len(apexes) + 1) * apexes.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.ListArray.from_arrays(ends, apexes.ravel())],
                    ["vec_id", "parts", "apex"])

    cached = stored(whole.mapInArrow(add_apexes, "vec_id long, parts array<int>, apex array<double>"), "apexes")
    for _ in range(rounds):
        centroids = _moved(cached, centroids, simplex)

    centroid_apexes = simplex.apexes(centroids)

    def assign(batches):
        for ids, rows, apexes in _blocks(batches):
            nearest, distance = nearest_centroids(rows, apexes, centroids, centroid_apexes)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(nearest, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(cached.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    named = spark.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total"))
    whole_sum = sums.agg(F.sum("total").alias("everything"))
    per_cluster = sums.join(named, "cluster").join(F.broadcast(whole_sum)).select(
        "cluster", F.col("total").try_cast("long").alias("cluster_inertia"),
        F.col("everything").try_cast("long").alias("inertia"), "centroid_sha256")
    return assigned.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _moved(cached: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The centroids after one round; tasks send one row of sums for each centroid."""
    centroid_apexes = simplex.apexes(centroids)

    def add_up(batches):
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, rows, apexes in _blocks(batches):
            nearest, _ = nearest_centroids(rows, apexes, centroids, centroid_apexes)
            np.add.at(sums, nearest, rows)
            counts += np.bincount(nearest, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(np.column_stack([counts, sums])[used].tolist(), pa.list_(pa.int64()))],
            ["cluster", "sums"])

    totals = (
        cached.mapInArrow(add_up, "cluster int, sums array<long>")
        .select("cluster", F.posexplode("sums").alias("place", "value"))
        .groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    )
    found = {(r.cluster, r.place): int(r.value) for r in totals.collect()}
    moved = centroids.copy()
    for cluster in {cluster for cluster, _ in found}:
        count = found[cluster, 0]
        moved[cluster] = [found[cluster, place] // count for place in range(1, centroids.shape[1] + 1)]
    return moved
