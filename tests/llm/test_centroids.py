"""Clusters of small made-up vectors against plain k-means in Python integers."""

import hashlib
import math

import numpy as np

from orderloom.llm.centroids import LARGEST, Simplex, cluster_vectors, nearest_centroids, squared_distances


def plain_clusters(rows, clusters, rounds, seed):
    """The same clustering, comparing every vector with every centroid."""
    whole = [(i, [max(-LARGEST, min(LARGEST, math.floor(256 * x))) for x in v]) for i, v in rows]
    first = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in whole if i is not None)
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [nearest(v)[1] for _, v in whole]
        for n in set(members):
            own = [v for (_, v), m in zip(whole, members) if m == n]
            centroids[n] = [sum(parts) // len(own) for parts in zip(*own)]
    found = [(i, *reversed(nearest(v))) for i, v in whole]
    return found, [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]


def test_same_clusters_as_plain_k_means(spark):
    rng = np.random.default_rng(5)
    middles = rng.standard_normal((5, 6))
    vectors = [(i, (middles[i % 5] + 0.3 * rng.standard_normal(6)).tolist()) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 400)]             # many equal vectors
    vectors += [(7, vectors[7][1]), (None, [0.5] * 6), (500, [1e30] + [0.0] * 5), (501, [0.0] * 6)]
    odd = [(600, None), (601, []), (602, [1.0] * 5), (603, [float("nan")] * 6), (604, [None] * 6), (605, [float("inf")] * 6)]
    table = spark.createDataFrame(
        [(i, v, "x") for i, v in vectors + odd], "vec_id long, embedding array<double>, cluster string").repartition(5)
    expected, digests = plain_clusters(vectors, 12, 3, 2)
    found = cluster_vectors(table, 12, 3, 6, seed=2).collect()
    order = lambda row: (row[0] is None, row[0] or 0)
    assert sorted([(r.vec_id, r.cluster, r.distance) for r in found], key=order) == sorted(expected, key=order)
    for r in found:
        assert r.centroid_sha256 == digests[r.cluster]
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in expected)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None)], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.cluster, r.distance) for r in cluster_vectors(table, 40, 2, 2).orderBy("vec_id").collect()] == [(1, 0, 0), (2, 0, 0)]
    assert cluster_vectors(table.limit(0), 40, 2, 2).count() == 0


def test_bounds_hold_and_spare_comparisons():
    rng = np.random.default_rng(6)
    rows, others = rng.integers(-500, 500, (200, 10)), rng.integers(-500, 500, (30, 10))
    simplex = Simplex.over(others, 6)
    a, b = simplex.apexes(rows), simplex.apexes(others)
    exact = squared_distances(rows, others)
    lower = ((a[:, None] - b) ** 2).sum(axis=2)
    assert (lower <= exact + 1e-3).all() and (exact <= lower + 4 * a[:, -1:] * b[:, -1] + 1e-3).all()
    nearest, distance = nearest_centroids(rows, a, others, b)
    assert (nearest == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert len(Simplex.over(np.repeat(others[:1], 5, axis=0)).pivots) == 1
