"""Centroid clusters against a plain version in integers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from registrar.llm import centroid_clusters


def plain_clusters(rows, k, rounds, length):
    """vec_id -> rows of (cluster, distance, inertia of cluster, inertia, digest), in Python integers."""
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
             if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    named = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in whole if i is not None)
    centroids = [v for _, v in named[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in whole:
            members.setdefault(nearest(v)[1], []).append(v)
        for n, vs in members.items():
            centroids[n] = [sum(x) // len(vs) for x in zip(*vs)]
    found = [(i, *nearest(v)) for i, v in whole]
    inertia = {n: sum(d for _, d, m in found if m == n) for _, _, n in found}
    return sorted((str(i), n, d, inertia[n], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                  for i, d, n in found)


def vectors(n, length, seed=4):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(length)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.4) for c in rng.choice(centres)]) for i in range(n)]
    odd = [None, [], [0.0] * (length - 1), [0.0] * (length + 1), [math.nan] * length, [math.inf] * length, [None] * length,
           [0.0] * length, [0.0] * length, [900.0] + [0.0] * (length - 1), [1e-9] * length]
    same = [(7, rows[7][1])] * 30
    return rows + [(n + k, v) for k, v in enumerate(odd)] + same + [(None, rows[3][1])]


@pytest.mark.parametrize("n,k", [(300, 12), (20, 40), (0, 3)])
def test_clusters_equal_plain_version(spark, n, k):
    rows = vectors(n, 8) if n else [(i, [float(i // 4)] * 8) for i in range(12)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(4)
    got = centroid_clusters.cluster_vectors(table, k, rounds=3, length=8).collect()
    assert sorted((str(r.vec_id), *r[1:]) for r in got) == plain_clusters(rows, k, 3, 8)


def test_no_usable_vector(spark):
    table = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<float>")
    got = centroid_clusters.cluster_vectors(table)
    assert got.count() == 0 and got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
