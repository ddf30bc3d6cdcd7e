"""Clustering against brute force on small vectors made up for these tests."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from xsmom.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, whole string"


def _brute_force(vectors: dict[int, list[int]], k: int, rounds: int) -> dict[int, tuple]:
    order = sorted(vectors, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())
    centroids = [list(vectors[i]) for i in order[:k]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = {i: nearest(x)[1] for i, x in vectors.items()}
        for n in range(len(centroids)):
            mine = [vectors[i] for i in own if own[i] == n]
            if mine:
                centroids[n] = [sum(c) // len(mine) for c in zip(*mine)]
    found = {i: nearest(x) for i, x in vectors.items()}
    inertia = sum(d for d, _ in found.values())
    part = {n: sum(d for d, m in found.values() if m == n) for n in range(len(centroids))}
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (i, n, d, part[n], inertia, digest[n]) for i, (d, n) in found.items()}


@pytest.mark.parametrize("k, many", [(7, 300), (40, 25), (1, 60)])
def test_clusters_match_brute_force(spark, k, many):
    rnd = np.random.default_rng(k)
    centres = rnd.normal(size=(5, 8))
    vectors = {i: (centres[i % 5] + rnd.normal(size=8) * 0.3).astype("f4").tolist() for i in range(many)}
    vectors |= {1000 + i: vectors[i] for i in range(10)}  # ties
    odd = [(2000, None), (2001, [1.0] * 7), (2002, [1.0] * 7 + [None]), (2003, [1.0] * 7 + [float("nan")]), (2004, [1.0] * 7 + [float("-inf")]), (2005, [])]
    rows = [(i, v, "x", "y") for i, v in [*vectors.items(), *odd]]
    got = clusters.cluster(spark.createDataFrame(rows, SCHEMA).repartition(5), size=8, k=k).collect()
    want = _brute_force({i: [int(np.floor(256 * float(x))) for x in v] for i, v in vectors.items()}, k, 5)
    assert len(got) == len(vectors) and {r.vec_id: tuple(r) for r in got} == want


def test_most_distances_are_not_measured():
    rnd = np.random.default_rng(2)
    centroids = rnd.integers(-20, 20, (40, 16)) + rnd.integers(-200, 200, (40, 1))
    x = centroids[rnd.integers(0, 40, 2000)] + rnd.integers(-5, 5, (2000, 16))
    number, distance, measured = clusters.Centroids(centroids).nearest(x)
    every = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert measured < every.size / 5


def test_empty_repeated_and_too_large_vectors(spark):
    assert clusters.cluster(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(1, [0.5, 1.0], "", ""), (1, [0.5, 1.0], "", ""), (None, [9.0, 9.0], "", "")], SCHEMA)
    got = clusters.cluster(twice, size=2, k=2).collect()
    assert len(got) == 3 and {r.inertia for r in got} == {0}
    with pytest.raises(Exception, match="too large"):
        clusters.cluster(spark.createDataFrame([(1, [1e9, 0.0], "", "")], SCHEMA), size=2).collect()
