"""Centroid clusters against a plain computation, on vectors that the tests build."""

import hashlib

import numpy as np
import pytest

from tablewise.llm import clustering

VECTORS = "vec_id long, vector array<long>, cluster string, codes int"


def plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    centroids = [vectors[i] for i in sorted(vectors, key=lambda i: sha(f"1:{i}"))[:k]]
    distance = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (distance(v, centroids[c]), c))
    for _ in range(rounds):
        members = {}
        for v in vectors.values():
            members.setdefault(nearest(v), []).append(v)
        centroids = [[sum(x) // len(members[c]) for x in zip(*members[c])] if c in members else old for c, old in enumerate(centroids)]
    own = {i: (c := nearest(v), distance(v, centroids[c])) for i, v in vectors.items()}
    total = {c: sum(d for x, d in own.values() if x == c) for c in range(k)}
    return {i: (c, d, total[c], sum(total.values()), centroids[c], sha(",".join(map(str, centroids[c])))) for i, (c, d) in own.items()}


@pytest.mark.parametrize("size", [1, 5, 8])
def test_clusters_equal_a_plain_computation(spark, size):
    rng = np.random.default_rng(size)
    # Few distinct values give ties and repeated vectors; some vectors are very long.
    vectors = {i: [int(x) for x in rng.integers(-3, 4, size)] for i in range(-5, 500)}
    vectors |= {i: [int(x) for x in rng.integers(-10**8, 10**8, size)] for i in range(500, 510)}
    rows = spark.createDataFrame([(i, v, "c", None) for i, v in vectors.items()], VECTORS).repartition(5)
    found = clustering.cluster_vectors(rows, k=7, rounds=3)
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == plain_clusters(vectors, 7, 3)


def test_fewer_vectors_than_clusters(spark):
    rows = spark.createDataFrame([(1, [2, 3], None, 1), (1, [2, 3], None, 1), (2, [4, 4], None, 1)], VECTORS)
    assert sorted((r.vec_id, r.distance) for r in clustering.cluster_vectors(rows, k=16, rounds=2).collect()) == [(1, 0), (1, 0), (2, 0)]
    assert clustering.cluster_vectors(spark.createDataFrame([], VECTORS), k=16, rounds=2).isEmpty()


def test_a_dictionary_is_lossless():
    block = np.random.default_rng(1).integers(-2, 3, (200, 3))
    found, codes = clustering.dictionary(block)
    assert (found[codes] == block).all() and len(found) == len(np.unique(block, axis=0))
