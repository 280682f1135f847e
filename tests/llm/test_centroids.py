"""Clusters around centroids against plain Python, on vectors made up for these tests."""

import hashlib
import math
import random

from casefunnel.llm.centroids import LARGEST, cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string, vector int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in vectors], SCHEMA)


def plain_clusters(vectors, clusters, rounds):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    centroids = [whole[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = {k: [] for k in range(clusters)}
        for v in whole.values():
            own[nearest(v)[1]].append(v)
        centroids = [[sum(c) // len(c) for c in zip(*own[k])] if own[k] else centroids[k] for k in own]
    found = {i: nearest(v) for i, v in whole.items()}
    return {i: (k, distance, centroids[k]) for i, (distance, k) in found.items()}


def test_matches_plain_python(spark):
    draw = random.Random(8)
    vectors = [(i, [draw.choice([-1, 0, 1]) + draw.random() / 2 for _ in range(3)]) for i in range(300)]
    vectors += [(300 + i, vectors[5][1]) for i in range(40)]
    for rounds in (0, 1, 10):
        found = cluster_vectors(table(spark, vectors), clusters=6, rounds=rounds, dimensions=3).collect()
        wanted = plain_clusters(vectors, 6, rounds)
        assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in found} == wanted
        assert {r.inertia for r in found} == {sum(distance for _, distance, _ in wanted.values())}
        for row in found:
            assert row.cluster_inertia == sum(r.distance for r in found if r.cluster == row.cluster)


def test_odd_vectors(spark):
    good = [(1, [1.0, 0.0]), (2, [-1.0, 0.5]), (2, [-1.0, 0.5]), (None, [1.0, 0.1]), (7, [1e300, -1e300])]
    bad = [(3, None), (4, []), (5, [1.0]), (6, [None, 1.0]), (8, [float("nan"), 1.0]), (9, [float("inf"), 1.0])]
    found = cluster_vectors(table(spark, good + bad), clusters=8, dimensions=2).collect()
    assert sorted((r.vec_id for r in found), key=str) == [1, 2, 2, 7, None]
    assert [r.centroid for r in found if r.vec_id == 7] == [[LARGEST, -LARGEST]]
    assert all(r.distance == 0 for r in found)
    assert cluster_vectors(table(spark, bad), dimensions=2).count() == 0
