"""Clusters against plain Lloyd's rounds in whole numbers."""

import random

from clickcredit.llm import heap_kmeans
from clickcredit.llm.heap_kmeans import cluster_vectors


def nearest(vector, centers):
    return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centers))


def expected(rows, centers, rounds):
    for _ in range(rounds):
        groups = [[] for _ in centers]
        for _, vector in rows:
            groups[nearest(vector, centers)[1]].append(vector)
        centers = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centers)]
    return sorted((i, *reversed(nearest(v, centers))) for i, v in rows), centers


def found(spark, rows, centers, rounds):
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id bigint, vector array<bigint>, cluster int").repartition(3)
    got = cluster_vectors(vectors, centers, rounds)
    return sorted((r.vec_id, r.cluster, r.distance) for r in got.vectors.collect()), got


def test_clusters_match_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(heap_kmeans, "BLOCK", 100)
    rng = random.Random(5)
    for reach, rounds in ((4, 6), (300, 4), (10**8, 3)):
        middles = [[rng.randint(-reach, reach) for _ in range(6)] for _ in range(5)]
        rows = [(i, [x + rng.randint(-2, 2) for x in rng.choice(middles)]) for i in range(700)]
        centers = [v for _, v in rows[:7]] + [rows[0][1], [reach * 9] * 6]
        got, clustering = found(spark, rows, centers, rounds)
        assert (got, clustering.centers) == expected(rows, centers, rounds)
        assert clustering.rescanned[0] == len(rows)


def test_settled_vectors_are_not_scanned_again(spark):
    rng = random.Random(1)
    rows = [(i, [1000 * (i % 4) + rng.randint(-9, 9), rng.randint(-9, 9)]) for i in range(400)]
    _, clustering = found(spark, rows, [[0, 0], [1000, 0], [2000, 0], [3000, 0]], 3)
    assert clustering.rescanned == [400, 0, 0, 0]


def test_odd_vectors(spark):
    rows = [(1, [0, 0]), (1, [0, 0]), (None, [9, 9]), (2, None), (3, [1]), (4, [1, None]), (5, []), (6, [1, 2, 3]), (7, [5, 5])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = cluster_vectors(vectors, [[0, 0], [10, 10]], 0).vectors.collect()
    assert {(r.vec_id, r.cluster, r.distance) for r in got} == {(1, 0, 0), (None, 1, 2), (7, 0, 50)} and len(got) == 4
    assert cluster_vectors(vectors, [], 3).vectors.count() == 0
    assert cluster_vectors(vectors.where("false"), [[0, 0]], 3).centers == [[0, 0]]
