import hashlib
import math

import numpy as np
import pytest

from raterlink.llm.centroids import cluster_vectors, nearest_centroids


def by_hand(vectors, clusters, rounds, dims, scale=64, seed=1):
    """Clusters in plain Python integers, all distances measured."""
    kept = [
        (i, [math.floor(scale * x) for x in v])
        for i, v in vectors
        if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    ]
    draw = sorted(kept, key=lambda row: hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest())
    centroids = [v for _, v in draw[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [
            [sum(x) // len(members[n]) for x in zip(*members[n], strict=True)] if n in members else c
            for n, c in enumerate(centroids)
        ]
    found = {i: nearest(v) for i, v in kept}
    inertia = {}
    for distance, n in found.values():
        inertia[n] = inertia.get(n, 0) + distance
    return {
        i: (n, d, inertia[n], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
        for i, (d, n) in found.items()
    }


@pytest.mark.parametrize("spread", [0, 1, 5, 400, 10**6])
def test_the_search_finds_what_measuring_all_distances_finds(spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (500, 8))
    centroids = np.concatenate([vectors[:20], vectors[:3], rng.integers(-spread, spread + 1, (20, 8))])
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    number, distance = nearest_centroids(vectors, centroids)
    assert (number == distances.argmin(axis=1)).all()
    assert (distance == distances.min(axis=1)).all()


def odd_vectors():
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(i % 5, 1, 4)]) for i in range(200)]
    same = [(1000 + i, [0.5, -0.25, 0.0, 1.0]) for i in range(100)]
    odd = [(1, None), (2, []), (3, [1.0]), (4, [1.0] * 5), (5, [None, 1.0, 1.0, 1.0]), (6, [float("nan")] * 4),
           (7, [float("-inf"), 0.0, 0.0, 0.0])]
    return rows + same + [(2000 + i, v) for i, v in odd]


@pytest.mark.parametrize("clusters", [1, 6, 500])
def test_clusters_equal_those_by_hand(spark, clusters):
    rows = odd_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumnRenamed("vec_id", "id")
    found = cluster_vectors(table.repartition(7), clusters, 3, 4, id_column="id").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == by_hand(rows, clusters, 3, 4)


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    rows = [(None, [1.0, 2.0]), (7, [1.0, 2.0]), (7, [1.0, 2.0]), (7, [5.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert cluster_vectors(table, 2, 3, 2).count() == 4
    assert cluster_vectors(table.limit(0), 2, 3, 2).count() == 0
