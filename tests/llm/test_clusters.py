"""Centroid clustering against a plain in-memory version."""

import hashlib
import math
import random

import pytest

from rentbook.llm.clusters import clustered


def plain(rows, count, rounds, width):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:count]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        near = [nearest(v)[1] for _, v in kept]
        for n in set(near):
            members = [v for (_, v), m in zip(kept, near) if m == n]
            centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = {n: sum(d for _, d, m in found if m == n) for n in range(len(centroids))}
    return sorted((i, n, d, centroids[n], inertia[n], sum(inertia.values())) for i, d, n in found)


def odd_vectors():
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.0, 0.0, 2.0]) + rng.gauss(0, 0.3) for _ in range(3)]) for i in range(150)]
    return rows + rows[:4] + [(7, [0.5, 0.5, 0.5]), (900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]),
                              (904, [math.nan, 0.0, 0.0]), (905, [math.inf, 0.0, 0.0]), (906, [0.0, 0.0, 0.0]),
                              (907, [-0.001, 0.001, 5.0])]


@pytest.mark.parametrize("count,rounds", [(6, 5), (1, 1), (400, 2)])
def test_matches_plain_version(spark, count, rounds):
    rows = odd_vectors()
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    got = clustered(df.repartition(5), count, rounds, width=3).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid, r.cluster_inertia, r.inertia)
                  for r in got) == plain(rows, count, rounds, 3)


def test_empty_and_extreme_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert clustered(spark.createDataFrame([], schema), width=3).count() == 0
    far = spark.createDataFrame([(None, [3e38, 0.0, 0.0]), (1, [-3e38, 0.0, 0.0])], schema)
    assert [r.distance for r in clustered(far, 1, 0, width=3).collect()].count(0) == 1
