"""Clusters against plain rounds that measure every distance."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from procura.llm.clustering import _nearest, clustered

SCHEMA = "vec_id long, embedding array<float>, cluster int, distance string"


def plain(rows, k, rounds, size, scale):
    """(vec_id, cluster, distance) of each usable vector, and the last centroids."""
    kept = []
    for i, v, *_ in rows:
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v):
            kept.append((i, [math.floor(scale * x) for x in v]))
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for n in range(rounds + 1):
        found = [(i, v, *min((away(v, c), j) for j, c in enumerate(centroids))) for i, v in kept]
        for j in range(len(centroids) if n < rounds else 0):
            if own := [v for _, v, _, cluster in found if cluster == j]:
                centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, j, d) for i, _, d, j in found], centroids


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_same_clusters_as_plain_rounds(spark, rounds):
    rng = random.Random(rounds)
    middles = [[rng.uniform(-1, 1) for _ in range(5)] for _ in range(9)]
    vectors = [[round((x + rng.gauss(0, 0.2)) * 8) / 8 for x in rng.choice(middles)] for _ in range(700)]  # a coarse grid: many ties
    rows = [(i, v, 3, "x") for i, v in enumerate(vectors)]
    rows += [rows[5], rows[5], (None, vectors[0], 1, None), (9000, None, 0, ""), (9001, [1.0] * 4, 0, ""), (9002, [1.0] * 4 + [None], 0, "")]
    rows += [(9003, [1.0] * 4 + [math.nan], 0, ""), (9004, [math.inf] * 5, 0, ""), (9005, [], 0, "")]
    expected, centroids = plain(rows, 7, rounds, 5, 8)
    found = clustered(spark.createDataFrame(rows, SCHEMA).repartition(5), k=7, rounds=rounds, size=5, scale=8).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted(((r["vec_id"], r["cluster"], r["distance"]) for r in found), key=key) == sorted(expected, key=key)
    for r in found:
        assert r["inertia"] == sum(d for _, _, d in expected)
        assert r["cluster_inertia"] == sum(d for _, j, d in expected if j == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_bounds_spare_distances():
    import numpy as np

    rng = np.random.default_rng(3)
    middles = rng.integers(-60, 60, (8, 6))
    vectors = middles[rng.integers(0, 8, 500)] + rng.integers(-3, 4, (500, 6))
    first = middles.astype(np.int64)
    cluster, _, bounds, seen = _nearest(vectors, first[None])
    again, _, _, seen = _nearest(vectors, np.stack([first, first + 1]), (cluster, bounds, seen))
    assert (again == cluster).all()
    assert (seen == 1).mean() < 0.2  # only a vector's own centroid, and a few others, are measured again


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5], 0, ""), (2, None, 0, "")], SCHEMA)
    assert [tuple(r)[:3] for r in clustered(table, size=2).collect()] == [(1, 0, 0)]
    assert clustered(table.limit(0), size=2).count() == 0
