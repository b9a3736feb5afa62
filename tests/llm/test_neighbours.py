"""Nearest neighbours against comparing every query with every vector."""

from __future__ import annotations

import numpy as np

from procura.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_recall_scores_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 1500)
    random = np.random.default_rng(1)
    vectors = random.normal(size=(4000, 24)).astype(np.float32)
    vectors[100:140] = vectors[100]  # one vector many times: ties go to the smaller id
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5001, [0.0] * 24, 0), (5050, [float("nan")] * 24, 0), (5100, [None] * 24, 0), (5150, [1.0, 2.0], 0), (None, rows[0][1], 0)]
    table = spark.createDataFrame([*rows, *odd], SCHEMA)
    found = {}
    for r in neighbours.nearest(table.where("vec_id % 50 = 0"), table).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    assert set(found) == set(range(0, 4000, 50))
    for query, near in found.items():
        scores = unit @ unit[query]
        scores[query] = -2
        assert [r for r, _, _ in sorted(near)] == [1, 2, 3, 4, 5]
        assert all(abs(scores[i] - s) < 1e-12 for _, i, s in near)
        hits += len({i for _, i, _ in near} & set(np.argsort(-scores, kind="stable")[:5].tolist()))
    assert hits / (5 * len(found)) >= 0.9
    assert [i for _, i, _ in sorted(found[100])] == [101, 102, 103, 104, 105]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 0), (3, [1.0, 1.0], 0), (4, [0.0, 2.0], 0)], SCHEMA)
    assert [(r["rank"], r["vec_id"]) for r in neighbours.nearest(table.where("vec_id = 0"), table).orderBy("rank").collect()] == [(1, 3), (2, 4)]
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_larger_tables_are_searched_in_smaller_part():
    random, visited = np.random.default_rng(5), []
    for size in (1_000, 8_000, 32_000):
        vectors = random.normal(size=(size, 64))
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        seen = neighbours.candidates(vectors[:100], vectors, int(size * neighbours.share_to_visit(size)))
        scores = vectors[:100] @ vectors.T
        scores[np.arange(100), np.arange(100)] = -2
        best = np.argpartition(-scores, 5)[:, :5]
        assert np.take_along_axis(seen, best, axis=1).mean() >= 0.9
        visited.append(seen.mean())
    assert visited[0] > 1.3 * visited[1] > 1.3 * 1.2 * visited[2]
