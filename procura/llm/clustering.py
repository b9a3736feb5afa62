"""Clusters vectors around centroids with exact results, skipping most distances by bounds.

Each vector remembers, for every centroid, a lower bound of their distance and the round
it comes from.  A centroid that has moved since can only have come nearer by the length of
its whole displacement since that round, which the kept history of centroids gives; small
steps back and forth cancel out instead of adding up.  A centroid whose bound, less that
length, is still above the distance to the vector's own centroid can't win; every other one
is measured again.  Vectors and centroids are integers, so distances, means and ties are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.columns import read_table
from procura.session import new_run_dir

#: Squared distances of vectors with larger whole components could overflow 64 bits; such vectors are left out.
LARGEST = 1 << 27
ROUND_ROWS = "vec_id long, vector array<int>, cluster int, distance long, bounds array<float>, seen array<tinyint>"


def whole_vectors(vectors: DataFrame, size: int = 64, scale: int = 64) -> DataFrame:
    """vec_id and ``vector``, the components times ``scale`` rounded down, of all rows with ``size`` usable components."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    whole = F.when((F.size("embedding") == size) & usable, scaled)  # only usable values are made whole
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole.cast("array<int>").alias("vector")).where("vector is not null")


def first_centroids(rows: DataFrame, k: int) -> list[list[int]]:
    """The ``k`` vectors whose ids have the smallest hashes: a choice that is random but always the same."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return [list(r["vector"]) for r in rows.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()]


def _nearest(vectors, history, known=None):
    """Nearest centroid of each vector, its squared distance, and the bounds for the next round.

    ``history`` holds the centroids of every round so far; ``known`` is (cluster, bounds, seen) of the round before."""
    import numpy as np

    now, latest = history[-1], len(history) - 1
    squared = lambda rows, j: ((vectors[rows] - now[j]) ** 2).sum(axis=1)
    lower = lambda distances: np.nextafter(np.sqrt(distances).astype(np.float32), np.float32(0))
    if known is None:
        cluster = np.zeros(len(vectors), np.int32)
        bounds, seen = np.zeros((len(vectors), len(now)), np.float32), np.zeros((len(vectors), len(now)), np.int8)
    else:
        cluster, bounds, seen = (x.copy() for x in known)
    moved = np.sqrt(((history - now) ** 2).sum(axis=2).astype(np.float64))
    own, best = squared(slice(None), cluster), cluster.copy()
    distance, rows = own.copy(), np.arange(len(vectors))
    bounds[rows, cluster], seen[rows, cluster] = lower(own), latest
    radius = np.sqrt(own.astype(np.float64))
    for j in range(len(now)):
        bound = bounds[:, j].astype(np.float64)
        far = bound - moved[seen[:, j], j] > radius + 1e-9 * (bound + radius)
        near = np.flatnonzero(~far & (cluster != j))
        measured = squared(near, j)
        bounds[near, j], seen[near, j] = lower(measured), latest
        better = (measured < distance[near]) | ((measured == distance[near]) & (j < best[near]))
        best[near[better]], distance[near[better]] = j, measured[better]
    return best, distance, bounds, seen


def _assign(rows: DataFrame, history: list[list[list[int]]]) -> DataFrame:
    known = "cluster" in rows.columns

    def assign(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        centroids = np.array(history, np.int64)
        matrix = lambda column: column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        lists = lambda values, kind: pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.array(values.ravel(), kind))
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch["vector"]).astype(np.int64)
            before = (batch["cluster"].to_numpy(), matrix(batch["bounds"]), matrix(batch["seen"])) if known else None
            cluster, distance, bounds, seen = _nearest(vectors, centroids, before)
            columns = [batch["vec_id"], batch["vector"], pa.array(cluster, pa.int32()), pa.array(distance, pa.int64()), lists(bounds, pa.float32()), lists(seen, pa.int8())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "cluster", "distance", "bounds", "seen"])

    return rows.mapInArrow(assign, ROUND_ROWS)


def _means(rows: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid's mean vector, rounded down; a centroid without vectors stays."""
    sums = [F.sum(F.col("vector")[i]).alias(f"sum_{i}") for i in range(len(centroids[0]))]
    moved = list(centroids)
    for cluster, count, *total in rows.groupBy("cluster").agg(F.count("*"), *sums).collect():  # a row per centroid
        moved[cluster] = [x // count for x in total]
    return moved


def clustered(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64) -> DataFrame:
    """vec_id, cluster, distance (squared), the sum of distances over the cluster and over all, and the centroid's SHA-256.

    Needs vec_id and embedding; other columns are ignored.  Components are multiplied by ``scale`` and rounded down.
    Vectors that are null, of another length than ``size``, or hold null, non-finite or huge components are left out.
    Ties go to the centroid with the smaller number.  Repeated rows each count and are each returned; a null id is an
    id like any other, chosen last for a first centroid.  Fewer than ``k`` vectors give as many centroids.  Each round's
    rows are written to the work folder, and the next one reads them there.  ``rounds`` is at most 126."""
    if not 0 <= rounds <= 126:
        raise ValueError("rounds must be from 0 to 126")
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "clusters")
    rows = whole_vectors(vectors, size, scale)
    history = [first_centroids(rows, k)]
    if not history[0]:
        empty = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], empty)
    for number in range(rounds + 1):
        assigned = _assign(rows, history)
        assigned = assigned.select("vec_id", "cluster", "distance") if number == rounds else assigned
        assigned.write.parquet(f"{folder}/round={number}")
        rows = spark.read.parquet(f"{folder}/round={number}")
        if number < rounds:
            history.append(_means(rows, history[-1]))
    inertia = {r["cluster"]: r["inertia"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    facts = [(j, inertia.get(j, 0), sum(inertia.values()), digest(c)) for j, c in enumerate(history[-1])]
    centroids = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(centroids), "cluster").select(  # ``k`` rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table in 16 clusters."""
    return clustered(read_table(spark, tables_dir, "embeddings"))
