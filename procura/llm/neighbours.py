"""Approximate nearest neighbours by cosine, with multi-probe p-stable hashing.

Vectors are dealt into shards.  In each shard several hash tables file the vectors
by their projections on random normal directions, cut into steps.  A query visits the
buckets of each table in the order of how far its own projections lie from them, the
likeliest to hold neighbours first, and the candidates of all tables are ranked by
their exact cosine.  The best of every shard are merged.

The more vectors there are, the closer the nearest ones lie and the sooner they are
met, so the share of rows that a query visits falls as the table grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from procura.llm.columns import read_table

SHARD_ROWS = 16_384
QUERY_ROWS = 4_096
PROBED_TOGETHER = 64
TABLES, DIRECTIONS, STEP = 8, 10, 1.5


def share_to_visit(rows: int) -> float:
    """Share of the rows that each hash table is searched for; on random vectors, the hardest to tell apart, it finds over nine in ten neighbours."""
    return min(1.0, 0.12 * (max(rows, 1) / 2000) ** -0.25)


def _usable(vector: Column) -> Column:
    """Not null, all components finite, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def candidates(queries, vectors, least: int):
    """Which of ``vectors`` each query meets when it searches every table for ``least`` rows or more; all have length one."""
    import numpy as np

    seen, least = np.zeros((len(queries), len(vectors)), bool), min(least, len(vectors))
    random = np.random.default_rng(0)
    for _ in range(TABLES):
        directions, offsets = random.normal(size=(queries.shape[1], DIRECTIONS)), random.random(DIRECTIONS)
        buckets, places = np.floor(vectors @ directions / STEP + offsets), queries @ directions / STEP + offsets
        steps = [np.arange(low, high + 1) for low, high in zip(buckets.min(axis=0), buckets.max(axis=0))]
        within = np.vstack([bucket == step[:, None] for bucket, step in zip(buckets.T, steps)]).astype(np.float32)
        away = [np.maximum(np.abs(step + 0.5 - place[:, None]) - 0.5, 0) ** 2 for place, step in zip(places.T, steps)]
        away = np.hstack(away).astype(np.float32)  # squared distance of each query from each step of each direction
        for start in range(0, len(queries), PROBED_TOGETHER):
            block = slice(start, start + PROBED_TOGETHER)
            distance = away[block] @ within  # of the query from each vector's bucket
            seen[block] |= distance <= np.partition(distance, least - 1, axis=1)[:, least - 1 : least]
    return seen


def _search(queries, rows, k: int, visited: float):
    """(query_id, vec_id, score) of the best ``k`` candidates of each query among ``rows``; all vectors have one size."""
    import numpy as np

    def read(table):
        return table["id"].to_numpy(), np.stack(table["vector"].to_numpy(zero_copy_only=False)).astype(np.float64)

    (query_ids, wanted), (ids, vectors) = read(queries), read(rows)
    lengths = np.linalg.norm(vectors, axis=1)
    least = max(int(np.ceil(visited * len(ids))), k + 1)
    seen = candidates(wanted / np.linalg.norm(wanted, axis=1)[:, None], vectors / lengths[:, None], least)
    found = []
    for i, query in enumerate(query_ids):
        near = np.flatnonzero(seen[i] & (ids != query))
        if len(near) > k:  # a fast product leaves few; these are scored alike, wherever they stand, so that ties are ties
            rough = vectors[near] @ wanted[i] / lengths[near]
            near = near[rough >= np.partition(rough, -k)[-k] - 1e-9 * np.linalg.norm(wanted[i])]
        scores = (vectors[near] * wanted[i]).sum(axis=1) / (lengths[near] * np.linalg.norm(wanted[i]))
        best = np.lexsort((ids[near], -scores))[:k]
        found.append((np.full(len(best), query), ids[near][best], scores[best]))
    return [np.concatenate(x) for x in zip(*found)]


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, visited: float | None = None) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (cosine) of the ``k`` nearest found for each query, nearest first.

    Both tables have vec_id and embedding.  Every table of a shard visits buckets until it has seen the share
    ``visited`` of the shard's rows, by default the one that ``share_to_visit`` gives for the whole table.  Rows with the query's own id are no candidates; ties go to the smaller id.
    Vectors that are null, zero or have null or non-finite components are left out, as are rows without id; vectors of
    another length than the query's are never its neighbours.  Fewer candidates than ``k`` give fewer rows."""
    read = lambda df: df.where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    queries, vectors = read(queries), read(vectors)
    rows = vectors.count()
    blocks, shards = -(-queries.count() // QUERY_ROWS), -(-rows // SHARD_ROWS)
    share = share_to_visit(rows) if visited is None else visited
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(n, 1))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    length = F.size("vector").alias("length")
    asked = queries.select("id", "vector", length, place(blocks).alias("block"), every(shards).alias("shard"))
    filed = vectors.select("id", "vector", length, place(shards).alias("shard"), every(blocks).alias("block"))

    def search(queries, rows):
        import pyarrow as pa

        names = ["query_id", "vec_id", "score"]
        if not queries.num_rows or not rows.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        return pa.table(_search(queries, rows, k, share), names)

    cell = ["length", "block", "shard"]
    found = asked.groupBy(*cell).cogroup(filed.groupBy(*cell)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth row of the embeddings table."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors.where("vec_id % 50 = 0"), vectors)
