"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.operators.ordering import materialise


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """Links every node's neighbours (``v`` of rows ``u``, ``v``) to the smallest of them and itself."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return edges.join(smallest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (columns a, b of one integer type).

    Alternates two steps until nothing changes: link each node's larger neighbours to its smallest neighbour, then
    its smaller ones.  The graph becomes a star around each component's smallest node after a number of rounds that
    grows with the logarithm of its size.  Null ends are ignored; a table without links has no components."""
    # ``links`` may be costly, so they are computed once; the rounds end in a shuffle, whose files are read again.
    edges = materialise(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = edges.union(edges.select("v", "u"))
        large = _linked_to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _linked_to_smallest(large)
        edges = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u != v").distinct().checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
