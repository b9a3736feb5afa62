"""A Merkle manifest of a dataset: one root digest for all rows, and for each row the proof that it belongs to it.

Every part of the dataset (a language, say) is a tree of its own, and the parts' roots form
the top tree.  The leaves of a part are cut into aligned blocks, and each block hashes its own
subtree.  Then the blocks climb together: in every round, blocks that stand at the same place
of neighbouring subtrees form a group no larger than the fanout and swap their subtrees' roots, and each of
them hashes the common ancestor for itself.  So every block knows all digests of its way
up once it reaches the top, and nothing has to be passed down.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.llm.columns import broadcast_if_small, read_table
from procura.operators.ordering import materialise, with_global_order

FANOUT = 8
SIBLINGS = "array<struct<before: string, after: string>>"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def record_digest(fields: list[Column]) -> Column:
    """SHA-256 of a record; each value is written behind its length, so no two records read alike."""
    value = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*map(value, fields)).cast("binary"), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]).cast("binary"), 256))


def _levels(leaves: list[str], size: int, most: int) -> list[list[str]]:
    """The digests of a block level by level, ``most`` of them above the leaves; ``size`` counts the whole tree's leaves."""
    levels = [leaves]
    while len(levels) <= most and size > 1:
        below, size = levels[-1], -(-size // FANOUT)
        levels.append([hashlib.sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _block_roots(rows: DataFrame, block_levels: int) -> DataFrame:
    def root(leaves):
        import pyarrow as pa

        first, size, block = (leaves[c][0].as_py() for c in ("tree", "size", "block"))
        digest = _levels(leaves.sort_by("place")["leaf"].to_pylist(), size, block_levels)[-1][0]
        return pa.table({"tree": [first], "size": [size], "block": [block], "node": [digest]})

    columns = rows.select("tree", "size", "block", "place", "leaf")
    return columns.groupBy("tree", "block").applyInArrow(root, "tree long, size long, block long, node string")


def _paths(rows: DataFrame, block_levels: int) -> DataFrame:
    """tree, block, siblings (above the block) and top (the tree's root) of every block of ``rows``."""
    nodes = _block_roots(rows, block_levels).withColumns({"blocks": F.ceil(F.col("size") / FANOUT**block_levels), "siblings": F.array().cast(SIBLINGS)})
    nodes = materialise(nodes)
    most, width = nodes.agg(F.max("blocks")).first()[0] or 0, 1
    while width < most:
        subtree = F.floor(F.col("block") / width)
        inside, members = F.col("block") % width, F.least(F.lit(width), F.col("blocks") - subtree * width)
        # The last subtree may have fewer blocks than its neighbours; they take turns in answering for the missing ones.
        asked = F.explode(F.sequence(inside, F.lit(width - 1).cast("long"), members))
        group = Window.partitionBy("tree", F.floor(F.col("subtree") / FANOUT), "asked")
        met = (
            nodes.withColumns({"subtree": subtree, "inside": inside}).withColumn("asked", asked)
            .withColumn("run", F.array_sort(F.collect_list(F.struct("subtree", "node")).over(group)))
            .where("asked = inside")
        )
        joined = lambda keep: F.array_join(F.transform(F.filter("run", keep), lambda x: x["node"]), "")
        before, after = joined(lambda x: x["subtree"] < F.col("subtree")), joined(lambda x: x["subtree"] > F.col("subtree"))
        climbs = F.col("blocks") > width
        sibling = F.array(F.struct(before.alias("before"), after.alias("after")))
        nodes = met.select(
            "tree", "size", "block", "blocks",
            F.when(climbs, F.sha2(joined(lambda x: F.lit(True)).cast("binary"), 256)).otherwise(F.col("node")).alias("node"),
            F.when(climbs, F.concat("siblings", sibling)).otherwise(F.col("siblings")).alias("siblings"),
        )
        width *= FANOUT
    return materialise(nodes.select("tree", "block", "siblings", F.col("node").alias("top")))


def _proofs(rows: DataFrame, paths: DataFrame, block_levels: int) -> DataFrame:
    """``rows`` with the siblings on the way from each leaf to the end of its block's path, and the columns of ``paths``."""
    added = [c for c in paths.columns if c not in ("tree", "block", "siblings")]

    def prove(leaves, path):
        import numpy as np
        import pyarrow as pa

        leaves = leaves.sort_by("place")
        levels = _levels(leaves["leaf"].to_pylist(), leaves["size"][0].as_py(), block_levels)[:-1]
        above = path["siblings"][0].as_py()
        before, after, place = [], [], []
        for depth, nodes in enumerate(levels):
            place.append(len(before) + np.arange(leaves.num_rows) // FANOUT**depth)
            for i in range(len(nodes)):
                start = i - i % FANOUT
                before.append("".join(nodes[start:i]))
                after.append("".join(nodes[i + 1 : start + FANOUT]))
        for s in above:
            place.append(np.full(leaves.num_rows, len(before)))
            before.append(s["before"])
            after.append(s["after"])
        known = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        order = np.stack(place, axis=1).ravel() if place else np.array([], np.int64)
        ends = np.arange(leaves.num_rows + 1, dtype=np.int32) * len(place)
        leaves = leaves.append_column("siblings", pa.ListArray.from_arrays(ends, known.take(pa.array(order, pa.int64()))))
        for c in added:
            leaves = leaves.append_column(c, pa.array([path[c][0].as_py()] * leaves.num_rows, pa.string()))
        return leaves

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), f"siblings {SIBLINGS}", *(f"{c} string" for c in added)])
    return rows.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block")).applyInArrow(prove, schema)


def _with_blocks(rows: DataFrame, block_levels: int) -> DataFrame:
    return rows.withColumn("block", F.floor(F.col("place") / FANOUT**block_levels))


def manifest(rows: DataFrame, block_levels: int = 4) -> DataFrame:
    """doc_id, leaf, presented, subroot, root and siblings of every row of ``rows``: part, doc_id, leaf and presented.

    ``leaf`` is the row's digest and ``presented`` that of the copy to check; ``folded(presented, siblings)`` is the root if
    both are equal.  Parts and the leaves inside a part stand in ascending order, nulls first; rows with equal ids
    follow their digests, and equal rows each have a leaf.  In every tree, ``FANOUT`` neighbours (the last run may have
    fewer) become the digest of their digests until one is left.  An empty table gives no rows.
    A task hashes blocks of ``FANOUT ** block_levels`` leaves."""
    order = ["part", "doc_id", "leaf", "presented"]
    numbered = with_global_order(rows.select(*order), [F.col(c) for c in order], row_number="number")
    parts = materialise(numbered.groupBy("part").agg(F.min("number").alias("tree"), F.count("*").alias("size")))
    known = broadcast_if_small(parts.withColumnRenamed("part", "own"))
    leaves = _with_blocks(
        numbered.join(known, F.col("part").eqNullSafe(F.col("own")))
        .select("tree", "size", (F.col("number") - F.col("tree")).alias("place"), "doc_id", "leaf", "presented"),
        block_levels,
    )
    paths = _paths(leaves, block_levels)
    subroots = paths.where("block = 0").select(F.col("tree").alias("part_tree"), F.col("top").alias("leaf"))
    tops = with_global_order(subroots, [F.col("part_tree")], row_number="number")
    whole_number = lambda n: F.lit(n).cast("long")
    tops = tops.select(whole_number(0).alias("tree"), whole_number(parts.count()).alias("size"), (F.col("number") - 1).alias("place"), "part_tree", "leaf")
    tops = _with_blocks(tops, block_levels)
    roots = _proofs(tops, _paths(tops, block_levels), block_levels).select(F.col("part_tree").alias("tree"), F.col("siblings").alias("last"), F.col("top").alias("root"))
    whole = paths.join(roots, "tree").select("tree", "block", F.concat("siblings", "last").alias("siblings"), F.col("top").alias("subroot"), "root")
    return _proofs(leaves, whole, block_levels).select("doc_id", "leaf", "presented", "subroot", "root", "siblings")


def checked_documents(docs: DataFrame, presented: dict[str, Column], block_levels: int = 4) -> DataFrame:
    """Every document's place in the manifest, and whether the copy with the columns ``presented`` passes as it.

    Returns doc_id, leaf, subroot, root, proof_sha256 (of all sibling digests, from the leaf up), folded_root and verified."""
    fields = [F.col(c) for c in FIELDS]
    leaves = docs.select(
        F.col("lang").alias("part"), "doc_id", record_digest(fields).alias("leaf"),
        record_digest([presented.get(c, F.col(c)) for c in FIELDS]).alias("presented"),
    )
    proof = F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), "")
    found = manifest(leaves, block_levels).withColumn("folded_root", folded(F.col("presented"), F.col("siblings")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof.cast("binary"), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def tamper_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of the documents table, tried on copies of which about a third have their capitals A to Z lowered."""
    text, chosen = F.col("text"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return checked_documents(read_table(spark, tables_dir, "documents"), {"text": F.when(chosen, lowered).otherwise(text)})
