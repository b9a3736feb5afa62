"""Removes multi-line passages that repeat across documents.

The unit of comparison is a pair of neighbouring lines, and every pair of a text
counts, wherever it stands.  Each passage of two or more lines is a chain of such
pairs, so all of its lines are found again whatever surrounds them.  Pairs are
told apart by their SHA-256, which stands for their bytes without moving the text
between machines, and the lines of the later copies are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.columns import document_key, read_table


def _computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that is worked out once per row, even if functions over array elements refer to it again and again."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _with_lines(docs: DataFrame) -> DataFrame:
    """Adds ``lines``, the lines of ``text``; null for a null text."""
    return _computed(docs, "lines", F.split("text", "\n", -1))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each passage of two or more lines kept only where it first occurs.

    Returns all columns of ``docs``, with ``text`` replaced by the lines left, plus ``n_lines`` and ``n_removed``.
    First is the smallest doc_id (rows without one come last), then the earliest line.  A line that repeats without
    a neighbour stays, and so do two neighbouring lines without letters or digits, unless the lines beside them go with them.  A null text stays null with 0 lines; a text whose lines are all copies becomes empty.  Rows
    equal in doc_id and text count as one document and all stay as they are; a passage repeated inside one document
    is removed too, unless it overlaps its first copy."""
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    others = {c: f"column_{i}" for i, c in enumerate(columns) if c not in ("doc_id", "text")}  # free of clashes
    packed = docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(own) for c, own in others.items()], document_key().alias("key"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "no")
    following = F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))
    pairs = (
        _with_lines(packed.select("doc_id", "text", "key"))
        .select("doc_id", "key", F.posexplode(F.transform(following, lambda x, i: F.concat(F.col("lines")[i], F.lit("\n"), x))).alias("no", "passage"))
        .where(F.col("passage").rlike(r"[\p{L}\p{N}]"))  # blank lines and closing braces make no passage
        .select(place.alias("place"), F.unhex(F.sha2(F.col("passage").cast("binary"), 256)).alias("digest"))
    )
    repeated = pairs.groupBy("digest").agg(F.min("place").alias("first"), F.max("place").alias("latest")).where(F.col("first") != F.col("latest"))
    overlaps = (F.col("place.key") == F.col("first.key")) & (F.col("place.no") <= F.col("first.no") + 1)
    gone = (
        pairs.join(repeated.drop("latest"), "digest")
        .where((F.col("place") != F.col("first")) & ~overlaps)
        .groupBy(F.col("place.key").alias("key"))
        .agg(F.collect_set("place.no").alias("gone"))
    )
    joined = _with_lines(packed.join(gone, "key", "left"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.concat("gone", F.transform("gone", lambda i: i + 1)))
    cut = _computed(joined, "left", F.when(F.col("gone").isNotNull(), left))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform("left", lambda i: F.col("lines")[i]), "\n"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size("lines"))
    return cut.select(
        *[text.alias(c) if c == "text" else F.col(others.get(c, c)).alias(c) for c in columns],
        n_lines.cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("lines") - F.size("left")).cast("long").alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table with repeated multi-line passages removed."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))
