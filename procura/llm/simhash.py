"""Groups documents whose SimHash fingerprints differ in few bits.

Fingerprints are compared bit by bit for many pairs at a time: bit plane b of a
block holds bit b of all its fingerprints, as one long integer.  Shifting a plane
by j rows and comparing it with itself gives that bit's difference for every pair
of rows at distance j; carry-save adders sum the differences, and a block is left as
soon as all its pairs exceed the radius.

Which fingerprints meet follows from the radius: cut 64 bits into radius + 2 pieces
and two fingerprints within the radius agree in at least two pieces, so each
fingerprint is filed under every pair of its pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.columns import document_key, read_table
from procura.llm.components import connected_components
from procura.operators.ordering import materialise

#: Fingerprints of a bucket that one task compares with as many others; larger buckets are dealt out in such squares.
CELL = 1024


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``key`` (tells rows of one id apart) and ``print`` (64 bits as a long) of each row.

    Words are separated by ASCII white space, with A-Z in lower case.  Each run of ``shingle_words`` words, joined by
    spaces, is hashed (XXH64, seed 42); a bit is set if it is set in over half of the hashes.  A text of fewer words is
    one shingle; null, empty and blank texts have the fingerprint 0."""

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from xxhash import xxh64_intdigest

        def fingerprint(text: bytes | None) -> int:
            words = (text or b"").lower().split()
            if not words:
                return 0
            joined = b" ".join(words)
            ends = list(accumulate(len(w) + 1 for w in words))
            spans = zip([0, *ends], ends[min(shingle_words, len(words)) - 1 :])
            hashes = np.array([xxh64_intdigest(joined[a : b - 1], 42) for a, b in spans], ">u8")
            ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
            return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)

        for batch in batches:
            prints = [fingerprint(t.as_py()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(prints, pa.int64())], names=["doc_id", "key", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", document_key().alias("key"), F.col("text").cast("binary")]
    return docs.select(*columns).mapInArrow(run, f"doc_id {kind}, key long, print long")


def _bit_planes(prints) -> list[int]:
    import numpy as np

    bits = np.unpackbits(prints.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)
    return [int.from_bytes(np.packbits(column, bitorder="little").tobytes(), "little") for column in bits.T]


def _within(planes: list[int], shift: int, pairs: int, radius: int) -> int:
    """Those of ``pairs`` (bit i: rows i and i + shift) that differ in at most ``radius`` planes."""
    size = radius.bit_length()
    start = (1 << size) - 1 - radius  # so that the counter overflows when the radius is exceeded
    counter = [pairs if start >> k & 1 else 0 for k in range(size)]
    for first in range(0, len(planes), 3):
        a, b, c = ([(p ^ p >> shift) & pairs for p in planes[first : first + 3]] + [0, 0])[:3]
        one_of_three, two_of_three = a ^ b ^ c, a & b | c & (a ^ b)
        for k, carry in ((0, one_of_three), (1, two_of_three)):
            while carry and k < size:
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
                k += 1
            pairs &= ~carry
        if not pairs:
            break
    return pairs


def close_links(groups, prints, radius: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of each group that are within the radius, directly or through others.

    ``groups`` and ``prints`` are arrays of equal length, sorted by group."""
    import numpy as np

    planes, labels, links = _bit_planes(prints), np.arange(len(prints)), []
    for shift in range(1, len(prints)):
        same = groups[:-shift] == groups[shift:]
        if not same.any():
            break
        found = _within(planes, shift, int.from_bytes(np.packbits(same, bitorder="little").tobytes(), "little"), radius)
        if not found:
            continue
        rows = np.flatnonzero(np.unpackbits(np.frombuffer(found.to_bytes(len(prints) // 8 + 1, "little"), np.uint8), bitorder="little"))
        for i in rows[labels[rows] != labels[rows + shift]].tolist():
            if labels[i] != labels[i + shift]:
                labels[labels == labels[i + shift]] = labels[i]
                links.append((int(prints[i]), int(prints[i + shift])))
    return links


def _close_prints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``prints`` within the radius of each other."""
    edges = [64 * k // (radius + 2) for k in range(radius + 3)]
    pieces = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(pieces, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    filed = prints.select("print", F.explode(keys).alias("bucket"))
    sizes = filed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / CELL).cast("int").alias("parts"), F.count(F.lit(1)).alias("n"))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    cells = (
        filed.join(sizes.where("n > 1"), "bucket")
        .select("bucket", "print", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "print")
    )

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        def linked(groups, prints):
            a, b = zip(*found) if (found := close_links(groups, prints, radius)) else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        groups = rows = np.empty(0, np.int64)
        for batch in batches:
            groups = np.concatenate([groups, batch.column(0).to_numpy()])
            rows = np.concatenate([rows, batch.column(1).to_numpy()])
            whole = np.searchsorted(groups == groups[-1], True) if len(groups) else 0  # the last cell may go on
            yield linked(groups[:whole], rows[:whole])
            groups, rows = groups[whole:], rows[whole:]
        yield linked(groups, rows)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def _groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Fingerprint of each row and ``first``, the id and key of the first row that links lead to."""
    made = materialise(fingerprints(docs, shingle_words))
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "key"))
    first = made.groupBy("print").agg(F.min(named).alias("first"))
    linked = connected_components(_close_prints(first.select("print"), radius))
    members = first.join(linked, first["print"] == linked["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first").alias("first"))
    return made.join(members.drop("first").join(smallest, "component").select("print", "first"), "print")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row of ``docs``.

    Fingerprints that differ in at most ``radius`` bits are linked; component_id is the smallest doc_id that links
    lead to, the row's own included.  Documents without words share the fingerprint 0 and are linked like any other.
    Repeated rows each get their result; rows without doc_id take part, but never name a component."""
    return _groups(docs, shingle_words, radius).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest doc_id stays, with all its columns.

    Rows equal in doc_id and text count as one; rows without doc_id stay.  An id may repeat with other texts: each
    of its rows is judged by its own group, and one of them stays if all are in one group."""
    own = F.struct("doc_id", "key")
    gone = _groups(docs, shingle_words, radius).where(F.col("doc_id").isNotNull() & (own != F.col("first"))).select(
        F.col("doc_id").alias("gone_id"), F.col("key").alias("gone_key")
    )
    same = (docs["doc_id"] == gone["gone_id"]) & (document_key() == gone["gone_key"])
    return docs.join(gone.distinct(), same, "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
