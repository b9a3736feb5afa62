"""SimHash groups against comparing every pair of documents."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from procura.llm.components import connected_components
from procura.llm.simhash import CELL, close_links, keep_one_of_each_group, near_duplicates
from tests.llm.texts import SCHEMA, documents, results, table


def fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    """Smallest id reachable from each id."""
    best = {i: i for i in prints}
    while True:
        new = {i: min(best[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= radius) for i in prints}
        if new == best:
            return best
        best = new


def test_groups_equal_all_pairs(spark):
    rows = documents()
    prints = {i: fingerprint(t) for i, t in rows}
    expected = groups(prints, 4)
    found = results(near_duplicates(table(spark, rows)))
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(rows)


def test_links_connect_what_is_within_the_radius():
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(300):
        changed = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            changed ^= 1 << bit
        prints.append(changed)
    prints = sorted(set(prints))
    links = close_links(np.zeros(len(prints), np.int64), np.array(prints, np.uint64).view(np.int64), 4)
    parent = {p: p for p in prints}
    for a, b in links:
        a, b = a % 2**64, b % 2**64
        assert (a ^ b).bit_count() <= 4
        old, new = parent[a], parent[b]
        parent = {k: new if v == old else v for k, v in parent.items()}
    expected = groups({p: p for p in prints}, 4)
    assert len(set(parent.values())) == len(set(expected.values()))


def test_buckets_over_one_cell_are_dealt_out_and_stay_connected(spark):
    from procura.llm.simhash import _close_prints

    chain = [i ^ i >> 1 for i in range(3 * CELL)]  # each differs from the next in one bit
    prints = spark.createDataFrame([(p,) for p in chain], "print long")
    found = connected_components(_close_prints(prints, 4))
    assert found.where("component = 0").count() == len(chain)


def test_one_document_of_each_group_stays(spark):
    rows = documents()
    expected = groups({i: fingerprint(t) for i, t in rows}, 4)
    docs = table(spark, rows + rows[:5])
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    one, other, third = (" ".join(f"{w}{i}" for i in range(40)) for w in ("ab", "cd", "ef"))
    docs = table(spark, [(1, one), (2, one), (2, other), (3, third), (3, third.upper()), (4, other)])
    kept = sorted((r["doc_id"], r["text"].lower()) for r in keep_one_of_each_group(docs).collect())
    assert kept == [(1, one), (2, other), (3, third)]


def test_empty_table_and_rows_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (4, "a b c d e")], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates(docs).collect()} == {4}
