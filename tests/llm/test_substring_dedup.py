"""Removed words against looking every window up in all smaller documents."""

from __future__ import annotations

import pytest

from procura.llm.substring_dedup import remove_repeated_passages
from tests.llm.texts import SCHEMA, documents, results, table


def expected(rows, window):
    first, out = {}, {}
    split = {i: (t or "").encode().split() for i, t in rows}
    for i in sorted(split):
        for j in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][j : j + window]), i)
    for i, own in split.items():
        gone = {k for j in range(len(own) - window + 1) if first[tuple(own[j : j + window])] < i for k in range(j, j + window)}
        out[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    return out


@pytest.mark.parametrize("frequent", [200, 2])
def test_removed_words_equal_a_full_search(spark, frequent):
    rows = [*documents(13, 150), (5000, "a b " * 200), (5001, "x a b " + "a b " * 90), (5002, "b a " * 40)]
    found = results(remove_repeated_passages(table(spark, rows), frequent=frequent))
    want = expected(rows, 13)
    assert {i: (r["n_words"], r["n_removed"], r["kept"]) for i, r in found.items()} == want
    assert sum(w[1] > 0 for w in want.values()) > 40


def test_odd_rows(spark):
    long = " ".join(map(str, range(20)))
    docs = table(spark, [(3, long), (3, long), (None, long), (9, "new " + long)])
    assert sorted(((r["doc_id"] or 0), r["n_removed"]) for r in remove_repeated_passages(docs).collect()) == [(0, 20), (3, 0), (3, 0), (9, 20)]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
