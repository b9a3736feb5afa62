"""Benchmark passages found by the index against a search of every document for every window."""

from __future__ import annotations

import hashlib
import re

from procura.llm.decontaminate import contamination_report
from tests.llm.texts import SCHEMA, documents, results, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, score double"


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(rows, items, window):
    out = {}
    for doc_id, text in rows:
        doc, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            span = min(window, len(item))
            for i in range(len(item) - span + 1) if item else ():
                for j in range(len(doc) - span + 1):
                    if doc[j : j + span] == item[i : i + span]:
                        hit |= set(range(j, j + span))
                        found.add("" if item_id is None else str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc_id] = (len(doc), len(hit), len(found), digest, bool(hit))
    return out


def test_matches_equal_a_full_search(spark):
    rows = documents(5)
    texts = [t for _, t in rows if t and len(words(t)) > 30]
    items = [(1, " ".join(texts[0].split()[:25])), (2, "new words " + " ".join(texts[1].upper().split()[3:20]) + " and more"),
             (3, "one"), (4, None), (5, " ... "), (6, "never seen words at all"), (7, "two, WORDS"), (10, texts[0]), (10, texts[0]), (None, texts[2])]
    docs = table(spark, [*rows, (9999, "of of of of of " * 9)])
    benchmark = spark.createDataFrame([(i, t, 0.0) for i, t in [*items, (11, "of of of of of of of of of of of of")]], ITEMS)
    for window in (10, 4):
        found = results(contamination_report(docs, benchmark, window))
        want = expected([*rows, (9999, "of of of of of " * 9)], [*items, (11, "of " * 12)], window)
        assert {i: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for i, r in found.items()} == want
        assert sum(w[4] for w in want.values()) > 5


def test_passages_with_changed_or_inserted_words_are_near(spark):
    item = [f"word{i}" for i in range(40)]
    changed = [f"other{i}" if i % 10 == 4 else w for i, w in enumerate(item)]
    inserted = [x for i, w in enumerate(item) for x in ([f"more{i}", w] if i % 9 == 4 else [w])]
    apart = [x for w in item for x in (w, "and", "so", "on")]
    texts = [item, changed, inserted, apart, item[:5] + ["x"] * 30 + item[5:9], item[::-1]]
    docs = table(spark, [(i, " ".join(["start", "of", "text"] * i + t + ["end"])) for i, t in enumerate(texts)])
    found = results(contamination_report(docs, spark.createDataFrame([(7, " ".join(item), 0.0)], ITEMS)))
    assert [found[i]["near_items"] for i in range(6)] == [[], ["7"], ["7"], [], [], []]
    assert [found[i]["contaminated"] for i in range(6)] == [True, False, False, False, False, False]


def test_empty_tables_and_repeated_rows(spark):
    docs = table(spark, [(1, "a b c d e f g h i j k"), (1, "a b c d e f g h i j k")])
    items = spark.createDataFrame([(1, "a b c d e f g h i j", 0.0)], ITEMS)
    assert [r["n_hit"] for r in contamination_report(docs, items).collect()] == [10, 10]
    assert [r["n_hit"] for r in contamination_report(docs, items.limit(0)).collect()] == [0, 0]
    assert contamination_report(spark.createDataFrame([], SCHEMA), items).count() == 0
