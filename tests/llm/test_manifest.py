"""The manifest against a tree built in one piece."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from procura.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, tree int"


def digest(*values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def tree(nodes):
    """The root, and for every leaf the run's other nodes on each level."""
    siblings, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(place):
            start = i // 8 * 8
            siblings[leaf] += nodes[start:i] + nodes[i + 1 : start + 8]
        nodes, place = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in place]
    return nodes[0], siblings


def leaf(row, lower=False):
    doc_id, text, lang, source, n_chars, *_ = row
    if lower and text is not None:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def expected(rows):
    parts = {}
    for row in rows:
        parts.setdefault(row[2], []).append(row)
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    for part in order:
        parts[part].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = {p: tree([leaf(r) for r in parts[p]]) for p in order}
    root, tops = tree([trees[p][0] for p in order])
    return sorted(
        (leaf(row), trees[p][0], root, digest(*trees[p][1][i], *tops[k]))
        for k, p in enumerate(order) for i, row in enumerate(parts[p])
    )


@pytest.mark.parametrize("levels", [1, 2, 4])  # small blocks make many rounds of exchange
def test_same_digests_as_one_tree(spark, levels):
    rng = random.Random(levels)
    sizes = {"en": 700, "de": 65, "fr": 64, "Ü": 9, "": 8, "es": 1, None: 2, **{f"x{i}": 1 for i in range(6)}}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rng.shuffle(langs)
    texts = [None, "", "Ab:1-", "été É", "B" * 200_000, "a\u0000b"]
    rows = [(i, texts[i] if i < len(texts) else f"Text {i}", lang, rng.choice(["s", None]), rng.choice([3, None]), "x", 1) for i, lang in enumerate(langs)]
    rows += [rows[7], rows[7], (None, "No id", "en", "s", 5, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    changed = F.col("doc_id") % 3 == 0
    found = manifest.checked_documents(docs, {"text": F.when(changed, F.translate("text", "ABT", "abt")).otherwise(F.col("text"))}, levels).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found) == expected(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        same = r["doc_id"] is None or r["doc_id"] % 3 != 0 or not set(texts[r["doc_id"]] or "") & set("ABT")
        assert r["verified"] == same == (r["folded_root"] == r["root"])


def test_one_row_and_none(spark):
    row = (1, "A", None, None, None, "", 0)
    docs = spark.createDataFrame([row], SCHEMA)
    (found,) = manifest.checked_documents(docs, {}).collect()
    assert found["leaf"] == found["subroot"] == found["root"] == leaf(row) and found["verified"] and found["proof_sha256"] == digest()
    assert manifest.checked_documents(docs.limit(0), {}).count() == 0
