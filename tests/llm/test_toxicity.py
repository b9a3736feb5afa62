"""Toxicity scores learned from part of the labels and judged on the rest."""

from __future__ import annotations

import random

from procura.llm.toxicity import toxicity_scores
from tests.llm.texts import SCHEMA, table

LABELS = "doc_id long, quality int, toxic int"


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(4)
    mild = ["".join(rng.choices("aeioubcdfg", k=5)) for _ in range(200)]
    rude = ["zorgh", "vrakk", "plimf"]  # invented insults
    rows, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        words = [rng.choice(mild) for _ in range(rng.randint(10, 60))]
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), f"you {rng.choice(rude)}!")
        rows.append((i, " ".join(words)))
        labels.append((i, 1, int(toxic)))
    docs = table(spark, [*rows, (1000, None), (1001, "")])
    found = toxicity_scores(docs, spark.createDataFrame([*labels, (5, 0, None), (2000, 1, 1)], LABELS)).collect()
    assert len(found) == 602 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found)
    judged = [(r["predicted"], int(r["doc_id"] % 4 == 0)) for r in found if r["held_out"] and r["doc_id"] < 600]
    assert len(judged) > 80 and sum(a == b for a, b in judged) / len(judged) > 0.95


def test_without_labels_or_rows(spark):
    docs, none = table(spark, [(1, "a"), (2, None)]), spark.createDataFrame([], LABELS)
    assert {r["score"] for r in toxicity_scores(docs, none).collect()} == {0.0}
    assert toxicity_scores(spark.createDataFrame([], SCHEMA), none).count() == 0


def test_training_rows_spread_over_many_mostly_empty_tasks(spark):
    rows = [(i, "you zorgh!" if i % 4 == 0 else "a mild text") for i in range(40)]  # invented insult
    docs = table(spark, [*rows, (3, "a mild text")]).repartition(150)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(40)], LABELS)
    found = toxicity_scores(docs, labels).collect()
    assert len(found) == 41 and len({r["score"] for r in found if r["doc_id"] == 3}) == 1
