"""The n-gram model against counting in Python, and as a probability distribution."""

from __future__ import annotations

import math
import os
import time
import zlib
from collections import Counter, defaultdict

import pytest

from procura.llm.language_model import _discounts, fit, held_out, score
from procura.session import new_run_dir
from tests.llm.texts import SCHEMA, documents, results, table


def tokens(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w.decode() for w in lower.encode().split()] + ["</end>"]


class Model:
    def __init__(self, texts, order):
        self.words, self.order = Counter(w for t in texts for w in tokens(t)), order
        counts = Counter(g for t in texts for g in self.grams(t))
        self.counts, self.follow = {order: counts}, defaultdict(list)
        for k in range(order, 1, -1):
            self.counts[k - 1] = Counter(g[1:] for g in self.counts[k])
            for g, n in self.counts[k].items():
                self.follow[g[:-1]].append(n)
        self.discounts = {k: _discounts(*(sum(n == x for n in c.values()) for x in (1, 2, 3, 4))) for k, c in self.counts.items()}

    def grams(self, text):
        own = ["<start>"] * (self.order - 1) + tokens(text)
        return [tuple(own[i : i + self.order]) for i in range(len(own) - self.order + 1)]

    def chance(self, *gram):
        k, d = len(gram), self.discounts[len(gram)]
        n = self.counts[k][gram]
        if k == 1:
            free = sum(d[min(x, 3)] for x in self.counts[1].values())
            return (n - d[min(n, 3)] + free / (len(self.words) + 1)) / len(self.counts[2])
        if gram[:-1] not in self.follow:
            return self.chance(*gram[1:])
        after = self.follow[gram[:-1]]
        return (n - d[min(n, 3)] + sum(d[min(x, 3)] for x in after) * self.chance(*gram[1:])) / sum(after)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_counting_in_python(spark, order):
    rows = documents(11, 120)
    kept = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 7 == 2}
    model = Model([t for i, t in rows if i not in kept], order)
    docs = table(spark, rows)
    found = results(score(docs, fit(docs.where(~held_out()), new_run_dir(spark, "model"), order)))
    n, v = sum(model.words.values()), len(model.words)
    for doc_id, text in rows:
        own, r = tokens(text), found[doc_id]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in model.words for w in own), n)
        assert math.isclose(r["base_score"], sum(math.log10((model.words[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert math.isclose(r["score"], sum(math.log10(model.chance(*g)) for g in model.grams(text)), rel_tol=1e-9)
    for before in (model.grams("")[0][:-1], model.grams(rows[20][1])[order][:-1], ("never seen",) * (order - 1)):
        assert math.isclose(sum(model.chance(*before, w) for w in [*model.words, "unknown"]), 1, rel_tol=1e-9)


def test_nothing_to_learn_from(spark):
    docs = table(spark, [(1, "a b"), (2, None)])
    found = results(score(docs, fit(docs.limit(0), new_run_dir(spark, "model"))))
    assert found[1]["n_tokens"] == 3 and found[2]["n_tokens"] == 1 and found[1]["score"] == found[1]["base_score"] == 0
    assert score(spark.createDataFrame([], SCHEMA), fit(docs, new_run_dir(spark, "model"))).count() == 0


def test_counting_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for top in disk.localDirs() for _, _, names in os.walk(top.getPath()) for name in names if name.startswith("shuffle_")}
    docs, before = table(spark, documents(12, 120)), shuffled()
    fit(docs, new_run_dir(spark, "model"))
    for _ in range(20):  # files are removed in the background
        if left := shuffled() - before:
            time.sleep(0.5)
    assert not left
