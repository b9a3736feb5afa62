"""Scores documents for toxicity with gradient-boosted trees over a few dense features.

The lexicon is learned from labelled documents: words, and beginnings of words for
inflected forms, that toxic documents use far more often.  Features are how dense
these terms are, how near they stand to words that address the reader, and the rates of
capitals, punctuation and obfuscated spellings.  Three separate parts of the
training rows teach the lexicon, the trees and the isotonic calibration, so none of them is
judged on what it has learned from.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.columns import read_table
from procura.operators.ordering import materialise

FOLDS = 5
#: The model is fitted on at most this many labelled rows, taken in the order of a hash of their ids.
TRAINING_ROWS = 20_000
LEXICON_TERMS = 5_000
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours u ur du dich dir dein deine ihr euch tu toi te ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
)
#: Signs that stand for letters in obfuscated spellings.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
TOKEN = re.compile(r"[^\W_](?:[\w@$!*'.-]*[^\W_])?")
ODD_SPELLING = re.compile(r"[^\W\d_][\d@$!*.]+[^\W\d_]")
NO_CAPITALS = re.compile(r"[^A-Z]+")
FEATURES = ("lexicon", "strongest", "hits", "hit_share", "second_person", "near_second_person", "capitals", "punctuation", "obfuscated", "length")


def _terms(word: str) -> list[str]:
    """A word and its beginnings, marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in (4, 5, 6) if len(word) > n)]


def _plain(token: str) -> str:
    token = token.lower()
    return token if token.isalpha() else re.sub(r"[\W\d_]", "", token.translate(LOOKALIKES))


class _Features:
    def __init__(self, lexicon: dict[str, float]):
        self.lexicon, self.known = lexicon, {}

    def weight(self, token: str) -> tuple[float, bool]:
        """The weight of its heaviest term, and whether it addresses the reader."""
        if (found := self.known.get(token)) is None:
            word = _plain(token)
            found = max((self.lexicon.get(t, 0.0) for t in _terms(word)), default=0.0), word in SECOND_PERSON
            if len(self.known) >= 200_000:
                self.known.clear()
            self.known[token] = found
        return found

    def of(self, text: str) -> list[float]:
        tokens = TOKEN.findall(text)
        n, total, strongest, hits, you = max(len(tokens), 1), 0.0, 0.0, [], []
        for i, token in enumerate(tokens):
            weight, second = self.weight(token)
            if weight:
                total, strongest = total + weight, max(strongest, weight)
                hits.append(i)
            if second:
                you.append(i)
        reach = {j for i in you for j in range(i - 3, i + 4)}
        size = max(len(text), 1)
        odd = len(ODD_SPELLING.findall(text))
        capitals = len(NO_CAPITALS.sub("", text))
        marks = sum(map(text.count, "!?*%&$"))
        return [
            total / n, strongest, float(len(hits)), len(hits) / n, len(you) / n, sum(i in reach for i in hits) / n,
            capitals / size, marks / size, odd / n, math.log1p(n),
        ]


def held_out(doc_id: str = "doc_id", folds: int = FOLDS) -> Column:
    """Whether a document belongs to the rows no label is learned from; rows without id do."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(True))


def _training_rows(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    order = F.xxhash64(F.col("doc_id").cast("string"))
    chosen = (
        labels.where(F.col("toxic").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).cast("double").alias("label"))
        .orderBy(order, "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    joined = texts.join(F.broadcast(chosen), "doc_id")  # at most ``rows`` rows of two numbers
    part = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("part")), F.lit(10))
    return materialise(joined.withColumn("part", part))


def _lexicon(sample: DataFrame) -> dict[str, float]:
    """Terms and the logarithm of how much likelier toxic documents are to hold them; only terms over 4 times as likely."""

    def count(frames: Iterator) -> Iterator:
        import pandas as pd

        toxic, clean = Counter(), Counter()
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"]):
                (toxic if label else clean).update({t for w in set(TOKEN.findall(text)) for t in _terms(_plain(w))})
        terms = list(toxic | clean)
        if terms:  # a task without rows has none
            yield pd.DataFrame({"term": terms, "toxic": [toxic[t] for t in terms], "clean": [clean[t] for t in terms]})

    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    counts = sample.select("text", "label").mapInPandas(count, "term string, toxic long, clean long")
    odds = F.log((F.col("toxic") + 0.1) / (size.get(1.0, 0) + 1)) - F.log((F.col("clean") + 0.1) / (size.get(0.0, 0) + 1))
    best = (
        counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= 2) & (F.col("term") != ""))
        .select("term", odds.alias("weight"), (odds * F.sqrt("toxic")).alias("value"))
        .where(F.col("weight") > math.log(4))
        .orderBy(F.desc("value"), "term")
        .limit(LEXICON_TERMS)
    )
    return {r["term"]: r["weight"] for r in best.collect()}


def _with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def features(batches: Iterator) -> Iterator:
        import pandas as pd

        made = _Features(shared.value)
        for texts in batches:
            yield pd.Series([made.of(t or "") for t in texts])

    udf = F.pandas_udf(features, "array<double>", F.PandasUDFType.SCALAR_ITER)
    return docs.withColumn("features", array_to_vector(udf("text")))


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on) of every row of ``docs``, and the row itself as ``row``.

    Learns from ``labels`` (doc_id, toxic 0/1) outside the held-out fold: crc32 of the id as text, modulo 5, is 0.
    A document labelled both ways counts as toxic, null labels are ignored.  Null texts count as empty and get a score
    like any other.  If the training rows lack one of the two classes, every score is the share of toxic rows (0 if none)."""
    sample = _training_rows(docs, labels, training_rows)
    out = docs.select("doc_id", "text", held_out().alias("held_out"), F.struct(*docs.columns).alias("row"))
    shares = {r["part"]: r["toxic"] for r in sample.groupBy((F.col("part") >= 5).alias("part")).agg(F.avg("label").alias("toxic")).collect()}
    if len(shares) < 2 or not all(0 < x < 1 for x in shares.values()):
        share = sample.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        return out.select("doc_id", "held_out", F.lit(float(share)).alias("score"), F.lit(int(share >= 0.5)).alias("predicted"), "row")

    lexicon = _lexicon(sample.where("part < 5"))
    known = materialise(_with_features(sample.where("part >= 5"), lexicon).select("features", "label", "part").coalesce(8))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7, featuresCol="features", labelCol="label").fit(known.where("part < 8"))
    raw = vector_to_array("probability")[1]
    steps = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(
        trees.transform(known).withColumn("raw", raw).select("raw", "label", "part").where("part >= 8")
    )
    scored = steps.transform(trees.transform(_with_features(out, lexicon)).withColumn("raw", raw))
    # A hundredth of the trees' own probability keeps the order of documents on one calibration step.
    score = F.least(F.greatest(0.99 * F.col("calibrated") + 0.01 * F.col("raw"), F.lit(0.0)), F.lit(1.0))
    return scored.select("doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "row")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels table."""
    scores = toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scores.drop("row")
