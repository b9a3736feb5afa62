"""Finds benchmark passages in training documents with a positional inverted index.

Which benchmark words are rare in the corpus is counted over all documents.  Each
window of an item is looked up by its rarest words only: their postings
(document, position) are shifted by the word's offset in the item, and where the
shifted lists of two words meet, the item may lie in the document at that
alignment.  Such alignments are then compared word by word for exact phrases.
Where shifts differ by a few words, the same postings lead to near matches:
windows with a word changed or some inserted.  Postings of common words are never
stored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.columns import document_key, read_table
from procura.operators.joins import bounded_broadcast
from procura.operators.ordering import materialise

#: What separates words: every ASCII character that is neither a letter nor a digit.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


#: Words that may lie between those of a near match, and of how many words in a window one may be missing.
SLACK, ONE_IN = 2, 10


def _words(text: Column) -> Column:
    """The words of a text in order, with A-Z in lower case."""
    spaced = F.translate(text, SEPARATORS + string.ascii_uppercase, " " * len(SEPARATORS) + string.ascii_lowercase)
    return F.array_remove(F.split(spaced, " "), "")


def _items(benchmark: DataFrame, window: int) -> DataFrame:
    """item: its id as text (empty for null), words, and the length of its windows; items without words are left out."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), _words(F.col("text")).alias("words")
    )
    return (
        items.where(F.size("words") > 0)
        .distinct()
        .withColumn("span", F.least(F.size("words"), F.lit(window)))
        .withColumn("item_key", F.xxhash64("item", "words"))
    )


def _missing(span: Column) -> Column:
    """How many words of a window a near match may lack."""
    return F.floor(span / ONE_IN).cast("int")


def _rarest_terms(items: DataFrame, counts: DataFrame, least: int) -> DataFrame:
    """The offsets of each window's rarest words, ``least`` of them even where a near match lacks some; windows with more
    words that no document has than it may lack are left out."""
    terms = items.select("item_key", "span", F.size("words").alias("n"), F.posexplode("words").alias("off", "term"))
    counted = terms.join(counts, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    first = F.greatest(F.col("off") - F.col("span") + 1, F.lit(0))
    last = F.least(F.col("off"), F.col("n") - F.col("span"))
    windows = counted.withColumn("start", F.explode(F.sequence(first, last))).groupBy("item_key", "start", "span").agg(
        F.array_sort(F.collect_list(F.struct("count", "term", "off"))).alias("counted")
    )
    found = windows.where(F.col("counted")[_missing(F.col("span"))]["count"] > 0)
    chosen = found.select("item_key", "span", F.explode(F.slice("counted", 1, _missing(F.col("span")) + least)).alias("r"))
    return chosen.select("item_key", F.col("r.term").alias("term"), F.col("r.off").alias("off"), F.least("span", F.lit(least)).alias("need")).distinct()


def phrase_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, rarest: int = 2) -> DataFrame:
    """One row per document row: ``doc_id``, ``row`` (the row itself), ``n_words``, ``matches``, the places where benchmark windows occur, and ``near``.

    A match is (item, start, span): words start to start + span - 1 of the document are ``span`` consecutive words of
    the item.  ``near`` has the items of which a window occurs with one word in ten missing or changed at most, and each
    other word within a few words of its place; exact windows of two or more words are among them.  Texts are compared with A-Z in lower case.  Items of fewer than ``window`` words are one window.
    A null or empty text has no words and no matches; an item without words is ignored; an item without id is
    reported under an empty id.  Repeated rows each get their result."""
    items = materialise(_items(benchmark, window))
    vocabulary = bounded_broadcast(items.select(F.explode("words").alias("term")).distinct())
    keyed = docs.select("doc_id", "text", document_key().alias("key"), F.struct(*docs.columns).alias("row"))

    found = keyed.select(F.explode(_words(F.col("text"))).alias("term"))
    counts = found.join(vocabulary, "term").groupBy("term").count()
    chosen = bounded_broadcast(materialise(_rarest_terms(items, counts, rarest)))

    postings = keyed.select("key", F.posexplode(_words(F.col("text"))).alias("pos", "term"))
    # Shifts that differ by SLACK at most share one of two overlapping ranges of 2 * width shifts.
    width = SLACK + 1
    shift = F.col("pos") - F.col("off")
    lower = (F.floor(shift / width) * width).cast("int")
    places = F.array(*[F.struct(F.lit(near).alias("near"), at.alias("shift")) for near, at in ((False, shift), (True, lower), (True, lower - width))])
    aligned = (
        postings.join(chosen, "term")
        .select("key", "item_key", "off", "need", F.explode(places).alias("place"))
        .groupBy("key", "item_key", "place")
        .agg(F.count(F.lit(1)).alias("n"), F.max("need").alias("need"), F.min("off").alias("low"), F.max("off").alias("high"))
        .where(F.when(F.col("place.near"), F.col("low") < F.col("high")).otherwise(F.col("n") >= F.col("need")))
    )
    candidates = (
        aligned.join(bounded_broadcast(items), "item_key")
        .groupBy("key")
        .agg(F.collect_list(F.struct("item", "words", "span", "place.shift", "place.near")).alias("candidates"))
    )
    joined = keyed.join(candidates, "key", "left").select(
        "doc_id", "row", "candidates",
        F.explode(F.array(_words(F.col("text")))).alias("doc_words"),  # split once per row, also where a filter moves below
    )

    def occurring(c: Column) -> Column:
        first = F.greatest(-c["shift"], F.lit(0))
        last = F.least(F.size(c["words"]), F.size("doc_words") - c["shift"]) - c["span"]
        same = F.filter(
            F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>")),
            lambda i: F.slice(c["words"], i + 1, c["span"]) == F.slice(F.col("doc_words"), i + c["shift"] + 1, c["span"]),
        )
        return F.transform(same, lambda i: F.struct(c["item"].alias("item"), (i + c["shift"]).alias("start"), c["span"].alias("span")))

    def nearly(c: Column) -> Column:
        # Whether each word of the item lies in the range of shifts; then whether a window has enough of them.
        start = lambda j: F.greatest(j + c["shift"], F.lit(0))
        length = lambda j: F.greatest(j + c["shift"] + 2 * width - start(j), F.lit(0))
        there = F.transform(c["words"], lambda w, j: F.array_contains(F.slice("doc_words", start(j) + 1, length(j)), w).cast("int"))
        enough = c["span"] - _missing(c["span"])
        return F.exists(  # an array of one, so that ``there`` is worked out once
            F.array(there),
            lambda t: F.exists(
                F.sequence(F.lit(1), F.size(t) - c["span"] + 1),
                lambda i: F.aggregate(F.slice(t, i, c["span"]), F.lit(0), lambda n, x: n + x) >= enough,
            ),
        )

    of_kind = lambda near: F.filter("candidates", lambda c: c["near"] == near)
    none = F.array().cast("array<struct<item:string,start:int,span:int>>")
    return joined.select(
        "doc_id", "row",
        F.greatest(F.size("doc_words"), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(F.flatten(F.transform(of_kind(False), occurring)), none).alias("matches"),
        F.coalesce(F.array_distinct(F.transform(F.filter(of_kind(True), nearly), lambda c: c["item"])), F.array().cast("array<string>")).alias("near"),
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document row: its words, how many lie in a benchmark window, and which items those windows come from.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (SHA-256 of the sorted item ids, comma-joined),
    contaminated (n_hit > 0), items (the sorted ids), near_items (sorted ids of items that occur only with changes) and
    row (the row itself)."""
    found = phrase_matches(docs, benchmark, window)
    covered = F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["span"] - 1))))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return found.select("doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), items.alias("items"), "near", "row").select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
        F.array_sort(F.array_except("near", "items")).alias("near_items"),
        "row",
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contamination report of the documents table against the benchmark table."""
    return contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("row")
