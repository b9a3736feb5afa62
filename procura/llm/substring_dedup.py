"""Removes passages of words that an earlier document has, found with an FM-index per shard.

The fragments of a shard are indexed by their Burrows-Wheeler transform, kept as a
wavelet tree of packed bits.  Backward search takes all windows of the shard at once, one
word further to the left in each step, and leaves those that turn out to occur once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.columns import read_table
from procura.llm.passages import Rule, mark_repeats, words


class WaveletTree:
    """Counts of a symbol before a position, from one packed bit row for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, different: int):
        self.levels = []
        for shift in reversed(range(max(1, int(different - 1).bit_length()))):
            bits = (symbols >> shift & 1).astype(bool)
            padded = np.zeros(len(bits) // 64 * 64 + 64, bool)
            padded[: len(bits)] = bits
            packed = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.levels.append((shift, packed, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.start = self._follow(np.arange(different), np.zeros(different, np.int64))

    def _follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, packed, before, zeros in self.levels:
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            at = np.where(symbols >> shift & 1, zeros + ones, at - ones)
        return at

    def count(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._follow(symbols, at) - self.start[symbols]


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` or more symbols that start there."""
    rank, reach = symbols, 1
    while reach < depth:
        after = np.concatenate([rank[reach:], np.zeros(min(reach, len(rank)), rank.dtype)])
        rank, reach = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)[1].ravel(), 2 * reach
    return np.argsort(rank, kind="stable")


def smallest_documents(values: np.ndarray, text: np.ndarray, documents: np.ndarray, window: int) -> np.ndarray:
    """For each unit, the smallest of ``documents`` whose fragment holds the window that starts there."""
    gaps = np.arange(len(values)) + text  # a zero before each fragment keeps windows apart
    symbols = np.zeros(len(values) + len(documents) + 1, np.int64)
    different, ids = np.unique(values, return_inverse=True)
    symbols[gaps + 1] = ids.ravel() + 1
    order = suffix_order(symbols, window)
    tree = WaveletTree(symbols[order - 1], len(different) + 1)
    below = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=len(different) + 1))])

    out = documents[text]
    start = np.flatnonzero(text[: len(text) - window + 1] == text[window - 1 :])
    at = gaps[start] + window
    low, high = below[symbols[at]], below[symbols[at] + 1]
    for _ in range(window - 1):
        several = high - low > 1
        start, at, low, high = start[several], at[several] - 1, low[several], high[several]
        symbol = symbols[at]
        low, high = (below[symbol] + tree.count(symbol, x) for x in (low, high))
    owner = np.full(len(symbols) + 1, np.iinfo(np.int64).max)
    owner[gaps + 1] = documents[text]
    owner = np.append(owner[order], np.iinfo(np.int64).max)
    places, which = np.unique(low, return_inverse=True)
    ends = np.zeros(len(places), np.int64)
    ends[which] = high
    if len(places):
        out[start] = np.minimum.reduceat(owner, np.stack([places, ends], axis=1).ravel())[::2][which]
    return out


def remove_repeated_passages(docs: DataFrame, window: int = 13, frequent: int = 100_000) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the words left, joined by spaces) of each row.

    A word goes if it lies in ``window`` consecutive words that also start in a document with a smaller doc_id.  Words are
    separated by ASCII white space and compared unchanged.  Null and empty texts have no words.  Rows without doc_id
    come last; rows with equal ids do not take words from each other.  Passages found
    amid over ``frequent`` different surroundings are dealt out window by window."""

    def report(rows, data, bounds, units, gone):
        text = data.tobytes()
        edges = np.searchsorted(units.text, np.arange(rows.num_rows + 1))
        kept = [
            b" ".join(np.array(text[a:b].split(), object)[~gone[i:j]].tolist() if gone[i:j].any() else text[a:b].split())
            for a, b, i, j in zip(bounds.tolist(), bounds[1:].tolist(), edges.tolist(), edges[1:].tolist())
        ]
        removed = np.bincount(units.text, gone, rows.num_rows).astype(np.int64)
        return pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(edges)), pa.array(removed), pa.array(kept, pa.binary())], names=["doc_id", "n_words", "n_removed", "kept"])

    found = mark_repeats(docs, Rule(words, window, max(1, window // 3), smallest_documents, frequent), report, "doc_id long, n_words long, n_removed long, kept binary")
    return found.withColumn("kept", F.col("kept").cast("string"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of those left."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
