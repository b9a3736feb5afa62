"""Scores texts with an interpolated, modified Kneser-Ney n-gram model of the corpus.

Spark counts the word sequences (grams) of one length after the other, pairs first, so that
only one length is shuffled at a time.  Grams with the same first two words meet
in one shard, which also sums up what follows those words; each shard is written as
arrays sorted by hash.  Workers map those files into memory and look the grams of many
texts up at once by binary search, so a worker holds only the pages it touches.

Between tasks, grams travel as sorted and compressed columns of word numbers.  Frequent
words have the same small numbers everywhere; which words those are is estimated from
a share of the texts and bears on the size of the data alone.

The folder of the arrays must be one that every worker can open as a file, such as a
shared mount.
"""

from __future__ import annotations

import os
import pickle
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.columns import read_table
from procura.llm.words import byte_values, find_words, lower_ascii, mixed, pieces, prefix_sums, span_hashes
from procura.session import new_run_dir

#: Stand for the start and the end of a text.
START, END = np.uint64(1), np.uint64(2)
FOLDS, HELD_OUT = 7, 2
#: Of each beginning of a longer gram: how often another word follows, how many different ones do, and how many follow
#: once and twice.  What follows is counted as grams of its length are.
FOLLOWERS = ["followed", "after", "once", "twice"]
#: Of each word: how often it occurs, after how many different words, and what follows it.
WORD_SUMS = ["total", "before", *FOLLOWERS]
#: How many words are numbered alike everywhere, and the share of texts they are taken from.
COMMON_WORDS, COMMON_SHARE = 1 << 19, 0.2
#: Grams of three and more words are counted in so many parts, one after the other, so that less is shuffled at once.
PARTS = 2
#: Grams that a task gathers before it sums them up or looks them up; this bounds its memory.
GATHERED = 600_000
#: Files of each kind that a worker process keeps open at most.
OPEN_FILES = 250
#: Removes the files of a query's shuffles when the query has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept from the counts; rows without id are."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(True))


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of the texts end to end, each text closed by END, and the text of each."""
    starts, ends, text = find_words(data, bounds)
    hashes = span_hashes(prefix_sums(byte_values(lower_ascii(data))), starts, ends)
    last = np.searchsorted(text, np.arange(len(bounds) - 1), "right")
    return np.insert(hashes, last, END), np.insert(text, last, np.arange(len(last)))


def _grams(tokens: np.ndarray, texts: np.ndarray, order: int, start: int) -> list[np.ndarray]:
    """Grams of ``order`` words, one for each token that it ends in, as one array for each place in the gram.

    Each text is preceded by as many ``start`` as its first gram needs."""
    grams = [tokens]
    for back in range(1, order):
        earlier = np.full_like(tokens, start)
        earlier[back:] = np.where(texts[back:] == texts[:-back], tokens[:-back], earlier[back:])
        grams.insert(0, earlier)
    return grams


def _gathered(parts: Iterator) -> Iterator:
    """Lists of parts that hold GATHERED rows or a little more together; the first array of a part tells its size."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= GATHERED:
            yield held
            held, size = [], 0
    if held:
        yield held


def _texts(batches: Iterator) -> Iterator:
    """doc_id of many texts at a time, their tokens, and the text of each."""
    import pyarrow as pa

    for parts in _gathered((*_tokens(data, bounds), rows.column(0)) for rows, data, bounds in pieces(batches)):
        tokens, texts, ids = zip(*parts)
        done = np.cumsum([0, *map(len, ids)])
        yield pa.chunked_array(ids).combine_chunks(), np.concatenate(tokens), np.concatenate([t + d for t, d in zip(texts, done)])


def _joined(parts: list) -> list[np.ndarray]:
    """Columns of all parts end to end."""
    return [np.concatenate(x) for x in zip(*parts)]


def _key(gram: list[np.ndarray]) -> np.ndarray:
    """Key of a gram: a word's hash, or a mix of all words.  Its first 16 bits, which choose the shard, depend on the first
    two words alone."""
    if len(gram) == 1:
        return gram[0]
    key = pair = mixed(mixed(gram[0] * np.uint64(3)) ^ gram[1])
    for word in gram[2:]:
        key = mixed(key * np.uint64(3) ^ mixed(word))
    return (pair >> np.uint64(48) << np.uint64(48)) | (key & np.uint64((1 << 48) - 1))


def _merged(columns: list[np.ndarray], sums: list[np.ndarray]):
    """The different rows of ``columns``, which hold whole numbers from 0, in order, and each column of sums added up by row."""
    if not len(columns[0]):
        return columns, sums
    key = columns[0].astype(np.int64)
    for c in columns[1:]:
        size = int(c.max()) + 1
        if (int(key.max()) + 1) * size >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * size + c
    order = np.argsort(key)
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    return [c[order[first]] for c in columns], [np.add.reduceat(v[order], first, dtype=np.int64) for v in sums]


def _changes(columns: list[np.ndarray]) -> np.ndarray:
    """Where a row of sorted ``columns`` differs from the one before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _least(values: np.ndarray) -> np.ndarray:
    """Whole numbers in as few bytes as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _squeezed(column: np.ndarray) -> tuple[str, bytes]:
    """Type and compressed bytes of whole numbers from 0, all first bytes before all second ones and so on."""
    import pyarrow as pa

    least = _least(column)
    return least.dtype.str, pa.compress(least.view(np.uint8).reshape(len(least), -1).T.tobytes(), codec="zstd", asbytes=True)


def _restored(column: tuple[str, bytes], size: int) -> np.ndarray:
    import pyarrow as pa

    kind = np.dtype(column[0])
    data = pa.decompress(column[1], size * kind.itemsize, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(-1, size).T).view(kind).ravel()


class _Numbers:
    """Numbers of words: common ones have their place in ``common``, others follow in the order of their hashes."""

    def __init__(self, common: np.ndarray):
        self.common, self.by_hash = common, np.argsort(common)
        self.sorted = common[self.by_hash]

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of hashed words, and the hash of each number."""
        words, places = np.unique(words, return_inverse=True)
        at = np.minimum(np.searchsorted(self.sorted, words), len(self.sorted) - 1)
        number, rare = self.by_hash[at], self.sorted[at] != words
        number[rare] = len(self.common) + np.arange(rare.sum())
        return number.astype(np.int32)[places], np.concatenate([self.common, words[rare]])

    def packed(self, columns: list[np.ndarray], hashes: np.ndarray, sums: list[np.ndarray], shards: int, words: int) -> Iterator:
        """A record batch of shard and packed rows of word numbers, each different row once.  The first ``words`` columns
        choose the shard."""
        import pyarrow as pa

        columns, sums = _merged(columns, sums)
        shard = _shard(_key([hashes[c] for c in columns[:words]]), shards)
        order = np.argsort(shard.astype(np.uint16), kind="stable")
        columns, sums, shard = [c[order] for c in columns], [v[order] for v in sums], shard[order]
        edges, packs = [*_changes([shard]).tolist(), len(shard)], []
        for a, b in zip(edges, edges[1:]):
            own = [c[a:b] for c in columns]
            rare = np.unique(np.concatenate([c[c >= len(self.common)] for c in own]))
            own = [np.where(c < len(self.common), c, len(self.common) + np.searchsorted(rare, c)) for c in own]
            own[0] = np.diff(own[0], prepend=0)
            packs.append(pickle.dumps((b - a, hashes[rare], [_squeezed(c) for c in own], [_squeezed(v[a:b]) for v in sums]), 5))
        yield pa.RecordBatch.from_arrays([pa.array(shard[edges[:-1]], pa.int32()), pa.array(packs, pa.binary())], names=["shard", "pack"])

    def merged(self, packs: list[tuple]):
        """Rows of all packs in order, their sums, and the hash of each number."""
        rare, places = np.unique(np.concatenate([p[1] for p in packs]), return_inverse=True)
        number, parts, done = np.concatenate([np.arange(len(self.common)), len(self.common) + places]).astype(np.int32), [], 0
        for size, own, columns, sums in packs:
            columns = [_restored(c, size).astype(np.int64) for c in columns]
            columns[0] = np.cumsum(columns[0])
            parts.append(([number[np.where(c < len(self.common), c, c + done)] for c in columns], [_restored(v, size) for v in sums]))
            done += len(own)
        return *_merged(*(_joined(x) for x in zip(*parts))), np.concatenate([self.common, rare])


def _by_shard(batches: Iterator) -> Iterator:
    """(shard, its packs) from batches sorted by shard."""
    held, last = [], None
    for batch in batches:
        for shard, pack in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if held and shard != last:
                yield last, held
                held = []
            last = shard
            held.append(pickle.loads(pack))
    if held:
        yield last, held


def _write_arrays(path: str, keys: np.ndarray, sums: list[np.ndarray], shards: int, whole: bool = False) -> None:
    """Saves the keys of one shard in order and their sums.  Of a key, the bits that all keys of the shard share are left
    out, and unless ``whole`` all but 48 of the others.  Most keys share their sums with many others, so each different
    row of sums is kept once and keys have its number.

    Written under another name first: a task that is run again, or twice at once, leaves whole files."""
    order = np.argsort(keys)
    high, low = _halves(keys[order], shards, whole)
    rows = np.stack([v.astype(np.int64) for v in sums], axis=1)[order]
    mix = np.zeros(len(keys), np.uint64)
    for v in rows.T:
        mix = mixed(mix * np.uint64(3) ^ v.astype(np.uint64))
    _, first, number = np.unique(mix, return_index=True, return_inverse=True)
    number = _least(number)
    with open(own := f"{path}.{os.getpid()}-{os.urandom(4).hex()}", "wb") as f:
        for part in (np.array([len(keys), len(first), number.itemsize]), rows[first], high, low, number):
            f.write(part.tobytes())
    os.replace(own, path)


def _halves(keys: np.ndarray, shards: int, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """The first 32 bits of each key after those of its shard, and the next 32 or, unless ``whole``, 16."""
    rest = keys << np.uint64(shards.bit_length() - 1)
    return (rest >> np.uint64(32)).astype(np.uint32), rest.astype(np.uint32) if whole else (rest >> np.uint64(16)).astype(np.uint16)


class _Arrays:
    """Keys of all shards of one kind, mapped into memory when needed, and what ``use`` makes of their rows of sums."""

    def __init__(self, path: str, sums: int, shards: int, use: Callable[[np.ndarray], np.ndarray], whole: bool = False):
        self.path, self.sums, self.shards, self.use, self.whole = path, sums, shards, use, whole
        self.arrays = lru_cache(OPEN_FILES)(self._mapped)

    def _mapped(self, shard: int) -> tuple[np.ndarray, ...] | None:
        """Both parts of the keys, the number of each one's sums, and the sums as used; None if the shard has no keys."""
        if not os.path.exists(path := f"{self.path}-{shard}"):
            return None
        data = np.memmap(path, np.uint8, "r").view(np.ndarray)
        size, different, width = data[:24].view(np.int64).tolist()
        low = 4 if self.whole else 2
        a, b, c, d = np.cumsum([24, 8 * self.sums * different, 4 * size, low * size]).tolist()
        return data[b:c].view(np.uint32), data[c:d].view(f"u{low}"), data[d:].view(f"u{width}"), self.use(data[a:b].view(np.int64).reshape(-1, self.sums))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """A column for each of ``keys``, which are in order; absent ones have sums of 0."""
        out = np.repeat(self.use(np.zeros((1, self.sums), np.int64)), len(keys), axis=0)
        high, low = _halves(keys, self.shards, self.whole)
        edges = np.searchsorted(_shard(keys, self.shards), np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(edges)).tolist():
            if arrays := self.arrays(shard):
                there, rest, number, sums = arrays
                wanted = np.arange(edges[shard], edges[shard + 1])
                at = np.searchsorted(there, high[wanted])
                while len(wanted):  # a few keys share their first part
                    alike = at < len(there)
                    alike[alike] = there[at[alike]] == high[wanted[alike]]
                    wanted, at = wanted[alike], at[alike]
                    hit = rest[at] == low[wanted]
                    out[wanted[hit]] = sums[number[at[hit]]]
                    wanted, at = wanted[~hit], at[~hit] + 1
        return out.T


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard by the highest bits; ``shards`` is a power of two up to 1 << 16."""
    return (keys >> np.uint64(48) >> np.uint64(17 - shards.bit_length())).astype(np.int32)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries inside leave no shuffle files behind."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)


def _counts(n: np.ndarray, total: np.ndarray) -> list[int]:
    """How many grams have a count of 1 to 4, how many have any, and how often they occur together."""
    return [*((n == k).sum() for k in (1, 2, 3, 4)), (n > 0).sum(), total.sum()]


def _discounts(n1: float, n2: float, n3: float, n4: float) -> list[float]:
    """What is taken from counts of 0, 1, 2 and more, estimated from how many counts are 1, 2, 3 and 4."""
    if not (n1 and n2 and n3 and n4):
        return [0.0, 0.5, 0.75, 0.75]  # too few counts to estimate from
    y = n1 / (n1 + 2 * n2)
    return [0.0, *(min(max(k - (k + 1) * y * b / a, 0.1), k) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))]


def _common_words(docs: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words in a share of the texts, the most frequent first."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for _, tokens, _ in _texts(batches):
            words, n = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    words = docs.sample(COMMON_SHARE, seed=0).select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "word long, n long")
    most = words.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()["word"].to_numpy()
    most = most.view(np.uint64)
    return np.concatenate([[START, END], most[(most != START) & (most != END)]])


def fit(docs: DataFrame, folder: str, order: int = 3) -> dict:
    """Counts the grams of up to ``order`` words of ``docs`` and writes the model's arrays to ``folder``; returns what else
    scoring needs."""
    if order < 2:
        raise ValueError(f"order must be 2 or more, not {order}")
    spark, folder = docs.sparkSession, re.sub("^file:/*", "/", folder)
    if "://" in folder:
        raise ValueError(f"the model's folder must be one that workers can open as a file, not {folder}")
    shards = 1 << min(16, (2 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length())
    os.makedirs(folder, exist_ok=True)
    with _shuffles_removed(spark):
        common = spark.sparkContext.broadcast(_common_words(docs))

    def count(length: int, part: int, parts: int):
        """Grams of ``length`` words in one of ``parts``, each with the word before it unless they are the longest."""

        def run(batches: Iterator) -> Iterator:
            numbers = _Numbers(common.value)
            for _, tokens, texts in _texts(batches):
                own = _shard(_key(_grams(tokens, texts, length, START)[:2]), shards) % parts == part
                tokens, hashes = numbers.of(tokens)
                grams = [c[own] for c in _grams(tokens, texts, order, 0)]  # START is number 0
                columns = grams[-length:] + ([] if length == order else [grams[-length - 1]])
                yield from numbers.packed(columns, hashes, [np.ones(len(columns[0]), np.uint8)], shards, 2)

        return run

    def learn(length: int):
        """Writes the arrays of grams of ``length`` words.  Sends on the numbers of grams with a count of 1 to 4, of all, and
        at length 1 of tokens, and at length 2 what pairs say of their words."""

        def run(batches: Iterator) -> Iterator:
            import pyarrow as pa

            known, counted = _Numbers(common.value), np.zeros((order, 6), np.int64)

            def write(shard: int, packs: list[tuple]) -> list[list[np.ndarray]]:
                """Returns what pairs say of their words, in as few bytes as it needs."""
                columns, sums, hashes = known.merged(packs)
                if length == 1:
                    n = sums[1]
                    _write_arrays(f"{folder}/words-{shard}", hashes[columns[0]], sums, shards, whole=True)
                    counted[0] += _counts(n, sums[0])
                    return []
                first = _changes(columns[:length])
                columns, total = [c[first] for c in columns[:length]], np.add.reduceat(sums[0], first)
                n = total if length == order else np.diff(first, append=len(sums[0]))
                gram, start = [hashes[c] for c in columns], _changes(columns[:-1])
                counted[length - 1] += _counts(n, total)
                _write_arrays(f"{folder}/grams{length}-{shard}", _key(gram), [n], shards)
                followers = [_least(np.add.reduceat(v, start, dtype=np.int64)) for v in (n, n > 0, n == 1, n == 2)]
                before = [w[start] for w in gram[:-1]]
                if length > 2:
                    _write_arrays(f"{folder}/before{length}-{shard}", _key(before), followers, shards)
                    return []
                none = np.zeros(len(n), np.uint8)
                return [[gram[1], _least(total), none + np.uint8(1), none, none, none, none], [before[0], none[: len(start)], none[: len(start)], *followers]]

            def words() -> Iterator:
                for shard, packs in _by_shard(batches):
                    for earlier in (p for p in packs if isinstance(p, np.ndarray)):
                        counted[:] += earlier
                    if packs := [p for p in packs if isinstance(p, tuple)]:
                        yield from write(shard, packs)

            for parts in _gathered(words()):
                word, *sums = _joined(parts)
                word, hashes = known.of(word)
                yield from known.packed([word], hashes, sums, shards, 1)
            yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([pickle.dumps(counted, 5)], pa.binary())], names=["shard", "pack"])

        return run

    numbers = np.zeros((order, 6), np.int64)
    with _shuffles_removed(spark):
        # Words are summed up from all pairs at once, so these come whole, while there are no other arrays yet.
        for length, part, parts in [(2, 0, 1), *((k, part, PARTS) for k in range(3, order + 1) for part in range(PARTS))]:
            packs = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(count(length, part, parts), "shard int, pack binary")
            for own in [length] if length > 2 else [2, 1]:
                packs = packs.repartition("shard").sortWithinPartitions("shard").mapInArrow(learn(own), "shard int, pack binary")
            for _, counted in packs.collect():  # a few numbers from each task
                numbers += pickle.loads(counted)
    common.destroy()
    return {"folder": folder, "shards": shards, "order": order, "numbers": numbers.tolist()}


def score(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, n_tokens (one end each included), n_known (tokens seen in training), train_tokens, base_score and score.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of single words with one added to each
    count.  Null and empty texts consist of their end."""
    folder, shards, order, numbers = (model[k] for k in ("folder", "shards", "order", "numbers"))
    total, words, different = numbers[0][5], numbers[0][4], numbers[0][4] + 1
    discounts = [np.array(_discounts(*n[:4])) for n in numbers]
    # What the discounts of all words set free goes to every word alike, one unknown word included.
    once, twice = numbers[0][:2]
    free = discounts[0][1] * once + discounts[0][2] * twice + discounts[0][3] * (words - once - twice)
    pairs_seen = max(numbers[1][4], 1)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        less = lambda n, k: n - discounts[k - 1][np.minimum(n, 3)]

        def follow(sums: np.ndarray, k: int) -> list[np.ndarray]:
            """What a gram of ``k`` words counts by after its beginning, and the share left to shorter ones: all if nothing follows."""
            (followed, after, once, twice), d = sums.T, discounts[k - 1]
            known = np.maximum(followed, 1)
            return [(followed > 0) / known, np.where(followed > 0, (d[1] * once + d[2] * twice + d[3] * (after - once - twice)) / known, 1)]

        words = _Arrays(f"{folder}/words", len(WORD_SUMS), shards, lambda x: np.stack([x[:, 0], less(x[:, 1], 1), *follow(x[:, 2:], 2)], 1), whole=True)
        own = {k: _Arrays(f"{folder}/grams{k}", 1, shards, lambda x, k=k: less(x, k)) for k in range(2, order + 1)}
        longer = {k: _Arrays(f"{folder}/before{k}", len(FOLLOWERS), shards, lambda x, k=k: np.stack(follow(x, k), 1)) for k in range(3, order + 1)}
        for ids, tokens, text in _texts(batches):
            grams = _grams(tokens, text, order, START)
            for k in range(1, order + 1):
                # The beginning of each longer gram is the gram of the token before, or only starts.
                keys, place = np.unique(np.append(_key(grams[-k:]), _key([np.array([START])] * k)), return_inverse=True)
                place, start = place[:-1], place[-1]
                if k == 1:
                    seen, preceded, *after = words.find(keys)
                    seen = seen[place]
                    chance = (preceded[place] + free / different) / pairs_seen if total else np.full(len(text), 1 / different)
                else:
                    chance = own[k].find(keys)[0][place] * share + left * chance
                if k < order:
                    before = _grams(place, text, 2, start)[0]
                    share, left = (x[before] for x in (after if k == 1 else longer[k + 1].find(keys)))
            add = lambda x: np.bincount(text, x, len(ids))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(add(np.ones(len(text))).astype(np.int64)), pa.array(add(seen > 0).astype(np.int64)),
                 pa.array(np.full(len(ids), total, np.int64)), pa.array(add(np.log10((seen + 1) / (total + different)))), pa.array(add(np.log10(chance)))],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigram and base score of every document, learned from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs.where(~held_out()), new_run_dir(spark, "model"), order=3)
    scores = score(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), *scores.columns[1:])
