"""Finds passages that also occur in an earlier document, without comparing documents with each other.

A window is a fixed number of consecutive units (words or bytes) of one text.  Its
seed is the smallest hash among the short runs of units inside it, so equal windows have
equal seeds wherever they stand.  A fragment is a run of neighbouring windows with one seed.
The work goes in four steps:

1. Documents are dealt into blocks.  Each block sends the seed and hash of its distinct fragments
   and the smallest document that has each, sorted and compressed.
2. Fragments of a seed meet in one shard, which answers with a state for each.  All
   windows of a fragment repeat if an earlier document has the whole fragment; none do if
   no other fragment has its seed.
3. Only fragments whose seed has several different ones travel as text, each
   from its first document alone.  An index finds the smallest document that has each of their windows.
   Windows of a seed with very many different fragments are dealt out one by one.
4. The answers return to the blocks, which mark what repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.words import byte_values, find_words, mixed, pieces, prefix_sums, span_hashes

#: Windows of a fragment at most.
FRAGMENT = 64
#: Bytes of text in a block, and blocks' worth of fragments in a shard that tells their states, on average.
BLOCK_BYTES, BLOCKS_PER_SHARD = 2 << 20, 8
NO_ID = np.iinfo(np.int64).max
#: Bits of a seed and of a fragment's hash that travel.
SEED_BITS, KEY_BITS = 40, 48
#: States of a fragment: no other has its seed, an earlier document has all of it, others share its seed, very many do.
SINGLE, REPEATED, OPEN, CROWDED = range(4)


class Units(NamedTuple):
    """What a window consists of: where each unit starts and ends, its text, and its hash."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    values: np.ndarray


def words(data: np.ndarray, bounds: np.ndarray) -> Units:
    starts, ends, text = find_words(data, bounds)
    return Units(starts, ends, text, span_hashes(prefix_sums(byte_values(data)), starts, ends))


def single_bytes(data: np.ndarray, bounds: np.ndarray) -> Units:
    at = np.arange(len(data))
    return Units(at, at + 1, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), byte_values(data))


class Rule(NamedTuple):
    """Kind of unit, units of a window and of a seed, an index, and the number of different fragments of a seed over which its
    windows travel alone.  The index takes the hashes of all units, the fragment of each and every fragment's smallest
    document, and returns for each unit the smallest document that has the window starting there."""

    units: Callable[[np.ndarray, np.ndarray], Units]
    window: int
    seed: int
    index: Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]
    frequent: int = 100_000


def _runs(units: Units, sums: np.ndarray, rule: Rule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one seed: first window, number of windows, seed."""
    size, none = len(units.values) - rule.window + 1, np.empty(0, np.int64)
    if size <= 0:
        return none, none, none.view(np.uint64)
    at = np.arange(len(units.values) - rule.seed + 1)
    least, width, reach = span_hashes(sums, at, at + rule.seed), rule.window - rule.seed + 1, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:size], least[width - reach : width - reach + size])
    inside = units.text[:size] == units.text[rule.window - 1 :]
    change = np.concatenate([[True], (least[1:] != least[:-1]) | (units.text[1:size] != units.text[: size - 1])])
    begin = np.maximum.accumulate(np.where(change, np.arange(size), 0))
    cut = change | ((np.arange(size) - begin) % FRAGMENT == 0)
    first, edges = np.flatnonzero(inside & cut), np.flatnonzero(cut | ~inside)
    ends = np.append(edges, size)[np.searchsorted(edges, first, "right")]
    return first, ends - first, least[first]


def _windows(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The single windows of some runs."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _ids(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)


class _Block:
    """The fragments of a block's texts.

    ``seed``, ``key`` (hash), ``doc``, ``first`` window and ``count`` of windows belong to each fragment, those of a piece of the
    texts from one of ``edges`` to the next.  ``lowest`` has the different fragments, by seed and key, in their smallest
    document; ``number`` tells which of them each fragment equals."""

    def __init__(self, texts: pa.Table, rule: Rule):
        self.rule, self.pieces, held = rule, list(pieces(texts.to_batches())), []
        for rows, data, bounds in self.pieces:
            units = rule.units(data, bounds)
            sums = prefix_sums(units.values)
            first, count, seed = _runs(units, sums, rule)
            last = first + count + rule.window - 2
            held.append((
                mixed(seed) >> np.uint64(64 - SEED_BITS), span_hashes(sums, first, last + 1), _ids(rows)[units.text[first]],
                first, count, units.starts[first], units.ends[last],
            ))
        self.edges = np.cumsum([0, *(len(x[0]) for x in held)]).tolist()
        self.seed, self.key, self.doc, self.first, self.count, self.start, self.end = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((self.doc, self.key, self.seed))
        new = _changes(self.seed[order], self.key[order])
        self.lowest, self.number = order[new], np.empty(len(order), np.int64)
        self.number[order] = np.cumsum(new) - 1

    def single_windows(self, piece: int, chosen: np.ndarray) -> tuple[Units, np.ndarray, np.ndarray]:
        """Units of a piece, and place and hash of each window of its chosen fragments."""
        units = self.rule.units(*self.pieces[piece][1:])
        at = _windows(self.first[chosen], self.count[chosen])
        return units, at, span_hashes(prefix_sums(units.values), at, at + self.rule.window)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _packed(columns: np.ndarray) -> bytes:
    """Rows of whole numbers compressed, all first bytes before all second ones and so on."""
    return pa.compress(np.ascontiguousarray(columns.view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1)), codec="zstd", asbytes=True)


def _unpacked(pack: bytes, size: int) -> np.ndarray:
    data = np.frombuffer(pa.decompress(pack, 24 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(data.reshape(3, 8, size).transpose(0, 2, 1)).view(np.uint64)[:, :, 0]


PACKS = "shard int, block int, size int, pack binary"


def _fragments_of_blocks(rule: Rule, shards: int):
    """Seed, key and smallest document of each block's different fragments, a pack for each shard."""

    def run(texts: pa.Table) -> pa.Table:
        block = _Block(texts, rule)
        seed, key, doc = (x[block.lowest] for x in (block.seed, block.key, block.doc))
        shard = (seed * np.uint64(shards) >> np.uint64(SEED_BITS)).astype(np.int32)
        begin = np.flatnonzero(_changes(shard))
        ends = np.append(begin[1:], len(shard))[: len(begin)]
        columns = np.stack([np.diff(seed, prepend=np.uint64(0)), key >> np.uint64(64 - KEY_BITS), doc.view(np.uint64)])
        columns[0, begin] = seed[begin]
        packs = [_packed(np.ascontiguousarray(columns[:, a:b])) for a, b in zip(begin.tolist(), ends.tolist())]
        number = np.full(len(begin), texts["block"][0].as_py(), np.int32)
        return pa.table([shard[begin], number, (ends - begin).astype(np.int32), pa.array(packs, pa.binary())], names=["shard", "block", "size", "pack"])

    return run


def _states(rule: Rule):
    """The state of each fragment in the packs of a shard, in the same order."""

    def run(packs: pa.Table) -> pa.Table:
        sizes = packs["size"].to_numpy()
        seed, key, doc = np.concatenate([_unpacked(p, n) for p, n in zip(packs["pack"].to_pylist(), sizes.tolist())], axis=1)
        ends = np.cumsum(sizes, dtype=np.int64)
        # Seeds travel as differences within their pack.
        seed = np.cumsum(seed)
        seed -= np.repeat(np.concatenate([np.zeros(1, np.uint64), seed[ends[:-1] - 1]]), sizes)
        doc = doc.view(np.int64)
        order = np.lexsort((doc, key, seed))
        new_seed, new = _changes(seed[order]), _changes(seed[order], key[order])
        lowest = doc[order[new]][np.cumsum(new) - 1]
        different = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_seed))[np.cumsum(new_seed) - 1]
        state = np.empty(len(order), np.uint8)
        state[order] = np.select([doc[order] > lowest, different > rule.frequent, different > 1], [REPEATED, CROWDED, OPEN], SINGLE)
        found = [pa.compress(state[b - n : b], codec="zstd", asbytes=True) for b, n in zip(ends.tolist(), sizes.tolist())]
        return pa.table([packs["shard"], packs["block"], packs["size"], pa.array(found, pa.binary())], names=["shard", "block", "size", "pack"])

    return run


def _state_of_each(packs: pa.Table) -> np.ndarray:
    """States of a block's different fragments."""
    packs = packs.sort_by("shard")
    found = [pa.decompress(p, n, codec="zstd", asbytes=True) for p, n in zip(packs["pack"].to_pylist(), packs["size"].to_pylist())]
    return np.frombuffer(b"".join(found), np.uint8)


FRAGMENTS = "route long, key long, block int, lowest long, highest long, body binary"


def _open_fragments(rule: Rule):
    """Texts of the fragments, or single windows, that an index has to compare."""

    def run(texts: pa.Table, packs: pa.Table) -> pa.Table:
        schema = pa.schema([(f.split()[0], {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[f.split()[1]]) for f in FRAGMENTS.split(", ")])
        state = _state_of_each(packs)
        if not (state >= OPEN).any():
            return schema.empty_table()
        block, held, bodies = _Block(texts, rule), [], []
        for i, (_, data, _) in enumerate(block.pieces):
            here = lambda wanted: (x := block.lowest[state == wanted])[(x >= block.edges[i]) & (x < block.edges[i + 1])]
            whole, crowded = here(OPEN), here(CROWDED)
            data = data.tobytes()
            held.append((block.seed[whole].view(np.int64), block.key[whole].view(np.int64), block.doc[whole]))
            bodies += [data[a:b] for a, b in zip(block.start[whole].tolist(), block.end[whole].tolist())]
            if len(crowded):
                units, at, key = block.single_windows(i, crowded)
                held.append((key.view(np.int64), key.view(np.int64), np.repeat(block.doc[crowded], block.count[crowded])))
                bodies += [data[a:b] for a, b in zip(units.starts[at].tolist(), units.ends[at + rule.window - 1].tolist())]
        route, key, doc = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((doc, key, route))
        first = np.flatnonzero(_changes(route[order], key[order]))
        lowest, latest = order[first], order[np.append(first[1:], len(order)) - 1]
        number = np.full(len(lowest), texts["block"][0].as_py(), np.int32)
        return pa.table([route[lowest], key[lowest], number, doc[lowest], doc[latest], pa.array([bodies[j] for j in lowest.tolist()], pa.binary())], schema=schema)

    return run


ANSWERS = "block int, key long, offset int, count int, source long"


def _sources(rule: Rule):
    """For each fragment of a shard, runs of its windows whose smallest document comes before another that has them."""

    def run(fragments: pa.Table) -> pa.Table:
        key, at, row = np.unique(fragments["key"].to_numpy(), return_index=True, return_inverse=True)
        lowest, highest = np.full(len(key), NO_ID), np.full(len(key), np.iinfo(np.int64).min)
        np.minimum.at(lowest, row, fragments["lowest"].to_numpy())
        np.maximum.at(highest, row, fragments["highest"].to_numpy())
        bodies = fragments["body"].take(pa.array(at)).to_pylist()
        bounds = np.concatenate([[0], np.cumsum([len(b) for b in bodies])])
        units = rule.units(np.frombuffer(b"".join(bodies), np.uint8), bounds)
        source = rule.index(units.values, units.text, lowest, rule.window)
        size = len(source) - rule.window + 1
        starts = np.searchsorted(units.text, np.arange(len(key)))
        inside = np.flatnonzero(units.text[:size] == units.text[rule.window - 1 :])
        inside = inside[source[inside] < highest[units.text[inside]]]
        new = np.concatenate([[True], (np.diff(inside) != 1) | (np.diff(source[inside]) != 0) | (np.diff(units.text[inside]) != 0)])[: len(inside)]
        first = np.flatnonzero(new)
        count, first = np.diff(np.append(first, len(inside))), inside[first]
        of = units.text[first]
        # Each block that has the fragment gets its answers.
        by_fragment = np.argsort(row.ravel(), kind="stable")
        sizes = np.bincount(row.ravel(), minlength=len(key))
        begin, copies = (np.cumsum(sizes) - sizes)[of], sizes[of]
        answer = np.repeat(np.arange(len(of)), copies)
        rows = by_fragment[np.repeat(begin, copies) + np.arange(len(answer)) - np.repeat(np.cumsum(copies) - copies, copies)]
        late = source[first[answer]] < fragments["highest"].to_numpy()[rows]
        answer, rows = answer[late], rows[late]
        return pa.table(
            [fragments["block"].to_numpy()[rows], key[of[answer]], (first - starts[of])[answer].astype(np.int32), count[answer].astype(np.int32),
             source[first[answer]]],
            names=[f.split()[0] for f in ANSWERS.split(", ")],
        )

    return run


def _covered(block: _Block, piece: int, units: Units, state: np.ndarray, answers: dict[str, np.ndarray]) -> np.ndarray:
    """Which units of a piece lie in a window that an earlier document has; ``answers`` are sorted by key."""
    own, window = np.arange(block.edges[piece], block.edges[piece + 1]), block.rule.window
    number, change = block.number[own], np.zeros(len(units.values) + 1, np.int64)

    def mark(first: np.ndarray, count: np.ndarray) -> None:
        np.add.at(change, first, 1)
        np.add.at(change, first + count + window - 1, -1)

    repeated = (state[number] == REPEATED) | (block.doc[own] > block.doc[block.lowest[number]])
    mark(block.first[own[repeated]], block.count[own[repeated]])
    whole, crowded = (own[~repeated & (state[number] == wanted)] for wanted in (OPEN, CROWDED))
    parts = [(block.first[whole], block.key[whole], block.doc[whole])]
    if len(crowded):
        _, at, key = block.single_windows(piece, crowded)
        parts.append((at, key, np.repeat(block.doc[crowded], block.count[crowded])))
    for first, key, doc in parts:
        key = key.view(np.int64)
        low, high = np.searchsorted(answers["key"], key), np.searchsorted(answers["key"], key, "right")
        answer, of = _windows(low, high - low), np.repeat(np.arange(len(key)), high - low)
        late = answers["source"][answer] < doc[of]
        mark((first[of] + answers["offset"][answer])[late], answers["count"][answer][late])
    return np.cumsum(change[:-1]) > 0


def mark_repeats(docs: DataFrame, rule: Rule, report: Callable, schema: str) -> DataFrame:
    """Calls ``report`` for the texts of each block and returns its rows (columns ``schema``).

    It gets the rows, their bytes end to end with the bounds of each text, the units, and which of them lie in a window that
    also starts in a document with a smaller doc_id.  Rows without doc_id come after all others; equal ids
    count as one document."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = BLOCKS_PER_SHARD * (1 + size // (BLOCK_BYTES * BLOCKS_PER_SHARD))
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
    ).repartition("block")
    packs = texts.groupBy("block").applyInArrow(_fragments_of_blocks(rule, blocks // BLOCKS_PER_SHARD), PACKS)
    states = packs.groupBy("shard").applyInArrow(_states(rule), PACKS).repartition("block")
    fragments = texts.groupBy("block").cogroup(states.groupBy("block")).applyInArrow(_open_fragments(rule), FRAGMENTS)
    shard = F.pmod(F.xxhash64("route"), F.lit(blocks)).alias("shard")
    answers = fragments.groupBy(shard).applyInArrow(_sources(rule), ANSWERS)

    def finish(texts: pa.Table, found: pa.Table) -> pa.Table:
        state = _state_of_each(found.filter(pc.is_valid(found["pack"])))
        found = found.filter(pc.is_valid(found["key"])).sort_by("key")
        answers = {name: found[name].to_numpy() for name in ("key", "offset", "count", "source")}
        block, made = _Block(texts, rule), []
        for i, (rows, data, bounds) in enumerate(block.pieces):
            units = rule.units(data, bounds)
            made.append(report(rows, data, bounds, units, _covered(block, i, units, state, answers)))
        return pa.Table.from_batches(made)

    found = answers.unionByName(states, allowMissingColumns=True)
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(finish, schema)
