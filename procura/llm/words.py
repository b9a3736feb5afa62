"""Words of many texts at once: numpy finds and hashes them without a loop over words or characters."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in pieces of about so many bytes, which bounds a task's memory; a longer text is one piece.
PIECE_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64, endpoint=False)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all others, one to one."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


@lru_cache(4)
def _powers(size: int, factor: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, factor, np.uint64))])


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span; ``values`` are 64-bit integers."""
    size = 1 << max(10, len(values).bit_length())
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(size, _FACTOR)[: len(values)])])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end) of what ``sums`` was made from; equal spans have equal hashes anywhere."""
    size = 1 << max(10, (len(sums) - 1).bit_length())
    return mixed((sums[ends] - sums[starts]) * _powers(size, pow(_FACTOR, -1, 1 << 64))[starts])


def byte_values(data: np.ndarray) -> np.ndarray:
    return _byte_values()[data]


def pieces(batches: Iterator[pa.RecordBatch], text: int = 1) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, their texts' bytes end to end, where each text starts and the last ends); column ``text`` is binary, null is empty."""
    for batch in batches:
        column = batch.column(text)
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, first = np.cumsum(sizes), 0
        while first < len(sizes):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + PIECE_BYTES)))
            rows = batch.slice(first, last - first)
            data = b"".join(x or b"" for x in rows.column(text).to_pylist())
            yield rows, np.frombuffer(data, np.uint8), np.concatenate([[0], ends[first:last] - done])
            first = last


def find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (bytes other than ASCII white space) and the text it belongs to."""
    word = np.empty(len(data) + 1, bool)
    word[:-1] = (data != 32) & ((data < 9) | (data > 13))
    word[-1] = False
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    before = np.concatenate([[False], word[:-1]])
    starts = np.flatnonzero(word & (~before | first))
    ends = np.flatnonzero(before & (~word | first))
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
