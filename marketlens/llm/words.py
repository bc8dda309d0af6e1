"""Words and word windows of many texts at once, found in the buffers of an Arrow column.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Words carry 64-bit hashes that depend on nothing
but their bytes, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)


@cache
def _powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(size, np.uint64)
    up, down = ones.copy(), ones
    up[1:], down[1:] = np.uint64(_BASE), np.uint64(_INVERSE)
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; longer texts than usual don't stay in memory."""
    if size <= 2 * SLICE_BYTES:
        return _powers_up_to(2 * SLICE_BYTES)
    return _powers_up_to.__wrapped__(size)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges with about `most` bytes of text each; a longer text has a range of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, stop
        start = stop


class Words:
    """The words of consecutive texts.

    Text i is `data[bounds[i]:bounds[i + 1]]` and has the words `first[i]` up to
    `first[i + 1]`; word j is `data[starts[j]:ends[j]]`. A null text has no words.
    With `lower`, A-Z are in lower case; with `plain`, words end at ASCII punctuation, too.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, plain: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
        self.data = _LOWER[data] if lower else data
        self.bounds = bounds - bounds[0]
        space = (_BREAK if plain else _SPACE)[self.data]
        edge = np.ones(len(data) + 1, bool)  # whether a word can't go on from the byte before
        edge[1:-1] = space[:-1]
        edge[self.bounds] = True
        starts = edge[:-1] & ~space
        edge[:-1] |= space
        self.starts = np.flatnonzero(starts)
        self.ends = np.flatnonzero(~space & edge[1:]) + 1
        self.first = np.searchsorted(self.starts, self.bounds)

    def hashes(self) -> np.ndarray:
        up, down = _powers(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * up[: len(self.data)], dtype=np.uint64, out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * down[self.starts])

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def where(self, kept: np.ndarray) -> Words:
        """The same for the kept texts alone, without splitting them again."""
        out, sizes, counts = object.__new__(Words), np.diff(self.bounds), self.counts()
        out.data = self.data[np.repeat(kept, sizes)]
        out.bounds, out.first = (np.concatenate([[0], np.cumsum(n[kept])]) for n in (sizes, counts))
        words, moved = np.repeat(kept, counts), np.repeat(self.bounds[:-1][kept] - out.bounds[:-1], counts[kept])
        out.starts, out.ends = self.starts[words] - moved, self.ends[words] - moved
        return out


def follow(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of sequences made of a left and a right part, in that order."""
    return mix(left * np.uint64(0xA0761D6478BD642F) + (right ^ np.uint64(0xE7037ED1A0B428DB)))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` items from each position on, by doubling; positions too near the end are left out."""
    if size == 1:
        return hashes
    half = (size + 1) // 2
    part = windows(hashes, half)
    return follow(part[: max(0, len(hashes) - size + 1)], part[size - half :])


def row_key(docs: DataFrame, name: str) -> list[Column]:
    """Two columns that tell documents apart by id and text, nulls included; equal rows share them."""
    columns = [docs["doc_id"], docs["text"]]
    return [F.xxhash64(F.lit(seed), *columns).alias(f"{name}{seed}") for seed in (1, 2)]
