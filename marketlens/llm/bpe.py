"""Byte-level byte-pair encoding and decoding by a table of token ranks.

A text is split into pieces by a pattern, and each piece into tokens: starting
from single bytes, the neighbouring pair that forms the token of lowest rank is
merged, the leftmost one on a tie, until no pair forms a token. A segment tree over
the positions of a piece holds the best pair below every node, so a merge reads the
root and updates three leaves and their ancestors. Pieces of similar length go
through these steps together, one tree each, and every distinct piece is encoded
once by a task.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pieces that a task remembers at once, and tree nodes that it merges in at once.
REMEMBERED, NODES = 400_000, 1 << 20

NONE = np.int64(1) << 62


def read_ranks(path: str) -> bytes:
    """The rank file: a token in base 64 and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


class Vocabulary:
    """Tokens by id, ids by token, and which pairs of tokens merge."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        size = max(self.ids.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ids.items():
            tokens[rank] = token
        self.size = size
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.single = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()], np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the token that each pair forms, or NONE."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.merged[at], NONE)

    def encode(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each piece."""
        out: list[tuple[int, ...]] = [()] * len(pieces)
        groups: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (whole := self.ids.get(piece)) is not None:
                out[i] = (whole,)
            elif piece:
                groups.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, members in groups.items():
            step = max(1, NODES // width)
            for start in range(0, len(members), step):
                part = members[start : start + step]
                tokens = self._merge_all([pieces[i] for i in part], width)
                for i, row in zip(part, tokens):
                    out[i] = tuple(row)
        return out

    def _merge_all(self, pieces: list[bytes], width: int) -> list[list[int]]:
        """Merge pieces of at most `width` bytes, a power of two, in a segment tree each."""
        n, rows = len(pieces), np.arange(len(pieces))
        padded = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(n, width)
        sizes = np.array([len(piece) for piece in pieces])
        # Column `width` stands for the end of the piece on both sides; its token is -1.
        token = np.full((n, width + 1), -1, np.int64)
        token[:, :width] = np.where(np.arange(width) < sizes[:, None], self.single[padded], -1)
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        after[rows, sizes - 1] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        before[:, 0] = width

        # A node holds rank * width + position of the best pair below it: the least rank, the leftmost on a tie.
        tree = np.full((n, 2 * width), NONE)
        ranks = self.merge(token[:, :-1].ravel(), token[:, 1:].ravel()).reshape(n, width)
        tree[:, width:] = np.where(ranks < NONE, ranks * width + np.arange(width), NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        live = rows[tree[:, 1] < NONE]
        while len(live):
            best = tree[live, 1]
            at, gone = best % width, after[live, best % width]
            token[live, at] = best // width
            right, left = after[live, gone], before[live, at]
            after[live, at], before[live, right] = right, at
            token[live, gone] = -1
            self._update(tree, live, gone, np.full(len(live), NONE))
            rank = self.merge(token[live, at], token[live, right])
            self._update(tree, live, at, np.where(rank < NONE, rank * width + at, NONE))
            inner = left < width
            some, left, at = live[inner], left[inner], at[inner]
            rank = self.merge(token[some, left], token[some, at])
            self._update(tree, some, left, np.where(rank < NONE, rank * width + left, NONE))
            live = live[tree[live, 1] < NONE]
        return [[t for t in row if t >= 0] for row in token.tolist()]

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
        """Set one leaf in each of the rows' trees and renew the nodes above it."""
        node = at + tree.shape[1] // 2
        tree[rows, node] = value
        width = tree.shape[1] // 2
        while width > 1:
            value = np.minimum(value, tree[rows, node ^ 1])
            node = node >> 1
            tree[rows, node] = value
            width //= 2

    def decode(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens in a row, and where each token ends."""
        lengths = self.lengths[tokens]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.offsets[tokens] - (ends - lengths), lengths)
        return self.bytes[shift + np.arange(len(shift))], ends


def encode(docs: DataFrame, ranks: bytes, split: str = SPLIT) -> DataFrame:
    """Replace `text` by `token_ids`, its tokens without special ones.

    A null text is encoded like an empty one, to no tokens. A column already named
    `token_ids` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in docs.columns if c not in ("text", "token_ids")]

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, pieces_of, known = Vocabulary(shared.value), regex.compile(split).findall, {}
        for part in parts:
            for start in range(0, part.num_rows, 200):
                rows = part.slice(start, 200)
                pieces = [pieces_of(text) if text else [] for text in rows["text"].to_pylist()]
                new = list({piece for row in pieces for piece in row if piece not in known})
                if len(known) + len(new) > REMEMBERED:
                    known, new = {}, list({piece for row in pieces for piece in row})
                known.update(zip(new, vocabulary.encode([piece.encode() for piece in new])))
                ids = [np.fromiter(chain.from_iterable(map(known.__getitem__, row)), np.int32) for row in pieces]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in kept), column], [*kept, "token_ids"])

    fields = [docs.schema[c] for c in kept]
    schema = T.StructType([*fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return docs.select(*kept, "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Replace `token_ids` by `decoded`, the bytes of the tokens; null tokens give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in encoded.columns if c not in ("token_ids", "decoded")]

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for part in parts:
            for start in range(0, part.num_rows, 500):
                rows = part.slice(start, 500)
                column = rows["token_ids"]
                data, ends = vocabulary.decode(column.flatten().to_numpy())
                counts = np.cumsum([0, *(n or 0 for n in pc.list_value_length(column).to_pylist())])
                bounds = np.concatenate([[0], ends])[counts].astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in kept), binary], [*kept, "decoded"])

    schema = T.StructType([*(encoded.schema[c] for c in kept), T.StructField("decoded", T.BinaryType())])
    return encoded.select(*kept, "token_ids").mapInArrow(run, schema)
