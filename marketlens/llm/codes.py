"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Everything is reckoned in whole numbers, so codes and errors agree on every machine. The
nearest entry is found on Walsh-Hadamard transforms, which keep squared distances up to a
fixed factor but gather most of a difference in the first places. Squared differences are
added up place by place in order of sequency (the number of sign changes of the place's
pattern), and an entry is out as soon as its sum exceeds the distance to a likely one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Vectors compared with a codebook at a time.
ROWS = 4096
#: Limit for the number of components times the largest scaled one: within it, squared distances fit into 64 bits.
LIMIT = 1 << 29


def _butterflies(rows: np.ndarray) -> np.ndarray:
    size, step = rows.shape[-1], 1
    while step < size:
        pairs = rows.reshape(-1, size // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        step *= 2
    return rows.reshape(-1, size)


@cache
def _by_sequency(size: int) -> np.ndarray:
    patterns = _butterflies(np.eye(size, dtype=np.int64))
    return np.argsort((np.diff(patterns, axis=0) != 0).sum(axis=0))


def walsh(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transforms of the rows, zero-padded to a power of two, in order of sequency."""
    size = 1 << max(0, rows.shape[1] - 1).bit_length()
    return _butterflies(np.pad(rows, ((0, 0), (0, size - rows.shape[1]))))[:, _by_sequency(size)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each transformed part the first of the nearest transformed entries, and the squared distance."""
    so_far = (parts[:, :1] - entries[:, 0]) ** 2
    reach = ((parts - entries[so_far.argmin(axis=1)]) ** 2).sum(axis=1)
    part, entry = np.nonzero(so_far <= reach[:, None])
    so_far = so_far[part, entry]
    for place in range(1, parts.shape[1]):
        so_far = so_far + (parts[part, place] - entries[entry, place]) ** 2
        left = so_far <= reach[part]
        part, entry, so_far = part[left], entry[left], so_far[left]
    least = np.minimum.reduceat(so_far, np.flatnonzero(np.diff(part, prepend=-1)))
    best = np.flatnonzero(so_far == least[part])
    best = best[np.flatnonzero(np.diff(part[best], prepend=-1))]
    return entry[best], so_far[best] // parts.shape[1]


@dataclass
class Codebooks:
    """Entries by part, entry and place, for vectors of `dims` components times `scale`."""

    entries: np.ndarray
    dims: int
    scale: int

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Whole-numbered parts by vector, part and place; what a vector lacks is zero."""
        parts, _, width = self.entries.shape
        sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
        whole = np.zeros((len(vectors), parts * width), np.int64)
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        whole[np.arange(parts * width) < sizes[:, None]] = np.floor(values * self.scale)
        return whole.reshape(len(vectors), parts, width)

    def assign(self, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers and squared distances by vector and part."""
        found = [nearest(walsh(cut[:, p]), walsh(book)) for p, book in enumerate(self.entries)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def usable(vector: Column) -> Column:
    """Whether there is a vector and all its components are finite numbers."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def _pieces(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        yield from (batch.slice(start, ROWS) for start in range(0, batch.num_rows, ROWS))


def learn_codebooks(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> Codebooks | None:
    """Codebooks fitted to all usable vectors; None if there are none.

    The vectors with the least ids are the first entries (a null id comes last, equal ids go
    by their vectors). In each round every entry moves to the mean of the parts that are
    nearest to it, rounded down; an entry without parts stays. Components count as the whole
    part of `scale` times their value, rounded down; vectors shorter than the longest are
    filled up with zeros. Numbers too large for exact sums raise an error.
    """
    rows = vectors.where(usable(F.col(vector))).select(F.col(id).alias("id"), F.col(vector).alias("vector"))
    sizes = rows.select(F.size("vector").alias("size"), F.array_max(F.transform("vector", F.abs)).alias("reach"))
    dims, reach = sizes.agg(F.max("size"), F.max("reach")).first()
    if not dims:
        return None
    if dims * reach * scale >= LIMIT:
        raise ValueError(f"components up to {reach} are too large for exact sums at scale {scale}")
    first = [row.vector for row in rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    books = Codebooks(np.zeros((parts, len(first), -(-dims // parts)), np.int64), dims, scale)
    books.entries = np.ascontiguousarray(books.cut(pa.array(first, pa.list_(pa.float64()))).transpose(1, 0, 2))
    shape = (parts, len(first), books.entries.shape[2] + 1)

    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
            """Per entry the sum of its parts, and last their number."""
            total = np.zeros(shape, np.int64)
            for piece in _pieces(batches):
                cut = books.cut(piece["vector"])
                counted = np.pad(cut, ((0, 0), (0, 0), (0, 1)), constant_values=1)
                np.add.at(total, (np.arange(parts), books.assign(cut)[0]), counted)
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "total"])

        sums = np.zeros(shape, np.int64)
        for row in rows.select("vector").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
            sums.ravel()[row.place] = row.total
        count = sums[:, :, -1:]
        books = Codebooks(np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books.entries), dims, scale)
    return books


def encode(vectors: DataFrame, books: Codebooks | None, keep: tuple[str, ...] = ("vec_id",), vector: str = "embedding") -> DataFrame:
    """The columns `keep` of every usable vector, its `code` (two hex digits for each part) and its `error`.

    The error is the squared distance between the vector and what its code stands for, in
    scaled whole numbers. Repeated rows stay repeated; without codebooks the result is empty.
    """
    schema = T.StructType([vectors.schema[name] for name in keep]).add("code", "string").add("error", "long")
    digits = np.array([f"{i:02x}" for i in range(256)])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches) if books else ():
            entry, distance = books.assign(books.cut(piece.column(len(keep))))
            code = np.ascontiguousarray(digits[entry]).view(f"U{2 * entry.shape[1]}")[:, 0]
            columns = [*piece.columns[: len(keep)], pa.array(code.tolist(), pa.string()), pa.array(distance.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return vectors.where(usable(F.col(vector))).select(*keep, vector).mapInArrow(assign, schema)


def decode(codes: DataFrame, books: Codebooks, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The columns `keep` and the vector that each row's `code` stands for, as `embedding`; a null code gives null."""
    schema = T.StructType([codes.schema[name] for name in keep]).add("embedding", T.ArrayType(T.DoubleType()))

    def look_up(code: str | None) -> np.ndarray | None:
        if code is not None:
            entry = np.frombuffer(bytes.fromhex(code), np.uint8)
            return books.entries[np.arange(len(entry)), entry].ravel()[: books.dims] / books.scale

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            found = pa.array([look_up(code) for code in piece.column(len(keep)).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*piece.columns[: len(keep)], found], schema.names)

    return codes.select(*keep, "code").mapInArrow(restore, schema)


def add_group_total(rows: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """Add the sum of `value` over the rows that share `group`, nulls together.

    Groups with over a thousandth of all rows, of which there can't be more than a thousand,
    are broadcast; the rest has no large group and is joined by shuffling. `rows` is read
    several times, so it should be a stored table.
    """
    large = F.col("_rows") * 1000 > rows.count()
    sums = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(total), F.count("*").alias("_rows"))
    few, many = F.broadcast(sums.where(large).drop("_rows")), sums.where(~large).drop("_rows")
    same = F.col(group).eqNullSafe(F.col("_group"))
    rest = rows.join(few, same, "left_anti").join(many, same)
    return rows.join(few, same).unionByName(rest).drop("_group")
