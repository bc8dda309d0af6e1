"""Draws documents that look like a target corpus, by importance weights on hashed n-grams.

Every n-gram falls into one of a fixed number of buckets. A bucket's gain is the logarithm
of its share in the target over its share in the corpus, and a document's weight the sum of
its n-grams' gains. With Gumbel noise on the weights, the highest scores are a sample
without replacement that follows them.

Each batch of texts interns its n-grams in an open-addressed table, so that every distinct
one is hashed to its bucket only once; its occurrences carry the number of their slot.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.sums import array_sum
from marketlens.llm.words import SLICE_BYTES, Words, slices
from marketlens.operators.ordered import BEFORE, positions
from marketlens.sources.warehouse import new_location

# The five primes of the xxhash64 algorithm.
P1, P2, P3, P4, P5 = (
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(state: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _turn(state + lane * P2, 31) * P1


class Pieces:
    """Byte strings `data[starts[i]:ends[i]]`, read eight bytes at a time."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.bytes = np.append(data, np.zeros(8, np.uint8))
        self.eights = np.ndarray(len(data) + 1, "<u8", self.bytes, strides=(1,))
        self.starts, self.sizes = starts, ends - starts

    def hashes(self) -> np.ndarray:
        """The xxhash64 of every piece, with seed 0."""
        at, left = self.starts.copy(), self.sizes.copy()
        out = P5 + self.sizes.astype(np.uint64)
        long = np.flatnonzero(left >= 32)
        if len(long):
            none, one = np.uint64(0), np.uint64(1)
            seeds = np.array([P1, P2, none, ~P1]) + np.array([P2, none, none, one])
            lanes = [np.full(len(long), seed) for seed in seeds]
            now = np.arange(len(long))
            while len(now):
                for i in range(4):
                    lanes[i][now] = _round(lanes[i][now], self.eights[at[long[now]] + 8 * i])
                at[long[now]] += 32
                left[long[now]] -= 32
                now = now[left[long[now]] >= 32]
            whole = sum(_turn(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18)))
            for lane in lanes:
                whole = (whole ^ _round(np.uint64(0), lane)) * P1 + P4
            out[long] = whole + self.sizes[long].astype(np.uint64)
        now = np.flatnonzero(left >= 8)
        while len(now):
            out[now] = _turn(out[now] ^ _round(np.uint64(0), self.eights[at[now]]), 27) * P1 + P4
            at[now] += 8
            left[now] -= 8
            now = now[left[now] >= 8]
        now = np.flatnonzero(left >= 4)
        four = self.eights[at[now]] & np.uint64(0xFFFFFFFF)
        out[now] = _turn(out[now] ^ four * P1, 23) * P2 + P3
        at[now] += 4
        left[now] -= 4
        now = np.flatnonzero(left)
        while len(now):
            out[now] = _turn(out[now] ^ self.bytes[at[now]] * P5, 11) * P1
            at[now] += 1
            left[now] -= 1
            now = now[left[now] > 0]
        out = (out ^ (out >> np.uint64(33))) * P2
        out = (out ^ (out >> np.uint64(29))) * P3
        return out ^ (out >> np.uint64(32))

    def equal(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether the bytes of two pieces agree, for arrays of pieces."""
        same = self.sizes[one] == self.sizes[other]
        now, done = np.flatnonzero(same), 0
        while len(now):
            a, b = one[now], other[now]
            odd = self.eights[self.starts[a] + done] ^ self.eights[self.starts[b] + done]
            short = np.minimum(self.sizes[a] - done, 8).astype(np.uint64) * np.uint64(8)
            same[now] = odd << (np.uint64(64) - short) == 0
            done += 8
            now = now[same[now] & (self.sizes[a] > done)]
        return same


class Interned:
    """An open-addressed table of the distinct pieces.

    `slot` has the slot of each occurrence. Of the filled slots, `filled`, `first` names an
    occurrence and `counts` tells how many there are.
    """

    def __init__(self, pieces: Pieces):
        keys = pieces.hashes()
        size = 1 << (2 * len(keys)).bit_length()
        holder = np.full(size, -1)
        self.slot = (keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(keys))
        while len(waiting):
            slot = self.slot[waiting]
            free = holder[slot] < 0
            holder[slot[free]] = waiting[free]
            held = holder[slot]
            other = keys[held] != keys[waiting]
            alike = np.flatnonzero(~other & (held != waiting))
            other[alike] = ~pieces.equal(held[alike], waiting[alike])
            waiting = waiting[other]
            self.slot[waiting] = (self.slot[waiting] + 1) & (size - 1)
        self.size, self.filled = size, np.flatnonzero(holder >= 0)
        self.first = holder[self.filled]
        self.counts = np.bincount(self.slot, minlength=size)[self.filled]


class Grams:
    """All runs of one to `most` words of each text, interned, with their buckets.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII, with
    A-Z in lower case. A run's bytes are its words joined by one space.
    """

    def __init__(self, texts: pa.Array, most: int, buckets: int):
        words = Words(texts, lower=True, plain=True)
        sizes = words.ends - words.starts
        ends = np.cumsum(sizes + 1) - 1
        data = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
        place = np.ones(len(data), bool)
        place[ends] = False
        inside = np.zeros(len(words.data) + 1, np.int8)
        inside[words.starts] = 1
        inside[words.ends] -= 1
        data[place] = words.data[np.cumsum(inside[:-1]).astype(bool)]

        self.words = words.counts()
        text = np.repeat(np.arange(len(texts)), self.words)
        runs = [np.flatnonzero(text[n:] == text[: max(0, len(text) - n)]) for n in range(most)]
        self.text = np.concatenate([text[run] for run in runs])
        starts = np.concatenate([(ends - sizes)[run] for run in runs])
        stops = np.concatenate([ends[run + n] for n, run in enumerate(runs)])
        self.table = Interned(Pieces(data, starts, stops))
        first, raw = self.table.first, data.tobytes()
        spans = zip(starts[first].tolist(), stops[first].tolist())
        self.bucket = np.array([zlib.crc32(raw[start:stop]) % buckets for start, stop in spans], np.int64)


def bucket_counts(texts: DataFrame, most: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket, repeats included."""

    def count(part: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(buckets)
        for start, stop in slices(part["text"], 4 * SLICE_BYTES):
            grams = Grams(part["text"].slice(start, stop - start), most, buckets)
            total += np.bincount(grams.bucket, grams.table.counts, buckets)
        return total

    return array_sum(texts.select("text"), count, buckets).astype(np.int64)


def bucket_gains(docs: DataFrame, target: DataFrame, most: int = 1, buckets: int = 10_000) -> np.ndarray:
    """Per bucket 1000 times the logarithm of its share in the target over that in the corpus, rounded down.

    Every bucket counts one n-gram more than it has, so none is empty.
    """
    corpus, wanted = (bucket_counts(texts, most, buckets).tolist() for texts in (docs, target))
    of_corpus, of_wanted = sum(corpus) + buckets, sum(wanted) + buckets
    shares = ((t + 1) * float(of_corpus) / ((s + 1) * float(of_wanted)) for s, t in zip(corpus, wanted))
    return np.array([math.floor(1000 * math.log(share)) for share in shares], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, most: int = 1) -> DataFrame:
    """Per row `doc_id`, `n_words`, `n_features` (its n-grams) and `weight` (the sum of their gains).

    A text without words has weight 0, also a null one.
    """
    schema = T.StructType([docs.schema["doc_id"]])
    for name in ("n_words", "n_features", "weight"):
        schema = schema.add(name, "long")
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def add_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for part in parts:
            for start, stop in slices(part["text"], 4 * SLICE_BYTES):
                rows = part.slice(start, stop - start)
                grams = Grams(rows["text"], most, len(gains))
                of_slot = np.zeros(grams.table.size, np.int64)
                of_slot[grams.table.filled] = gains[grams.bucket]
                weight = np.zeros(rows.num_rows, np.int64)
                np.add.at(weight, grams.text, of_slot[grams.table.slot])
                features = np.bincount(grams.text, minlength=rows.num_rows)
                columns = [pa.array(c.astype(np.int64)) for c in (grams.words, features, weight)]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], *columns], schema.names)

    return docs.select("doc_id", "text").mapInArrow(add_up, schema)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, most: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Weigh all documents by their likeness to the target texts and draw `percent` of those with `least_words` or more.

    Returns per row `doc_id`, `n_features`, `weight`, `score` and `rank`: 1, 2, 3 ... for the
    drawn ones by falling score, equal scores by id, null for the others. The noise in a score
    depends on seed and id alone. Repeated ids are drawn one by one; a null id comes first
    among equal scores. Only `doc_id` and `text` are read of the documents, `text` of the target.
    """
    weighed = weigh(docs, bucket_gains(docs, target, most, buckets), most)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000.0 * F.log(-F.log(chance)))
    eligible = (F.col("n_words") >= least_words).cast("long")
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("eligible", eligible)
    order = [("eligible", False), ("score", False), ("doc_id", True), ("weight", True), ("n_features", True)]
    path = new_location(docs.sparkSession, "resample-scores")  # ordering reads the rows twice
    scored.write.parquet(path)
    placed = positions(docs.sparkSession.read.schema(scored.schema).parquet(path), order, sums=["eligible"])
    drawn = F.col(BEFORE) < F.floor(F.col("_total_eligible") * percent / 100)
    rank = F.when(drawn, F.col(BEFORE) + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def draw(docs: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The drawn documents with all their columns. Of rows that share an id, all come if one is drawn."""
    drawn = resample(docs, target, **options).where("rank is not null").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_drawn"]), "left_semi")
