"""Removal of passages that occur earlier in the corpus, at any place in any document.

Windows are compared level by level, each twice as long as the last. The first level
has windows of half the wanted length, and of these only the least by hash inside
each wanted window: equal windows hold the same least half, so none is missed while
most halves are never compared. A half that occurs once is done with. Halves that
repeat are extended to the whole windows around them, and every such window but the
earliest is marked.

A task first compares the halves of its own texts, so a passage that a large part of
the corpus shares reaches the shuffle about once for each megabyte of text, not once
for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.words import Words, follow, slices, windows

#: Bytes of a window's hash that travel with its half; the half's own hash adds eight.
TAG_BYTES = 5
HALVES = "half long, doc_id long, text_tag int, start int, lead int, repeats long, tags binary"
LAST = np.iinfo(np.int64).max


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """Position of the least of `size` values from each position on, the leftmost on a tie."""
    keyed = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while 2 * span <= size:
        keyed = np.minimum(keyed[:-span], keyed[span:])
        span *= 2
    if span < size:
        keyed = np.minimum(keyed[: span - size], keyed[size - span :])
    return (keyed & np.uint64(0xFFFFFFFF)).astype(np.int64)


def halves(texts: pa.Array, doc_ids: np.ndarray, text_tags: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """The chosen half-length windows of some texts with the whole windows around each.

    `start` is the first whole window (in words of its text) that chose the half,
    `lead` the distance from there to the half, and `tags` has a hash for each of them.
    """
    words = Words(texts)
    half = (window + 1) // 2
    owner = np.repeat(np.arange(len(texts)), words.counts())
    starts = np.flatnonzero(owner[: len(owner) - window + 1] == owner[window - 1 :]) if len(owner) >= window else owner[:0]
    if not len(starts):
        return {"half": np.zeros(0, np.int64)}
    short = windows(words.hashes(), half)
    whole = follow(short[: len(owner) - window + 1], short[window - half :])[starts]
    chosen = _least(short, window - half + 1)[starts]
    runs = np.flatnonzero(np.diff(chosen, prepend=-1))  # a half belongs to one text, and its windows are neighbours
    first, at = starts[runs], chosen[runs]
    return {
        "half": short[at].view(np.int64),
        "doc_id": doc_ids[owner[first]],
        "text_tag": text_tags[owner[first]],
        "start": first - words.first[owner[first]],
        "lead": at - first,
        "repeats": np.zeros(len(runs), np.int64),
        "ends": np.append(runs[1:], len(starts)),
        "tags": whole.view(np.uint8).reshape(-1, 8)[:, -TAG_BYTES:],
    }


def mark_repeats(found: dict[str, np.ndarray]) -> None:
    """Set the bit in `repeats` of every window that has an equal one earlier among the rows."""
    order = np.argsort(found["half"], kind="stable")
    same = np.flatnonzero(np.diff(found["half"][order]) == 0)
    rows = np.unique(order[np.concatenate([same, same + 1])])
    if not len(rows):
        return
    ends = found["ends"]
    begins = np.append(0, ends[:-1])
    sizes = (ends - begins)[rows]
    row = np.repeat(rows, sizes)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    tags = np.zeros((len(row), 8), np.uint8)
    tags[:, :TAG_BYTES] = found["tags"][begins[row] + offset]
    # Equal windows have their half at the same distance.
    place = follow(found["half"][row].view(np.uint64), (found["lead"][row] - offset).astype(np.uint64))
    key, doc, start = follow(place, tags.view(np.uint64).ravel()), found["doc_id"][row], found["start"][row] + offset
    order = np.lexsort((start, doc, key))
    key, doc, start = key[order], doc[order], start[order]
    heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    head = np.repeat(heads, np.diff(np.append(heads, len(key))))
    later = order[(doc != doc[head]) | (start != start[head])]  # a repeated row is no earlier place
    np.bitwise_or.at(found["repeats"], row[later], np.int64(1) << offset[later])


def _batch(found: dict[str, np.ndarray]) -> pa.RecordBatch:
    bounds = (np.append(0, found["ends"]) * TAG_BYTES).astype(np.int32)
    tags = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(found["tags"]))]
    columns = [found[c] for c in ("half", "doc_id")] + [found[c].astype(np.int32) for c in ("text_tag", "start", "lead")]
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, (*columns, found["repeats"])), pa.Array.from_buffers(pa.binary(), len(bounds) - 1, tags)],
        ["half", "doc_id", "text_tag", "start", "lead", "repeats", "tags"],
    )


def _arrays(part: pa.Table) -> dict[str, np.ndarray]:
    found = {c: part[c].to_numpy() for c in part.column_names if c != "tags"}
    tags = part["tags"].combine_chunks()
    tags = tags if isinstance(tags, pa.Array) else pa.concat_arrays(tags.chunks)
    bounds = np.frombuffer(tags.buffers()[1], np.int32)[tags.offset : tags.offset + len(tags) + 1]
    data = np.frombuffer(tags.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return found | {
        "repeats": found["repeats"].copy(),
        "ends": (bounds[1:] - bounds[0]) // TAG_BYTES,
        "tags": data.reshape(-1, TAG_BYTES),
    }


def repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Windows of `window` words that have an equal one earlier: by document id, then by place.

    Rows (doc_id, text_tag, start, repeats) say that the windows at `start` plus each
    set bit of `repeats` are repeated; `text_tag` is a hash of the text. Documents
    without an id come last.
    """
    if not 2 <= window <= 120:
        raise ValueError("a window has 2 to 120 words")

    def choose(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            doc_ids, tags = part["doc_id"].to_numpy(), part["text_tag"].to_numpy()
            for start, stop in slices(part["text"]):
                found = halves(part["text"].slice(start, stop - start), doc_ids[start:stop], tags[start:stop], window)
                if len(found["half"]):
                    mark_repeats(found)
                    # What repeats in full has nothing left to compare: spread it out by place.
                    sizes = np.diff(found["ends"], prepend=0)
                    done = found["repeats"] == (np.int64(1) << sizes) - 1
                    spread = follow(found["doc_id"].view(np.uint64), found["start"].astype(np.uint64)).view(np.int64)
                    found["half"] = np.where(done, spread, found["half"])
                    yield _batch(found)

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by half; the last one of a batch may go on in the next."""
        rest: list[pa.RecordBatch] = []

        def marked(table: pa.Table) -> pa.RecordBatch:
            found = _arrays(table)
            mark_repeats(found)
            hit = found["repeats"] != 0
            columns = ("doc_id", "text_tag", "start", "repeats")
            return pa.RecordBatch.from_arrays([pa.array(found[c][hit]) for c in columns], list(columns))

        for part in parts:
            half = part["half"].to_numpy()
            if not len(half):
                continue
            cut = int(np.searchsorted(half, half[-1]))
            if cut or (rest and rest[-1]["half"][-1].as_py() != half[-1]):
                yield marked(pa.Table.from_batches([*rest, part.slice(0, cut)]))
                rest = []
            rest.append(part.slice(cut))
        if rest:
            yield marked(pa.Table.from_batches(rest))

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST)))
    rows = docs.where("text is not null").select(doc_id.alias("doc_id"), F.hash("text").alias("text_tag"), "text")
    return (
        rows.mapInArrow(choose, HALVES)
        .repartition("half")
        .sortWithinPartitions("half")
        .mapInArrow(compare, "doc_id long, text_tag int, start int, repeats long")
    )


def without_windows(words: list[bytes], starts: np.ndarray, window: int) -> list[bytes]:
    """The words that none of the windows at `starts` covers."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return list(compress(words, np.cumsum(edges[:-1]) == 0))


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a window of `window` words that occurs earlier in the corpus.

    Returns per row `doc_id`, `text` (the words that stay, joined by one space),
    `n_words` and `n_removed`. Windows are judged on the texts as given. A null text
    has no words and becomes empty. Rows that repeat an id and its text count as one
    document, and those without an id as one that comes last.
    """
    marked = repeated_windows(docs, window).groupBy("doc_id", "text_tag").agg(
        F.collect_list("start").alias("starts"), F.collect_list("repeats").alias("repeats")
    )

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for part in parts:
            texts = [packer.compress(text or b"") for text in part["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_tag"], pa.array(texts, pa.binary())], names)

    def remove(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker, bits = zstandard.ZstdDecompressor(), np.arange(63)
        for whole in parts:
            for at in range(0, whole.num_rows, 1000):
                part, out = whole.slice(at, 1000), []
                for packed, starts, repeats in zip(part["packed"], part["starts"], part["repeats"]):
                    words = kept = unpacker.decompress(packed.as_py()).split()
                    if starts.is_valid:
                        begin, mask = starts.values.to_numpy(), repeats.values.to_numpy()
                        row, bit = np.nonzero((mask[:, None] >> bits) & 1)
                        kept = without_windows(words, begin[row] + bit, window)
                    out.append((b" ".join(kept), len(words), len(words) - len(kept)))
                texts, sizes, removed = zip(*out)
                columns = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes), pa.array(removed)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", "text", "n_words", "n_removed"])

    names, doc_id = ["doc_id", "text_tag", "packed"], docs.schema["doc_id"]
    fields = [T.StructField("text_tag", T.IntegerType()), T.StructField("packed", T.BinaryType())]
    texts = docs.select("doc_id", F.hash("text").alias("text_tag"), "text").mapInArrow(pack, T.StructType([doc_id, *fields]))
    keyed = texts.withColumn("place", F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST))))
    counts = [T.StructField(c, T.LongType()) for c in ("n_words", "n_removed")]
    return (
        keyed.join(marked.withColumnRenamed("doc_id", "place"), ["place", "text_tag"], "left")
        .select("doc_id", "packed", "starts", "repeats")
        .mapInArrow(remove, T.StructType([doc_id, T.StructField("text", T.StringType()), *counts]))
    )
