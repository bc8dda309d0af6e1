"""Removal of lines that many documents share, against a growing index of line hashes.

The index is a set of sorted runs in levels. A run holds line hashes with the number
of documents that have them; lines that reach the limit are marked as common. Each
batch of documents is anti-joined with the common lines of all runs, and what is left
becomes a run of its own. When a level has `fanout` runs they are merged into one run
of the next level. A batch thus costs its own size, the common lines and a share of the
merges, never a new count of everything before it. The index stays in its folder and
can be opened again for later batches.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.words import row_key
from marketlens.sources.warehouse import committed_folders, new_location

BLANK = b" \t\n\v\f\r"
KEY = ["key_1", "key_2"]


def line_key(line: bytes) -> bytes:
    """The line without blanks at its ends and with A-Z in lower case."""
    return line.strip(BLANK).lower()


def _digest(key: bytes) -> tuple[int, int]:
    both = blake2b(key, digest_size=16).digest()
    return int.from_bytes(both[:8], "big", signed=True), int.from_bytes(both[8:], "big", signed=True)


def _keys(text: bytes | None, min_chars: int) -> set[bytes]:
    """Distinct line keys of at least `min_chars` code points."""
    keys = {line_key(line) for line in (text or b"").split(b"\n")}
    return {k for k in keys if len(k) >= min_chars and (min_chars <= 1 or len(k.decode()) >= min_chars)}


class Run(NamedTuple):
    """A stored run; it covers the batches from `first` to `last`."""

    level: int
    first: int
    last: int
    path: str


class LineRuns:
    """Levelled runs of line hashes with the number of documents that hold each line.

    Runs are Parquet tables sorted by hash under `folder`, which all executors share. A
    folder that already has runs is opened with them. A run counts once it is complete, and
    a merged run then stands for those it covers, so a stop at any point loses no batch
    that was added.
    """

    def __init__(self, spark: SparkSession, min_docs: int, folder: str | None = None, fanout: int = 4):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.folder = folder or new_location(spark, "line-runs")
        self.runs: list[Run] = []
        found = []
        for path in committed_folders(spark, self.folder):
            level, first, last, _ = path.rsplit("/", 1)[1].split("-")
            found.append(Run(int(level), int(first), int(last), path))
        for run in sorted(found, reverse=True):
            if not any(other.first <= run.first and run.last <= other.last for other in self.runs):
                self.runs.append(run)

    def _write(self, counts: DataFrame, level: int, first: int, last: int) -> Run:
        run = counts.groupBy(*KEY).agg(F.sum("docs").alias("docs")).withColumn("common", F.col("docs") >= self.min_docs)
        path = f"{self.folder}/{level}-{first}-{last}-{uuid.uuid4().hex}"
        run.sortWithinPartitions("common", *KEY).write.parquet(path)
        return Run(level, first, last, path)

    def _read(self, runs: list[Run]) -> DataFrame:
        schema = "key_1 long, key_2 long, docs long, common boolean"
        return self.spark.read.schema(schema).parquet(*[run.path for run in runs])

    def add(self, counts: DataFrame) -> None:
        """Add a batch: rows (key_1, key_2, docs), a key on any number of rows."""
        if self.runs:
            common = self._read(self.runs).where("common").select(*KEY)
            counts = counts.join(common.hint("merge"), KEY, "left_anti")
        batch = max((run.last for run in self.runs), default=-1) + 1
        self.runs.append(self._write(counts, 0, batch, batch))
        level = 0
        while len(full := [run for run in self.runs if run.level == level]) >= self.fanout:
            merged = self._write(self._read(full), level + 1, min(r.first for r in full), max(r.last for r in full))
            self.runs = [run for run in self.runs if run not in full] + [merged]
            level += 1

    def common(self) -> DataFrame:
        """Keys of the lines that at least `min_docs` documents hold."""
        counts = self._read(self.runs).groupBy(*KEY).agg(F.sum("docs").alias("docs"))
        return counts.where(F.col("docs") >= self.min_docs).select(*KEY)


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4, folder: str | None = None
) -> DataFrame:
    """Documents without the lines whose key occurs in at least `min_docs` documents.

    All columns of `docs` stay; `text` holds the remaining lines joined by a line
    feed. Two columns are added: `n_lines` before and `n_dropped` (they replace
    columns of those names). A null text counts as one empty line and becomes empty;
    each row counts as a document of its own, so repeated rows raise the counts.
    Documents enter the index in `batches` parts; the result doesn't depend on them.
    With a `folder` the index is kept there: lines of the documents added in earlier calls
    count, too, so call it with new documents only. An index belongs to one `min_docs`.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch"), "text", *row_key(docs, "row_"))

    def counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found: Counter = Counter()
            for batch, text in zip(part["batch"].to_pylist(), part["text"].cast(pa.binary()).to_pylist()):
                found.update((batch, key) for key in _keys(text, min_chars))
            digests = [(batch, *_digest(key), n) for (batch, key), n in found.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in (zip(*digests) if digests else ([],) * 4)],
                ["batch", *KEY, "docs"],
            )

    def lines(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            owners, digests = [], []
            for i, text in enumerate(part["text"].cast(pa.binary()).to_pylist()):
                for key in _keys(text, min_chars):
                    owners.append(i)
                    digests.append(_digest(key))
            own = part.select(["row_1", "row_2"]).take(pa.array(owners, pa.int64()))
            both = [pa.array(column, pa.int64()) for column in (zip(*digests) if digests else ([], []))]
            yield pa.RecordBatch.from_arrays([*own.columns, *both], ["row_1", "row_2", *KEY])

    seen = new_location(spark, "line-counts")
    keyed.select("batch", "text").mapInArrow(counts, "batch long, key_1 long, key_2 long, docs long").write.partitionBy(
        "batch"
    ).parquet(seen)
    index = LineRuns(spark, min_docs, folder)
    for batch in range(batches):
        rows = spark.read.schema("key_1 long, key_2 long, docs long, batch long").parquet(seen)
        index.add(rows.where(F.col("batch") == batch).drop("batch"))

    hits = (
        keyed.select("text", "row_1", "row_2")
        .mapInArrow(lines, "row_1 long, row_2 long, key_1 long, key_2 long")
        .join(index.common(), KEY)
        .groupBy("row_1", "row_2")
        .agg(F.collect_set(F.struct(*KEY)).alias("common"))
    )
    return _without(docs, hits, min_chars)


def _without(docs: DataFrame, hits: DataFrame, min_chars: int) -> DataFrame:
    """Join each document with its common line keys and take those lines out."""
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # One struct holds the document, so its column names can't clash with those of the join.
    left = docs.select(F.struct(*[docs[c] for c in kept if c != "text"]).alias("doc"), "text", *row_key(docs, "row_"))
    joined = left.join(hits, ["row_1", "row_2"], "left").select("doc", "text", "common")

    def drop(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, sizes, dropped = [], [], []
            for text, common in zip(part["text"].cast(pa.binary()).to_pylist(), part["common"].to_pylist()):
                rows = (text or b"").split(b"\n")
                gone = {(c["key_1"], c["key_2"]) for c in common or ()}
                keys = _keys(text, min_chars) if gone else ()
                out = {key for key in keys if _digest(key) in gone}
                left = [row for row in rows if line_key(row) not in out] if out else rows
                texts.append(b"\n".join(left))
                sizes.append(len(rows))
                dropped.append(len(rows) - len(left))
            yield pa.RecordBatch.from_arrays(
                [part["doc"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes), pa.array(dropped)],
                ["doc", "text", "n_lines", "n_dropped"],
            )

    counts = [T.StructField(c, T.LongType()) for c in ("n_lines", "n_dropped")]
    out = joined.mapInArrow(drop, T.StructType([*joined.schema.fields[:2], *counts]))
    return out.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in kept], "n_lines", "n_dropped")
