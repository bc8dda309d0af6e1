"""Toxicity of texts by a factorization machine over hashed terms.

A term is a word or the beginning of one. Besides a weight, every term has a short vector;
the product of two terms' vectors tells what their meeting in one text adds, such as an
insult next to a group's name, where each by itself is harmless.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.words import Words, mix, slices

#: Bytes of a word that count as its beginning.
STEM = 7
#: Distinct terms of one text that training reads; of more, it takes those with the least hashes.
TERMS = 4000


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct terms of each text, one text after the other, and the text of each."""
    words = Words(texts, lower=True, plain=True)
    text = np.repeat(np.arange(len(texts)), words.counts())
    whole = words.hashes()
    long = words.ends - words.starts > STEM
    words.starts, words.ends = words.starts[long], words.starts[long] + STEM
    terms, text = np.concatenate([whole, mix(~words.hashes())]), np.concatenate([text, text[long]])
    order = np.lexsort((terms, text))
    terms, text = terms[order], text[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
    return terms[new], text[new]


@dataclass
class Machine:
    """A factorization machine over known terms. `weights` has a row for each: its weight, then its vector."""

    terms: np.ndarray  # ascending
    weights: np.ndarray
    bias: float

    def find(self, terms: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.terms):
            return np.zeros(0, np.int64), text[:0]
        at = np.searchsorted(self.terms, terms)
        known = self.terms[np.minimum(at, len(self.terms) - 1)] == terms
        return at[known], text[known]

    def raw(self, at: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores of texts from their known terms, in order of text, and the sums of the terms' weights."""
        rows, sums = self.weights[at], np.zeros((texts, self.weights.shape[1]))
        squares = np.zeros(texts)
        heads = np.flatnonzero(np.diff(text, prepend=-1))
        if len(heads):
            sums[text[heads]] = np.add.reduceat(rows, heads)
            squares[text[heads]] = np.add.reduceat((rows[:, 1:] ** 2).sum(axis=1), heads)
        return self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, sums

    def chances(self, texts: pa.Array) -> np.ndarray:
        return chance(self.raw(*self.find(*terms_of(texts)), len(texts))[0])


def chance(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def fit(
    terms: np.ndarray,
    text: np.ndarray,
    toxic: np.ndarray,
    vocabulary: int = 20_000,
    evidence: float = 10.0,
    factors: int = 4,
    epochs: int = 12,
    rate: float = 0.1,
    shrink: float = 1e-4,
    seed: int = 1,
) -> Machine:
    """Fit to the distinct terms of texts and whether each text is toxic, with both labels of equal weight.

    Only terms that are spread unevenly over the labels, with a chi-square of `evidence` or
    more, are learnt, and of these the `vocabulary` strongest.
    """
    known, at = np.unique(terms, return_inverse=True)
    labelled = np.maximum(1, [(~toxic).sum(), toxic.sum()])
    held = np.stack([np.bincount(at[toxic[text] == label], minlength=len(known)) for label in (False, True)])
    share = held.sum(axis=0) / labelled.sum()
    uneven = (held[1] / labelled[1] - held[0] / labelled[0]) ** 2 / np.maximum(share * (1 - share) * (1 / labelled).sum(), 1e-9)
    chosen = np.argsort(-uneven, kind="stable")[:vocabulary]
    chosen = np.sort(chosen[uneven[chosen] >= evidence])
    rng = np.random.default_rng(seed)
    weights = np.column_stack([np.zeros(len(chosen)), rng.normal(0, 0.01, (len(chosen), factors))])
    model = Machine(known[chosen], weights, 0.0)
    if not len(chosen):
        return model
    at, text = model.find(terms, text)
    first = np.searchsorted(text, np.arange(len(toxic) + 1))
    speed = np.full_like(weights, 1e-6)
    pace = 1e-6
    for _ in range(epochs):
        order = rng.permutation(len(toxic))
        for start in range(0, len(order), 128):
            rows = order[start : start + 128]
            sizes = first[rows + 1] - first[rows]
            of = np.repeat(np.arange(len(rows)), sizes)
            here = at[np.arange(sizes.sum()) + np.repeat(first[rows] - np.cumsum(sizes) + sizes, sizes)]
            score, sums = model.raw(here, of, len(rows))
            slope = (chance(score) - toxic[rows]) * (0.5 * len(toxic) / labelled)[toxic[rows].astype(int)]
            used, place = np.unique(here, return_inverse=True)
            step = np.empty((len(here), weights.shape[1]))
            step[:, 0] = slope[of]
            step[:, 1:] = slope[of, None] * (sums[of, 1:] - weights[here, 1:])
            by_term = np.argsort(place, kind="stable")
            step = np.add.reduceat(step[by_term], np.searchsorted(place[by_term], np.arange(len(used)))) + shrink * len(rows) * weights[used]
            speed[used] += step**2
            weights[used] -= rate * step / np.sqrt(speed[used])
            pace += slope.sum() ** 2
            model.bias -= rate * slope.sum() / np.sqrt(pace)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10_000, **options: float) -> Machine | None:
    """Fit a machine on labelled documents; None unless both labels occur.

    `labels` has `doc_id` and `toxic` (1 or 0); a document with both labels is toxic. About
    `sample` labelled documents are used, half of them toxic if there are enough, chosen by a
    hash of their ids. Documents that share an id count as one, with the least of their texts.
    """
    told = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    counts = {row.toxic: row["count"] for row in told.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("toxic"), sample / 2 / counts[True]).otherwise(sample / 2 / counts[False])
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(told.where(place < share)), "doc_id")

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start, stop in slices(part["text"]):
                rows = part.slice(start, stop - start)
                terms, text = terms_of(rows["text"])
                by_text = np.split(terms, np.searchsorted(text, np.arange(1, len(rows))))
                packed = pa.array([found[:TERMS].tobytes() for found in by_text], pa.binary())
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["toxic"], packed], ["doc_id", "toxic", "terms"])

    single = texts.groupBy("doc_id").agg(F.first("toxic").alias("toxic"), F.min("text").alias("text"))
    schema = T.StructType([docs.schema["doc_id"]]).add("toxic", "boolean").add("terms", "binary")
    rows = sorted(single.mapInArrow(read, schema).collect())
    toxic = np.array([row.toxic for row in rows], bool)
    if toxic.all() or not toxic.any():
        return None
    terms = [np.frombuffer(row.terms, np.uint64) for row in rows]
    return fit(np.concatenate(terms), np.repeat(np.arange(len(rows)), [len(t) for t in terms]), toxic, **options)


def score_toxicity(docs: DataFrame, model: Machine | None) -> DataFrame:
    """Per row `doc_id` and `score`, the chance that the text is toxic.

    A null text counts as an empty one. Without a model every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start, stop in slices(part["text"]):
                rows = part.slice(start, stop - start)
                chances = shared.value.chances(rows["text"]) if shared.value else np.zeros(len(rows))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(chances)], schema.names)

    schema = T.StructType([docs.schema["doc_id"]]).add("score", "double")
    return docs.select("doc_id", "text").mapInArrow(score, schema)
