"""A text quality classifier without labelled texts.

Overlapping heuristics each call a text good, bad, or abstain. The votes of all
documents are counted by pattern, and expectation-maximisation on those counts
estimates how often each heuristic votes what on good and on bad texts, and with that
the chance that a text with a given pattern is good. These chances are the targets of
a linear scorer on hashed character n-grams, which then judges every text by itself,
also where the heuristics abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm import linear
from marketlens.llm.quality import Texts
from marketlens.llm.words import slices

BAD, ABSTAIN, GOOD = 0, 1, 2


@dataclass(frozen=True)
class Labeller:
    """Votes by the ratio of two measures: good up to one limit, bad from another, else it abstains."""

    measure: str
    per: str
    good: float
    bad: float
    least_words: int = 10

    def votes(self, texts: Texts) -> np.ndarray:
        ratio = texts[self.measure] / np.maximum(texts[self.per], 1)
        votes = np.where(ratio >= self.bad, BAD, np.where(ratio <= self.good, GOOD, ABSTAIN))
        return np.where(texts["n_words"] < self.least_words, ABSTAIN, votes)


LABELLERS = (
    Labeller("n_symbols", "n_words", good=0.02, bad=0.2),
    Labeller("n_shouts", "n_words", good=0.05, bad=0.3),
    Labeller("n_upper", "n_letters", good=0.1, bad=0.5),
    Labeller("n_repeat_words", "n_words", good=0.1, bad=0.4),
    Labeller("n_dup_lines", "n_words", good=0.01, bad=0.05),
)


def vote_patterns(docs: DataFrame, labellers: tuple[Labeller, ...] = LABELLERS) -> DataFrame:
    """Documents with `votes`, one digit for each labeller."""

    def vote(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start, stop in slices(part["text"]):
                rows = part.slice(start, stop - start)
                texts = Texts(rows["text"])
                votes = np.stack([labeller.votes(texts) for labeller in labellers], axis=1)
                patterns = pa.array(["".join(map(str, row)) for row in votes.tolist()], pa.string())
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["text"], patterns], ["doc_id", "text", "votes"])

    fields = [docs.schema["doc_id"], T.StructField("text", T.StringType()), T.StructField("votes", T.StringType())]
    return docs.select("doc_id", "text").mapInArrow(vote, T.StructType(fields))


def chances_of_good(counts: dict[str, int], rounds: int = 500) -> dict[str, float]:
    """For each vote pattern the chance that its text is good, by expectation-maximisation.

    Texts are good or bad in one of several ways, one for each heuristic to start with,
    as a text that is bad in one way may look good to all other heuristics. Each way has
    its own estimate of how often every heuristic calls it bad. Abstaining tells nothing.
    """
    patterns = sorted(counts)
    votes = np.array([[int(v) for v in pattern] for pattern in patterns])
    weight = np.array([counts[pattern] for pattern in patterns], float)
    bad, good = (votes == BAD).astype(float), (votes == GOOD).astype(float)
    # Column 0 is for good texts; any bad vote makes that unlikely at first.
    member = np.column_stack([np.where(bad.any(axis=1), 0.05, 1.0), bad])
    member /= member.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        held = member * weight[:, None]
        calls_bad = (held.T @ bad + 0.01) / (held.T @ (bad + good) + 0.02)
        size = (held.sum(axis=0) + 1e-3) / (held.sum() + 1e-3 * held.shape[1])
        before = member
        member = linear.softmax(np.log(size) + bad @ np.log(calls_bad).T + good @ np.log(1 - calls_bad).T)
        if np.abs(member - before).max() < 1e-6:
            break
    return dict(zip(patterns, member[:, 0].tolist()))


def learn_quality(docs: DataFrame, sample: int = 4000) -> linear.Classifier | None:
    """Fit the scorer; None if there are no texts.

    Votes and n-gram rarities are counted over all documents. The weights are fitted on
    about `sample` texts, as many from likely good as from likely bad ones where there are
    enough, chosen by a hash of id and text.
    """
    voted = vote_patterns(docs.where("text is not null and text != ''"))
    counts = {row.votes: row["count"] for row in voted.groupBy("votes").count().collect()}
    if not counts:
        return None
    chances = chances_of_good(counts)
    sizes = [sum(n for p, n in counts.items() if (chances[p] >= 0.5) == good) for good in (False, True)]
    share = {p: sample / 2 / sizes[chance >= 0.5] for p, chance in chances.items()}
    wanted = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    chosen = sorted(voted.where(place < wanted[F.col("votes")]).select("text", "votes").collect())
    if not chosen:
        return None
    targets = np.array([[1 - chances[row.votes], chances[row.votes]] for row in chosen])
    texts, rarity = [row.text for row in chosen], linear.rarity(docs, False)
    return linear.train(texts, targets, ["bad", "good"], rarity, False, epochs=8, absolute=0.005, squared=0.001)


def score_quality(docs: DataFrame, model: linear.Classifier | None, least: float = 0.5) -> DataFrame:
    """Per document `doc_id`, `quality` (the chance that the text is good) and `good` (whether it is `least` or more).

    A null or empty text has quality 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in parts:
            texts = (value.as_py() for value in part["text"])
            scores = np.array([float(model.probabilities(text)[1]) if model and text else 0.0 for text in texts])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(scores, pa.float64()), pa.array(scores >= least, pa.bool_())], schema.names
            )

    schema = T.StructType([docs.schema["doc_id"]]).add("quality", "double").add("good", "boolean")
    return docs.select("doc_id", "text").mapInArrow(score, schema)
