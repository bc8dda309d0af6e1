"""Quality rules as a cascade: the rule that rejects most per second of work comes first.

Every rule compares one measure of the text with a limit. A task tries all rules
on its first documents, notes what each costs and how often it rejects, and orders
them by rejections per cost; from then on a rule only sees what the rules before
it have passed. A document is kept if no rule rejects it, so the order changes the
time but never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketlens.llm.words import _SPACE, Words, follow, slices, windows


def _bytes(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


SYMBOL, UPPER, LETTER = _bytes("#*$%&|<>"), np.zeros(256, bool), np.zeros(256, bool)
UPPER[65:91] = LETTER[65:91] = LETTER[97:123] = True
POINT = (np.arange(256) & 0xC0) != 0x80  # the first byte of each code point
SHOUT = _bytes("!")


@dataclass
class Texts:
    """Texts under test, with the measures taken so far."""

    column: pa.Array
    taken: dict[str, np.ndarray] = field(default_factory=dict)
    _words: Words | None = None

    @property
    def words(self) -> Words:
        self._words = self._words or Words(self.column)
        return self._words

    def __getitem__(self, measure: str) -> np.ndarray:
        if measure not in self.taken:
            self.taken[measure] = MEASURES[measure](self)
        return self.taken[measure]

    def where(self, kept: np.ndarray) -> Texts:
        if kept.all():
            return self
        words = self._words and self._words.where(kept)
        return Texts(self.column.filter(pa.array(kept)), {k: v[kept] for k, v in self.taken.items()}, words)

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes in each text."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.words.bounds[1:]] - total[self.words.bounds[:-1]]


def repeated_words(texts: Texts) -> np.ndarray:
    """Words inside three-word windows that occur at least twice in their text."""
    words = texts.words
    owner = np.repeat(np.arange(len(texts.column)), words.counts())
    covered = np.zeros(len(owner) + 1, np.int64)
    if len(owner) > 2:
        inside = np.flatnonzero(owner[:-2] == owner[2:])
        keys = follow(windows(words.hashes(), 3)[inside], owner[inside].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        repeated = np.zeros(len(keys), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        marks = np.zeros(len(owner), bool)
        for shift in range(3):
            marks[inside[repeated] + shift] = True
        np.cumsum(marks, out=covered[1:])
    return covered[words.first[1:]] - covered[words.first[:-1]]


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    words, out = texts.words, []
    data = words.data.tobytes()
    for start, end in zip(words.bounds[:-1], words.bounds[1:]):
        lines = [line for line in data[start:end].split(b"\n") if line.strip(b" \t\v\f\r")]
        out.append(len(lines) - len(set(lines)))
    return np.array(out, np.int64)


MEASURES: dict[str, Callable[[Texts], np.ndarray]] = {
    "n_words": lambda t: t.words.counts(),
    "word_chars": lambda t: t.sums((POINT & ~_SPACE)[t.words.data]),
    "n_symbols": lambda t: t.sums(SYMBOL[t.words.data]),
    "n_shouts": lambda t: t.sums(SHOUT[t.words.data]),
    "n_upper": lambda t: t.sums(UPPER[t.words.data]),
    "n_letters": lambda t: t.sums(LETTER[t.words.data]),
    "n_dup_lines": repeated_lines,
    "n_repeat_words": repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose measure exceeds `most` parts, or falls below `least` parts, of another measure (or of 1)."""

    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def rejects(self, texts: Texts) -> np.ndarray:
        value, base = texts[self.measure], texts[self.per] if self.per else 1
        out = np.zeros(len(texts.column), bool)
        if self.least is not None:
            out |= value < self.least * base
        if self.most is not None:
            out |= value > self.most * base
        return out


BASE_RULES = (Rule("n_words", least=50), Rule("n_repeat_words", "n_words", most=0.5))
MORE_RULES = (
    Rule("n_symbols", "n_words", most=0.2),
    Rule("n_shouts", "n_words", most=0.3),
    Rule("n_upper", "n_letters", most=0.5),
    Rule("word_chars", "n_words", most=20),
)


class Cascade:
    """Rules in the order that pays best, learnt from the first `sample` texts it sees."""

    def __init__(self, rules: tuple[Rule, ...], sample: int = 200):
        self.order, self.sample, self.seen = list(rules), sample, 0
        self.cost, self.rejected = dict.fromkeys(rules, 1e-9), dict.fromkeys(rules, 0)

    def keeps(self, texts: Texts) -> np.ndarray:
        if self.seen < self.sample:
            return self._learn(texts)
        kept = np.zeros(len(texts.column), bool)
        alive = np.arange(len(kept))
        for rule in self.order:
            passed = ~rule.rejects(texts)
            alive, texts = alive[passed], texts.where(passed)
        kept[alive] = True
        return kept

    def _learn(self, texts: Texts) -> np.ndarray:
        kept = np.ones(len(texts.column), bool)
        words = texts.words  # split once for all rules, so it is no rule's cost
        for rule in self.order:
            alone = Texts(texts.column, _words=words)
            began = time.perf_counter()
            out = rule.rejects(alone)
            self.cost[rule] += time.perf_counter() - began
            self.rejected[rule] += int(out.sum())
            kept &= ~out
        self.seen += len(kept)
        if self.seen >= self.sample:
            self.order.sort(key=lambda rule: -self.rejected[rule] / self.cost[rule])
        return kept


def _texts(part: pa.RecordBatch) -> Iterator[tuple[int, int, Texts]]:
    column = part["text"]
    for start, stop in slices(column):
        yield start, stop, Texts(column.slice(start, stop - start))


def measure_quality(
    docs: DataFrame,
    measures: tuple[str, ...] = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    base: tuple[Rule, ...] = BASE_RULES,
    more: tuple[Rule, ...] = MORE_RULES,
) -> DataFrame:
    """Per document its `doc_id`, the named measures, `base_failed` and `kept`.

    `base_failed` tells whether one of the `base` rules rejects the document; the
    others then go through the cascade of `more` rules. A null text has no words.
    """

    def judge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(more)
        for part in parts:
            for start, stop, texts in _texts(part):
                values = [texts[m] for m in measures]
                failed = np.any([rule.rejects(texts) for rule in base], axis=0)
                kept = ~failed
                kept[kept] = cascade.keeps(texts.where(kept))
                columns = [pa.array(v) for v in (*values, failed, kept)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].slice(start, stop - start), *columns],
                    ["doc_id", *measures, "base_failed", "kept"],
                )

    fields = [docs.schema["doc_id"], *(T.StructField(m, T.LongType()) for m in measures)]
    fields += [T.StructField(c, T.BooleanType()) for c in ("base_failed", "kept")]
    return docs.select("doc_id", "text").mapInArrow(judge, T.StructType(fields))


def drop_low_quality(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns. Null and empty texts have no words and go."""

    def keep(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for part in parts:
            kept = [cascade.keeps(texts) for _, _, texts in _texts(part)]
            if kept:
                yield part.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(keep, docs.schema)
