"""Benchmark passages in a corpus, word for word or rephrased, by latent semantic retrieval.

Items are taken in blocks. For each block, the corpus and the items are passages of
TF-IDF weights over the items' telling terms, and a randomised singular value
decomposition, summed up over all passages in one pass, gives the latent space. A
second pass compares every passage with every item of the block, or with each piece of
a long one, by their cosine in that space. What comes near is compared word by word: the longest common subsequence
must hold most of the item, or half of it together with its answer, the item's last
sentence.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketlens.llm.sums import array_sum
from marketlens.llm.words import SLICE_BYTES, Words, slices


@dataclass
class Space:
    """Terms of a block of items, and their weighted places in the latent space."""

    terms: np.ndarray  # hashes, ascending
    places: np.ndarray  # a row for each term
    common: np.ndarray  # whether a term is too common to tell passages apart

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.terms & np.uint64(0xFFFF)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known words, ascending, and the index of each one's term."""
        at = np.flatnonzero(self.maybe[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        term = np.minimum(np.searchsorted(self.terms, hashes[at]), len(self.terms) - 1)
        known = self.terms[term] == hashes[at]
        return at[known], term[known]


@dataclass
class Passages:
    """Runs of `size` words of each text (the last may be shorter) and the known terms in them."""

    hashes: np.ndarray
    first: np.ndarray  # first run of each text
    at: np.ndarray  # places of the known words
    run: np.ndarray  # their runs
    term: np.ndarray  # and their terms
    starts: np.ndarray  # first word of each run

    def __init__(self, texts: pa.Array, size: int, space: Space):
        words = Words(texts, lower=True, plain=True)
        self.hashes, self.words = words.hashes(), words.first
        self.first = np.append(0, np.cumsum(-(-words.counts() // size)))
        text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.text, self.starts = text, words.first[text] + (np.arange(len(text)) - self.first[text]) * size
        self.at, self.term = space.find(self.hashes)
        self.run = np.searchsorted(self.starts, self.at, side="right") - 1

    def sums(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs that have known terms, and the sum of those terms' places in each."""
        heads = np.flatnonzero(np.diff(self.run, prepend=-1))
        return self.run[heads], np.add.reduceat(places[self.term], heads) if len(heads) else places[:0]


def _over(docs: DataFrame, size: int, space: Space, step: Callable[[Passages], np.ndarray], length: int) -> np.ndarray:
    """Sum of what `step` makes of all passages."""

    def run(part: pa.RecordBatch) -> np.ndarray:
        texts = part["text"]
        return sum((step(Passages(texts.slice(a, b - a), size, space)) for a, b in slices(texts, SLICE_BYTES * 3 // 2)), np.zeros(length))

    return array_sum(docs.select("text"), run, length)


def latent_space(docs: DataFrame, items: pa.Array, size: int, dims: int, most: float, seed: int = 7) -> Space:
    """Decompose the TF-IDF passages of a corpus and of some items, over the items' terms.

    Terms in more than a share `most` of the corpus passages are left out, but each item
    keeps its five rarest. Together the items weigh as much as the corpus, so that each
    has its place in the space.
    """
    own = Words(items, lower=True, plain=True)
    words = own.hashes()
    terms = np.unique(words)
    space = Space(terms, np.zeros((len(terms), 0)), np.zeros(len(terms), bool))

    def holding(passages: Passages) -> np.ndarray:
        """Number of passages, then of those that hold each term."""
        pairs = np.unique(passages.run * len(terms) + passages.term)
        return np.append(len(passages.starts), np.bincount(pairs % len(terms), minlength=len(terms)))

    counts = _over(docs, size, space, holding, 1 + len(terms))
    passages, held = max(1.0, counts[0]), counts[1:]
    common = held > most * passages
    for first, last in zip(own.first[:-1], own.first[1:]):
        item = np.searchsorted(terms, np.unique(words[first:last]))
        common[item[np.argsort(held[item], kind="stable")[:5]]] = False
    weight = np.where(common, 0.0, np.log((passages + 1) / (held + 1)) + 1)

    width = min(dims + 10, len(terms))
    probe = np.random.default_rng(seed).standard_normal((len(terms), width))
    weighted = (probe * weight[:, None]).astype(np.float32)
    told = Space(terms[~common], np.zeros((int((~common).sum()), 0)), common)
    back = np.flatnonzero(~common)

    def sketch(passages: Passages) -> np.ndarray:
        """The passages' matrix times its transpose times the probe."""
        runs, sums = passages.sums(weighted[back])
        out = np.zeros((len(terms), width))
        order = np.argsort(passages.term, kind="stable")
        heads = np.flatnonzero(np.diff(passages.term[order], prepend=-1))
        if len(heads):
            rows = sums[np.searchsorted(runs, passages.run[order])]
            out[back[passages.term[order][heads]]] = np.add.reduceat(rows, heads)
        return out.ravel()

    both = _over(docs, size, told, sketch, len(terms) * width), sketch(Passages(items, 1 << 30, told))
    corpus, benchmark = (sums.reshape(len(terms), width) for sums in both)
    share = max(1.0, float(held @ weight**2) / max(1e-9, float((weight[np.searchsorted(terms, words)] ** 2).sum())))
    image = weight[:, None] * (corpus + share * benchmark)
    # One-pass (Nystrom) decomposition: the image and the probe are enough to find the singular vectors.
    shift = 1e-9 * np.linalg.norm(image)
    image = image + shift * probe
    core = probe.T @ image
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    strong = values > values.max() * 1e-10
    left, _, _ = np.linalg.svd(image @ (vectors[:, strong] / np.sqrt(values[strong])), full_matrices=False)
    places = (weight[:, None] * left[:, :dims]).astype(np.float32)
    return Space(terms[~common], places[~common], common)


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with a bit of one number for each word of the item."""
    where: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    state = full
    for word in text.tolist():
        if hit := state & where.get(word, 0):
            state = (state + hit) | (state - hit)
    return len(item) - (state & full).bit_count()


def answer_of(text: str) -> str:
    """The last sentence or line that has a word."""
    parts = [part for part in re.split(r"[\n]+|(?<=[.?!])\s", text) if re.search(r"\w", part)]
    return parts[-1] if parts else ""


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    cosine: float = 0.45,
    verbatim: float = 0.75,
    rephrased: float = 0.5,
    size: int = 20,
    dims: int = 200,
    most: float = 0.02,
    block: int = 200,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: (doc_id, item_id, cosine, overlap).

    `overlap` is the share of the item's words in the longest common subsequence with the
    passage around the best hit; long items are sought in pieces, whose shares add up. From `verbatim` on it is enough by itself; from
    `rephrased` on, as much of the telling terms of the item's answer must be there. Items come in blocks of `block`,
    each with a latent space of `dims` dimensions. Null and empty texts match nothing;
    repeated documents and items are reported as often as they occur.
    """
    fields = [docs.schema["doc_id"], benchmark.schema["item_id"]]
    schema = T.StructType([*fields, *(T.StructField(c, T.DoubleType()) for c in ("cosine", "overlap"))])
    found = docs.sparkSession.createDataFrame([], schema)
    rows: list = []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        rows.append(row) if re.search(r"[^\W_]", row.text or "") else None
        if len(rows) == block:
            found, rows = found.union(_search(docs, rows, schema, cosine, verbatim, rephrased, size, dims, most)), []
    return found.union(_search(docs, rows, schema, cosine, verbatim, rephrased, size, dims, most)) if rows else found


def _search(docs, rows, schema, cosine, verbatim, rephrased, size, dims, most) -> DataFrame:
    texts = pa.array([row.text for row in rows])
    space = latent_space(docs, texts, 2 * size, dims, most)
    items = Passages(texts, 1 << 30, space)
    # Items longer than three runs are sought in pieces, as passages of the corpus are short.
    lengths = np.diff(items.words)
    counts = np.maximum(1, -(-lengths // (3 * size)))
    of_item = np.repeat(np.arange(len(rows)), counts)
    number = np.arange(len(of_item)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = items.words[of_item] + number * lengths[of_item] // counts[of_item]
    pieces = np.split(items.hashes, starts[1:])
    at = np.searchsorted(starts, items.at, side="right") - 1
    heads = np.flatnonzero(np.diff(at, prepend=-1))
    sums = np.add.reduceat(space.places[items.term], heads) if len(heads) else space.places[:0]
    targets = np.zeros((len(pieces), space.places.shape[1]), np.float32)
    targets[at[heads]] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    ids = pa.array([row.item_id for row in rows])
    found = [space.find(piece) for piece in pieces]
    telling, terms = [piece[place] for piece, (place, _) in zip(pieces, found)], [term.tolist() for _, term in found]
    answers = Words(pa.array([answer_of(row.text) for row in rows]), lower=True, plain=True)
    answers = np.split(answers.hashes(), answers.first[1:-1])
    answers = [answer[space.find(answer)[0]] if len(space.find(answer)[0]) else answer for answer in answers]
    told = np.bincount(of_item, [len(words) for words in telling], len(rows))
    shared = docs.sparkSession.sparkContext.broadcast((space, targets, terms, pieces, telling, answers))

    def compare(texts: pa.Array) -> Iterator[tuple[int, int, float, float]]:
        space, targets, terms, pieces, telling, answers = shared.value
        passages = Passages(texts, size, space)
        runs, sums = passages.sums(space.places)
        if not len(runs):
            return
        # Two neighbouring runs make a passage, so that any short item lies well inside one.
        joined = sums.copy()
        pairs = np.flatnonzero((np.diff(runs) == 1) & (passages.text[runs[1:]] == passages.text[runs[:-1]]))
        joined[pairs] += sums[pairs + 1]
        joined /= np.maximum(np.linalg.norm(joined, axis=1, keepdims=True), 1e-9)
        near = joined @ targets.T
        best: dict[tuple[int, int], dict[int, tuple[int, int, float, float]]] = {}
        for row, piece in zip(*np.nonzero(near >= cosine)):
            text, start, reach = passages.text[runs[row]], passages.starts[runs[row]], len(pieces[piece])
            around = slice(max(passages.words[text], start - reach), min(passages.words[text + 1], start + 2 * size + reach))
            known = set(passages.term[slice(*np.searchsorted(passages.at, (around.start, around.stop)))].tolist())
            if sum(term in known for term in terms[piece]) < rephrased * len(terms[piece]):
                continue  # too few telling terms, in whatever order
            words = passages.hashes[around]
            held, telling_held = common_words(pieces[piece], words), common_words(telling[piece], words)
            if held < rephrased * len(pieces[piece]) or telling_held < rephrased * len(telling[piece]):
                continue
            item = int(of_item[piece])
            answer = common_words(answers[item], words) / max(1, len(answers[item]))
            if counts[item] == 1 and held < verbatim * lengths[item] and answer < rephrased:
                continue
            hits = best.setdefault((int(text), item), {})
            hits[piece] = max(hits.get(piece, (0, 0, 0.0, 0.0)), (held, telling_held, answer, float(near[row, piece])))
        for (text, item), hits in best.items():
            held, telling_held, answer, likeness = zip(*hits.values())
            share = sum(held) / max(1, lengths[item])
            enough = share >= verbatim or max(answer) >= rephrased
            if enough and share >= rephrased and sum(telling_held) >= rephrased * told[item]:
                yield text, item, max(likeness), share

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start, stop in slices(part["text"]):
                hits = list(compare(part["text"].slice(start, stop - start)))
                if hits:
                    text, item, cos, share = (np.array(column) for column in zip(*hits))
                    columns = [part["doc_id"].take(pa.array(text + start)), ids.take(pa.array(item))]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(cos), pa.array(share)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """The documents without any benchmark passage, with all their columns. Rows without an id stay only if no such row leaks."""
    leaked = find_leaks(docs, benchmark, **options).select("doc_id").distinct().withColumnRenamed("doc_id", "leaked_id")
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["leaked_id"]), "left_anti")
