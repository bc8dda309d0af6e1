"""Sparse softmax regression on TF-IDF weights of hashed character n-grams.

Follow-the-regularised-leader keeps for every weight the sum of its gradients and of
their squares; the weight follows from both in closed form, with an absolute penalty
that leaves most weights at zero and a squared one that shrinks the rest. A temperature,
chosen on rows that training hasn't seen, turns scores into calibrated probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.sums import array_sum

BITS = 15


def gram_counts(text: str, fold: bool) -> np.ndarray:
    """Counts of the text's one- to three-character sequences in 2**BITS hashed places.

    With `fold`, letters are in lower case and other ASCII characters count as spaces.
    """
    chars = np.frombuffer(f" {text.lower() if fold else text} ".encode("utf-32-le"), np.uint32)
    if fold:
        chars = np.where((chars < 128) & ((chars < 97) | (chars > 122)), np.uint32(32), chars)
    one = chars * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + one[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + one[2:]
    places = np.concatenate([(part * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BITS) for part in (one, two, three)])
    return np.bincount(places, minlength=1 << BITS)


def rarity(docs: DataFrame, fold: bool) -> np.ndarray:
    """Inverse document frequency of every hashed place over all the documents' texts."""

    def held(part: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(1 + (1 << BITS))
        for text in part["text"]:
            if text.is_valid:
                total[0] += 1
                total[1:] += gram_counts(text.as_py(), fold) > 0
        return total

    total = array_sum(docs.select("text"), held, 1 + (1 << BITS))
    return np.log((1 + total[0]) / (1 + total[1:])) + 1


@dataclass
class Classifier:
    classes: list
    rarity: np.ndarray
    weights: np.ndarray  # a row for each hashed place, a column for each class; the last row is for every text
    fold: bool
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        counts = gram_counts(text, self.fold)
        places = np.flatnonzero(counts)
        values = counts[places] * self.rarity[places]
        return np.append(places, 1 << BITS), np.append(values / np.linalg.norm(values), 1.0)

    def probabilities(self, text: str) -> np.ndarray:
        places, values = self.features(text)
        return softmax(values @ self.weights[places] / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train(
    texts: list[str],
    targets: np.ndarray,
    classes: list,
    rarity: np.ndarray,
    fold: bool,
    epochs: int = 4,
    rate: float = 0.5,
    absolute: float = 0.02,
    squared: float = 0.01,
    seed: int = 1,
) -> Classifier:
    """Fit on texts and their class probabilities; every fifth text only sets the temperature."""
    model = Classifier(classes, rarity, np.zeros(((1 << BITS) + 1, len(classes))), fold)
    rows = [model.features(text) for text in texts]
    order = np.random.default_rng(seed).permutation(len(rows))
    aside, order = order[: len(order) // 5], order[len(order) // 5 :]
    pull, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def weights(places: np.ndarray | slice) -> np.ndarray:
        z, n = pull[places], squares[places]
        return -np.sign(z) * np.maximum(np.abs(z) - absolute, 0) / ((1 + np.sqrt(n)) / rate + squared)

    for _ in range(epochs):
        for i in order:
            places, values = rows[i]
            now = weights(places)
            slope = values[:, None] * (softmax(values @ now) - targets[i])
            step = (np.sqrt(squares[places] + slope**2) - np.sqrt(squares[places])) / rate
            pull[places] += slope - step * now
            squares[places] += slope**2
    model.weights = weights(slice(None))
    if len(aside):
        scores = np.array([values @ model.weights[places] for places, values in (rows[i] for i in aside)])
        tried = np.geomspace(0.05, 20, 121)
        losses = [-np.sum(targets[aside] * np.log(softmax(scores / t) + 1e-12)) for t in tried]
        model.temperature = float(tried[int(np.argmin(losses))])
    return model
