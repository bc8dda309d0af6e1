"""The estimated labels and the scorer against texts whose quality is known. All texts are made up."""

import random

import numpy as np
import pytest

from marketlens.llm import weak


def text(rng, good):
    words = ["".join(rng.choices(["ka", "lo", "ne", "ri"], k=rng.randint(1, 4))) for _ in range(rng.randint(20, 90))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([" ".join(w + "###" for w in words), " ".join(w.upper() + "!!" for w in words), " ".join(words[:3] * 20)])


@pytest.fixture(scope="module")
def rated(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, i % 5 > 0), i % 5 > 0) for i in range(1200)]
    return spark.createDataFrame(rows, "doc_id long, text string, truth boolean")


def test_scores_agree_with_the_truth(rated, odd_docs):
    model = weak.learn_quality(rated.where("doc_id % 3 > 0"), sample=500)
    scored = weak.score_quality(rated.where("doc_id % 3 = 0"), model)
    truth = {r.doc_id: r.truth for r in rated.collect()}
    assert np.mean([truth[r.doc_id] == r.good for r in scored.collect()]) > 0.93
    odd = {r.doc_id: r.quality for r in weak.score_quality(odd_docs, model).collect()}
    assert odd[0] == odd[1] == 0 and len(odd) == 13


def test_estimation_finds_texts_that_look_bad_to_one_heuristic_only():
    rng = np.random.default_rng(5)
    truth = rng.random(20000) < 0.8
    shows = np.eye(4)[rng.integers(0, 4, 20000)] * ~truth[:, None]
    bad = rng.random((20000, 4)) < np.where(shows, 0.97, 0.002)
    votes = np.where(rng.random((20000, 4)) < 0.01, weak.ABSTAIN, np.where(bad, weak.BAD, weak.GOOD))
    patterns = ["".join(map(str, row)) for row in votes.tolist()]
    chances = weak.chances_of_good({p: patterns.count(p) for p in set(patterns)})
    assert np.mean([(chances[p] >= 0.5) == t for p, t in zip(patterns, truth)]) > 0.97


def test_no_texts(odd_docs):
    nothing = odd_docs.where("text is null")
    assert [r.good for r in weak.score_quality(nothing, weak.learn_quality(nothing)).collect()] == [False]
