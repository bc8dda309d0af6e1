"""Accuracy on texts that training hasn't seen, calibration, and rows without a language."""

import random

import numpy as np
import pytest

from marketlens.llm import language, linear

PARTS = {"aa": ["ka", "to", "ri", "mo", "ku"], "bb": ["sch", "ung", "ein", "er", "ß"], "cc": ["é", "eau", "ou", "la", "tion"]}


def text(rng, lang, count):
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(1, 3))) for _ in range(count)).capitalize() + "."


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(8)
    rows = [(i, text(rng, lang, rng.randint(1, 60)), lang) for i in range(900) for lang in [rng.choice(list(PARTS))]]
    rows += [(901, None, "aa"), (902, "123 !", "aa"), (903, "kato", None), (None, "kato", "aa")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_unseen_texts_are_told_apart(spark, labelled, odd_docs):
    model = language.learn_languages(labelled.where("doc_id % 4 != 2 or doc_id is null"), sample=150)
    assert model.classes == ["aa", "bb", "cc"]
    assert np.mean(model.weights == 0) > 0.5
    told = language.tell_language(labelled.where("doc_id % 4 = 2 and doc_id < 900"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in told]) > 0.97
    assert abs(np.mean([r.score for r in told]) - np.mean([r.lang == r.lang_pred for r in told])) < 0.05

    odd = language.tell_language(odd_docs, model)
    assert odd.columns == ["doc_id", "row_1", "doc", "lang_pred", "score"]
    none = {r.doc_id for r in odd.collect() if r.lang_pred == "und"}
    assert none == {0, 1, 2} and odd.count() == odd_docs.count()


def test_nothing_to_learn_from(labelled):
    model = language.learn_languages(labelled.where("lang is null"))
    assert {r.lang_pred for r in language.tell_language(labelled, model).collect()} == {"und"}


def test_gram_counts_match_a_direct_count():
    word = "Ab, ß𝒳"
    chars = " " + "".join(c if ord(c) > 127 or "a" <= c <= "z" else " " for c in word.lower()) + " "
    grams = {chars[i : i + n] for n in (1, 2, 3) for i in range(len(chars) - n + 1)}
    total = sum(len(chars) - n + 1 for n in (1, 2, 3))
    counts = linear.gram_counts(word, True)
    assert counts.sum() == total and (counts > 0).sum() == len(grams)
