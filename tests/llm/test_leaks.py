"""Planted benchmark passages, whole and rephrased, must be found and nothing else."""

import random

import numpy as np
import pytest

from marketlens.llm import leaks


def sentence(rng, count):
    common = ["the", "of", "and", "to", "a"]
    return " ".join(rng.choice(common) if rng.random() < 0.4 else f"w{rng.randint(0, 3000)}" for _ in range(count)) + "."


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(11)
    items = [(i, f"{sentence(rng, rng.randint(6, 25))}\n{sentence(rng, rng.randint(6, 20))}") for i in range(40)]
    docs, expected = [], set()
    for doc in range(400):
        text = " ".join(sentence(rng, rng.randint(5, 40)) for _ in range(rng.randint(1, 8)))
        if doc % 10 < 2:
            item, words = doc // 10, items[doc // 10][1].split()
            if doc % 10:  # rephrased: some words fall out, others come in
                words = [w if rng.random() > 0.12 else "instead" for w in words if rng.random() > 0.08]
            text = f"{text} {' '.join(words)} {sentence(rng, 30)}"
            expected.add((doc, item))
        docs.append((doc, text))
    items += [(None, None), (77, ""), (78, " .. ")]
    return (
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
        expected,
    )


@pytest.mark.parametrize("block", [200, 15])
def test_finds_what_was_planted(planted, block):
    docs, benchmark, expected = planted
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, benchmark, block=block).collect()} == expected


def test_items_of_all_lengths_are_found(spark, planted):
    rng = random.Random(3)
    sizes = [10, 40, 61, 130, 400, 1600, 5000]
    items = [(i, " ".join(sentence(rng, 15) for _ in range(size // 15)) + f" {sentence(rng, size % 15 + 5)}") for i, size in enumerate(sizes)]
    docs = [(doc, " ".join(sentence(rng, 20) for _ in range(60))) for doc in range(200)]
    expected = set()
    for item, text in items:
        changed = " ".join(w if rng.random() > 0.1 else "instead" for w in text.split() if rng.random() > 0.05)
        half = " ".join(text.split()[: len(text.split()) // 3])
        for place, part in enumerate((text, changed, half)):
            doc = 1000 + 10 * item + place
            docs.append((doc, f"{sentence(rng, 50)} {part} {sentence(rng, 33)}"))
            expected |= {(doc, item)} if place < 2 else set()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def test_odd_rows(spark, odd_docs, planted):
    _, benchmark, _ = planted
    assert leaks.drop_leaks(odd_docs, benchmark).count() == odd_docs.count()
    assert leaks.drop_leaks(odd_docs.where("false"), benchmark).count() == 0
    assert leaks.find_leaks(odd_docs, benchmark.where("false")).count() == 0
    own = spark.createDataFrame([("x", "w100 w101 missing w102, W103 w104 w105.")], "item_id string, text string")
    assert [(r.doc_id, r.item_id, r.overlap) for r in leaks.find_leaks(odd_docs, own).collect()] == [(10, "x", 6 / 7)]


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randint(0, 6) for _ in range(rng.randint(1, 30))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = _next(row, x, b)
        assert leaks.common_words(np.array(a), np.array(b)) == row[-1]


def _next(row, x, b):
    out = [0]
    for j, y in enumerate(b):
        out.append(row[j] + 1 if x == y else max(row[j + 1], out[j]))
    return out
