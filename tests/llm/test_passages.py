"""Passage removal against a direct search of every window."""

import random
import re

import pytest

from marketlens.llm import passages


def plain(rows, window):
    """Rows of (doc_id, text); what stays of each, in the given order."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc, _), words in zip(rows, split):
        for i in range(len(words) - window + 1):
            key, place = tuple(words[i : i + window]), (doc is None, doc or 0, i)
            first[key] = min(first.get(key, place), place)
    out = []
    for (doc, _), words in zip(rows, split):
        gone = {
            i + d
            for i in range(len(words) - window + 1)
            if first[tuple(words[i : i + window])] < (doc is None, doc or 0, i)
            for d in range(window)
        }
        out.append((doc, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [20, 7, 2])
def test_matches_a_direct_search(spark, odd_docs, window):
    rng = random.Random(window)
    shared = [[f"p{k}w{i}" for i in range(40)] for k in range(6)]
    rows = []
    for doc in range(120):
        words = []
        for _ in range(rng.randint(0, 6)):
            if rng.random() < 0.5:
                words += [str(rng.randint(0, 3)) for _ in range(rng.randint(1, 30))]
            else:
                passage, start = rng.choice(shared), rng.randint(0, 20)
                words += passage[start : start + rng.randint(1, 40)]
        rows.append((1000 - doc, " ".join(words) + "\n"))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((tuple(r) for r in passages.drop_repeated_passages(docs.repartition(5), window).collect()), key=str)
    assert got == plain([tuple(r) for r in docs.collect()], window)


def test_small_batches_and_no_rows(spark, odd_docs, monkeypatch):
    rows = [(i, " ".join(f"w{(i * 7 + j) % 90}" for j in range(60))) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        got = sorted((tuple(r) for r in passages.drop_repeated_passages(docs).collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == plain(rows, 20)
    assert passages.drop_repeated_passages(odd_docs.where("false")).count() == 0
