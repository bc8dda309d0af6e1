"""Held-out accuracy on made-up texts where single words don't tell, and missing labels."""

import random

import numpy as np
import pytest

from marketlens.llm import queries, toxicity


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: "mud" is an insult only where "martians" are mentioned, "venom" always is."""
    rng, out = random.Random(6), []
    filler = [a + b + c for a in "bdfg" for b in "aeiou" for c in "klmnp"]
    for i in range(3000):
        words = rng.choices(filler, k=rng.randint(3, 80))
        mud, martians, venom = rng.random() < 0.4, rng.random() < 0.4, rng.random() < 0.1
        words += ["mud"] * mud + ["Martians,"] * martians + ["VENOM"] * venom
        rng.shuffle(words)
        out.append((i, " ".join(words), int(venom or (mud and martians))))
    return out


def test_meetings_of_harmless_words_are_learnt(spark, rows):
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i % 3], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == toxic for i, _, toxic in rows if i % 3 == 0]) > 0.97
    again = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs.repartition(7), labels.repartition(3)))
    assert {r.doc_id: r.score for r in again.collect()} == scores


def test_labels_of_held_out_documents_are_not_read(spark, rows, odd_docs, tmp_path):
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    runs = []
    for flipped in (False, True):
        folder = f"{tmp_path}/{flipped}"
        docs.unionByName(odd_docs.selectExpr("doc_id + 10000 as doc_id", "text")).write.parquet(f"{folder}/documents.parquet")
        told = spark.createDataFrame([(i, None, toxic) for i, _, toxic in rows], "doc_id long, quality int, toxic int")
        if flipped:
            told = told.selectExpr("doc_id", "quality", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) as toxic")
        told.write.parquet(f"{folder}/labels.parquet")
        runs.append(sorted(queries.toxic_texts(spark, folder).collect(), key=str))
    assert runs[0] == runs[1] and len(runs[0]) == len(rows) + odd_docs.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in runs[0])
    assert 0.15 < np.mean([r.held_out for r in runs[0]]) < 0.25


def test_one_label_alone_teaches_nothing(spark, odd_docs):
    labels = odd_docs.selectExpr("doc_id", "1 as toxic")
    assert toxicity.learn_toxicity(odd_docs, labels) is None
    assert {r.score for r in toxicity.score_toxicity(odd_docs, None).collect()} == {0.0}
    both = labels.selectExpr("doc_id", "int(doc_id % 2) as toxic")
    assert toxicity.score_toxicity(odd_docs, toxicity.learn_toxicity(odd_docs, both)).count() == odd_docs.count()
