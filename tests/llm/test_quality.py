"""Quality measures against direct counts, and the cascade's verdicts against all rules at once."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from marketlens.llm import quality
from marketlens.llm.words import Words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + d for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for d in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_match_direct_counts(spark, odd_docs):
    extra = [(100 + i, "a b a b a c\na b a b" * i + " d e f") for i in range(30)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    got = quality.measure_quality(docs).collect()
    expected = []
    for doc_id, text in docs.collect():
        n = plain(text)
        expected.append((doc_id, *n, n[0] < 50 or 100 * n[4] > 50 * n[0]))
    assert sorted((tuple(r)[:-1] for r in got), key=str) == sorted(expected, key=str)
    assert not any(r.kept and r.base_failed for r in got)


def test_cascade_agrees_with_every_rule_applied():
    rng = np.random.default_rng(1)
    rules = quality.BASE_RULES + quality.MORE_RULES
    texts = pa.array(
        [" ".join(rng.choice(["the", "A", "!!", "###", "w%d" % i, "LOUD"], rng.integers(0, 150))) for i in range(600)]
        + [None, ""]
    )
    cascade = quality.Cascade(rules, sample=100)
    kept = [cascade.keeps(quality.Texts(texts.slice(i, 50))) for i in range(0, len(texts), 50)]
    whole = quality.Texts(texts)
    assert np.array_equal(np.concatenate(kept), ~np.any([rule.rejects(whole) for rule in rules], axis=0))
    assert cascade.seen >= 100


def test_filter_keeps_columns(spark, odd_docs):
    out = quality.drop_low_quality(odd_docs)
    assert out.columns == odd_docs.columns
    assert {r.doc_id for r in out.collect()} == {10}
    assert quality.drop_low_quality(odd_docs.where("false")).count() == 0


def test_kept_texts_need_no_new_split():
    texts = pa.array(["one  two", None, "", " drei vier\nfünf", "six"])
    for kept in ([1, 0, 1, 1, 0], [0, 1, 0, 0, 1], [0] * 5):
        kept = np.array(kept, bool)
        part, fresh = Words(texts).where(kept), Words(texts.filter(pa.array(kept)))
        for name in ("data", "bounds", "first", "starts", "ends"):
            assert np.array_equal(getattr(part, name), getattr(fresh, name)), name
