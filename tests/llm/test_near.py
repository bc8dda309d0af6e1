"""Near-duplicate groups against all pairs compared directly."""

import random
import re

import numpy as np

from marketlens.llm import near

LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return sorted(((doc, len(s), ids[g], doc == ids[g]) for (doc, _), s, g in zip(rows, sets, group)), key=str)


def varied(rng, count):
    base = [[f"b{k}w{rng.randint(0, 400)}" for _ in range(rng.choice([3, 4, 12, 60, 200]))] for k in range(12)]
    for i in range(count):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(["New", "other", "edit"])
        yield 5000 - i, " ".join(words)


def test_matches_all_pairs(spark, odd_docs):
    rows = list(varied(random.Random(2), 250))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string")).repartition(5)
    got = near.near_duplicates(docs, words=4).drop("text_tag").collect()
    assert sorted((tuple(r) for r in got), key=str) == plain([tuple(r) for r in docs.collect()], 4, 80)


def test_texts_from_one_template_find_each_other(spark, monkeypatch):
    """Every ninth word takes one of four values, so each text has many relatives just below the limit."""
    rng = np.random.default_rng(9)
    values = rng.integers(0, 4, (1500, 12))
    texts = [" ".join(f"v{slots[i // 9]}x{i}" if i % 9 == 8 and i < 108 else f"w{i}" for i in range(120)) for slots in values]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    # A changed word is part of four shingles, of 117.
    apart = 4 * (values[:, None] != values).sum(axis=2)
    linked = 100 * (117 - apart) >= 80 * (117 + apart)
    group = np.arange(len(values))
    while (least := np.where(linked, group, len(values)).min(axis=1)).tolist() != group.tolist():
        group = least
    assert 200 < len(set(group.tolist())) < 1400
    monkeypatch.setattr(near, "CLUSTER_PART", 50_000)
    assert {r.doc_id: r.component_id for r in near.near_duplicates(docs, words=4).collect()} == dict(enumerate(group.tolist()))


def test_one_of_each_group_stays(spark, odd_docs):
    out = near.drop_near_duplicates(odd_docs)
    assert out.columns == odd_docs.columns
    assert sorted((r.doc_id for r in out.collect()), key=str) == sorted([*range(7), *range(8, 12), None], key=str)
    assert near.drop_near_duplicates(odd_docs.where("false")).count() == 0


def test_components_of_chains(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(10, 60)] + [(5, 5), (3, 4), (100, 90), (80, 90)]
    rng.shuffle(chain)
    got = {r.id: r.root for r in near.components(spark, spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(11, 61)}, 4: 3, 90: 80, 100: 80}


def test_signatures_agree_as_often_as_sets_overlap():
    rng, sketcher = np.random.default_rng(0), near.Sketcher(200, 1)
    for size in (10, 100, 2000):
        shares = []
        for _ in range(60):
            pool = np.sort(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            shares.append(np.mean(sketcher(pool[: size * 9 // 10]) == sketcher(pool[size // 10 :])))
        assert abs(np.mean(shares) - 0.8) < 0.05
