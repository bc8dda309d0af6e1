"""Importance resampling against plain loops, and the parts of its table of n-grams."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash

from marketlens.llm import queries, resample
from tests.llm.conftest import ODD_TEXTS


def grams(text, most):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def bucket(gram, buckets):
    return zlib.crc32(gram.encode()) % buckets


def plain_resample(docs, target, most=1, buckets=10_000, percent=10, least=20, seed=2024):
    corpus, wanted = (Counter(bucket(g, buckets) for t in texts for g in grams(t, most)[1]) for texts in ([t for _, t in docs], target))
    whole, goal = sum(corpus.values()), sum(wanted.values())
    rows, drawn = {}, []
    for i, text in docs:
        words, found = grams(text, most)
        hits = [bucket(g, buckets) for g in found]
        ratio = [(wanted[b] + 1) * (whole + buckets) / ((corpus[b] + 1) * (goal + buckets)) for b in hits]
        weight = sum(math.floor(1000 * math.log(r)) for r in ratio)
        h = int(sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(found), weight, score, None]
        if words >= least:
            drawn.append((-score, i))
    for rank, (_, i) in enumerate(sorted(drawn)[: len(drawn) * percent // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


def sample_texts(rng, count):
    words = ["the", "The", "straße", "ÀÉ", "x1", "question", "answer", "w" * 40, "w" * 39 + "v", "a"]
    return [rng.choice([" ", "-", "\n", ", "]).join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(count)] + ODD_TEXTS


def test_weights_and_ranks_equal_a_plain_count(spark):
    rng = random.Random(4)
    texts = sample_texts(rng, 300)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    target = spark.createDataFrame([("question answer: a",), (None,), ("the question",)], "text string")
    for most, buckets in ((1, 10_000), (2, 50)):
        out = resample.resample(docs, target, most=most, buckets=buckets)
        found = {r.doc_id: tuple(r)[1:] for r in out.collect()}
        assert found == plain_resample(list(enumerate(texts)), ["question answer: a", "the question"], most, buckets)
    assert resample.draw(docs, target).count() == sum(grams(t, 1)[0] >= 20 for t in texts) // 10


def test_odd_and_missing_rows(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    odd_docs.limit(0).select("text").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert queries.benchmark_like_sample(spark, str(tmp_path)).count() == odd_docs.count()
    none = odd_docs.limit(0)
    assert resample.resample(none, odd_docs).count() == 0


def test_hashes_are_those_of_xxhash():
    rng = random.Random(5)
    strings = [rng.randbytes(size) for size in [*range(70), 100, 129]] * 2
    ends = np.cumsum([len(s) for s in strings])
    pieces = resample.Pieces(np.frombuffer(b"".join(strings), np.uint8), ends - [len(s) for s in strings], ends)
    assert pieces.hashes().tolist() == [xxhash.xxh64_intdigest(s) for s in strings]


def test_equal_keys_are_told_apart_by_their_bytes(monkeypatch):
    monkeypatch.setattr(resample.Pieces, "hashes", lambda self: np.full(len(self.starts), 7, np.uint64))
    found = resample.Grams(pa.array(["b a a", "abcdefghi abcdefghj a"]), 1, 1000)
    assert dict(zip(found.bucket.tolist(), found.table.counts.tolist())) == {
        bucket(word, 1000): count for word, count in (("a", 3), ("b", 1), ("abcdefghi", 1), ("abcdefghj", 1))
    }
