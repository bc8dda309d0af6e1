"""Secret search against plain regular expressions over the whole text. All credentials are made up for the test."""

import random
import re

from marketlens.llm import secrets


def plain(text):
    text = text or ""
    found = [(m.start(), "assign", m.end()) for m in secrets.ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), "access", m.end()) for m in secrets.ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[0], secrets.KINDS.index(s[1])))


def test_matches_a_plain_search(spark, odd_docs):
    rng = random.Random(3)
    parts = ["password", "PASSWD", "Secret", "token", "api_key", "apikey", "=", ": ", '"', "'", " ", "abc", "abcdef123"]
    parts += ["AKIA", "AKIA", "0123456789ABCDEF", "deadbeefdeadbeef", "deadbeef", "İ", "ſecret", "\n", "toKen", ".", "é"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(
        odd_docs.select("doc_id", "text")
    )
    expected = sorted(((r.doc_id, plain(r.text)) for r in docs.collect()), key=str)
    got = [(r.doc_id, [(s.start, s.kind, s.end) for s in r.secrets]) for r in secrets.find_secrets(docs).collect()]
    assert sorted(got, key=str) == expected
    assert sum(len(spans) for _, spans in expected) > 300


def test_a_checksum_decides(spark):
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    right = f"x ghp_{body}{secrets.checksum(body)} y"
    wrong = f"x ghp_{body}{secrets.checksum(body + '!')} y"
    docs = spark.createDataFrame([(1, right), (2, wrong)], "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert got == {1: [("checked", 2, 42)], 2: []}
