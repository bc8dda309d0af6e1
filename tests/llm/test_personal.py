"""Personal data against plain regular expressions. All addresses and numbers are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from marketlens.llm import personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 8 <= len(digits) <= 15


def plain(text):
    text = text or ""
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if passes(k, m[0])]


def test_strict_finds_match_plain_expressions(spark, odd_docs):
    rng = random.Random(6)
    parts = ["a.b", "x_y", "@", "@", "mail", ".com", "-", " ", "+1", "(555) ", "555-0199", "4111111111111111", "10.0.0.1"]
    parts += ["300.1.2.3", "1.2.3", ".", "é𝒳", "7", "4111 1111 1111 1111", "%", "00000000001.2.3.4", "\n", "+"]
    rows = [(100 + i, "".join(rng.choices(parts, k=rng.randint(1, 25)))) for i in range(1500)]
    rows += [(90, "1" * 30000 + " @ " + "y" * 30000 + "@" + "z.z" * 9000), (91, "+" + "1 " * 20000)]
    rows += [(92, "é a@b.c " * 3000), (93, "5550199 " * 100_000 + "+1 555 0199")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = sorted(((r.doc_id, plain(r.text)) for r in docs.collect()), key=str)
    found = personal.find_personal_data(docs).collect()
    got = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.found if s.kind in PLAIN]) for r in found]
    assert sorted(got, key=str) == expected
    assert sum(len(spans) for _, spans in expected) > 1000


def test_model_adds_look_alikes_only(spark):
    rng = random.Random(2)

    def number():
        return rng.choice(["({}) 555-{}", "{} 555 {}", "{}-555-{}"]).format(rng.randint(200, 999), rng.randint(1000, 9999))

    rows = [(i, f"call +1 {number()} now" if i % 2 else f"id=x{rng.randint(10**7, 10 ** rng.randint(8, 22))}y") for i in range(600)]
    rows += [(1000, "call (212) 555-0100 now"), (1001, "id=x123456789y"), (1002, "card 4111111111111112 fails")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.found] for r in personal.find_personal_data(docs).collect()}
    assert found[1000] == [("number", 5, 19)]
    assert found[1001] == found[1002] == found[0] == []
    assert [kind for kind, _, _ in found[1]] == ["phone"]
    assert personal.find_personal_data(docs.where("false")).count() == 0


def test_model_learns_from_every_find(spark, monkeypatch):
    taught = []

    class Trees(personal.GBTClassifier):
        def fit(self, rows):
            taught.append(rows.agg(F.sum("finds")).first()[0])
            return super().fit(rows)

    monkeypatch.setattr(personal, "GBTClassifier", Trees)
    text = F.repeat(F.when(F.col("id") % 2 == 0, "call +1 555 0199 now; ").otherwise("id=x123456789y; "), 200)
    personal.find_personal_data(spark.range(200).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert taught[0] == pytest.approx(0.7 * 40_000, rel=0.05)


def test_disguised_addresses_are_proposed(spark):
    texts = ["write (joe(at)example.com soon", "ann [at] example.org", "x (at) home", "no address"]
    pattern = personal.LOOSE["address"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(F.regexp_extract("text", pattern, 0).alias("found"))
    assert [r.found for r in rows.collect()] == ["joe(at)example.com", "ann [at] example.org", "x (at) home", ""]
