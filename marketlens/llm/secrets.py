"""Secrets in texts: a keyword automaton finds where to look, anchored patterns decide.

One Aho-Corasick pass over a text finds the keywords that every credential
pattern starts with; a pattern is tried only at its keywords, from left to right.
Long hexadecimal runs have no keyword and are found by a scan of their own. Tokens
that carry a checksum are reported only if it is right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "checked")

# Keywords in lower case, and the pattern to try where they occur, by kind.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Prefixes of public token formats whose last six characters are a checksum of the 30 before.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
LOWER = {c: c + 32 for c in range(65, 91)}


def checksum(body: str) -> str:
    """CRC-32 of the text in six digits of base 62."""
    value, out = crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = DIGITS[digit] + out
    return out


def automaton() -> ahocorasick.Automaton:
    """Finds keywords; each gives its kind and length."""
    found = ahocorasick.Automaton()
    for kind, words in (("assign", ASSIGN_WORDS), ("access", ("akia",)), ("checked", CHECKED_PREFIXES)):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _wanted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return checksum(match[1]) == match[2]


def secrets_in(text: str, keywords: ahocorasick.Automaton) -> list[tuple[int, str, int]]:
    """(start, kind, end) of each secret, in code points, by start and then kind.

    Within a kind, matches are leftmost and don't overlap; one that is too short
    or has a wrong checksum is dropped, but the search goes on behind it.
    """
    lowered = text.lower()
    if len(lowered) != len(text):  # a few characters become two in lower case
        lowered = text.translate(LOWER)
    patterns = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}
    done = dict.fromkeys(patterns, 0)
    spans = [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    # Keywords end in order; "api_key" and the like start in order too, as no keyword of a kind holds another.
    for last, (kind, length) in keywords.iter(lowered):
        start = last + 1 - length
        if start >= done[kind] and (match := patterns[kind].match(text, start)):
            done[kind] = match.end()
            if _wanted(kind, match):
                spans.append((start, kind, match.end()))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document with `secrets`, an array of (kind, start, end) in code points.

    A null or empty text has none. Rows keep their `doc_id`, null or repeated as it may be.
    """

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = automaton()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for part in parts:
            spans = [
                [{"kind": k, "start": a, "end": b} for a, k, b in secrets_in(text, keywords)] if text else []
                for text in (value.as_py() for value in part["text"])
            ]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(spans, kind)], ["doc_id", "secrets"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {doc_id}, secrets array<struct<kind: string, start: int, end: int>>"
    )
