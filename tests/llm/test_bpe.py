"""Encoding against an independent tokenizer with the same ranks, and the round trip."""

import base64
import os
import random

import pytest
import tiktoken

from marketlens.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def other(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=table, special_tokens={})


def test_pieces_agree(ranks, other):
    rng = random.Random(5)
    pieces = ["".join(rng.choices("aabcdeinorst eé👩\n\t!0195", k=rng.randint(1, 70))).encode() for _ in range(4000)]
    pieces += [b"a" * 3000, b" " * 777, b"\xff\xfe", b"x"]
    got = bpe.Vocabulary(ranks).encode(pieces)
    assert [list(ids) for ids in got] == [other._core_bpe.encode_single_piece(piece) for piece in pieces]


def test_texts_agree_and_come_back(spark, odd_docs, ranks, other):
    encoded = bpe.encode(odd_docs.withColumnRenamed("doc", "decoded"), ranks)
    assert encoded.columns == ["doc_id", "row_1", "decoded", "token_ids"]
    expected = sorted(((r.doc_id, other.encode_ordinary(r.text or "")) for r in odd_docs.collect()), key=str)
    assert sorted(((r.doc_id, r.token_ids) for r in encoded.collect()), key=str) == expected
    back = sorted(((r.doc_id, bytes(r.decoded).decode()) for r in bpe.decode(encoded, ranks).collect()), key=str)
    assert back == sorted(((r.doc_id, r.text or "") for r in odd_docs.collect()), key=str)
    assert bpe.decode(bpe.encode(odd_docs.where("false"), ranks), ranks).count() == 0


def test_forgetting_pieces_changes_nothing(odd_docs, ranks, monkeypatch):
    whole = sorted(map(str, bpe.encode(odd_docs, ranks).collect()))
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    assert sorted(map(str, bpe.encode(odd_docs, ranks).collect())) == whole
