"""Vector codes against plain loops, and rows with nulls, repeats and unequal lengths."""

import math
from hashlib import sha256

import numpy as np
import pytest

from marketlens.llm import codes, queries


def plain_codes(vectors, parts, entries, rounds, scale=256):
    """Codes, errors and codebooks of (id, vector) rows, by comparing every part with every entry."""
    rows = sorted((i, [math.floor(scale * x) for x in v]) for i, v in vectors if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(rows[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in rows}
    books = [[cut[i][p] for i, _ in rows[:entries]] for p in range(parts)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), number) for number, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            near = {}
            for i, _ in rows:
                near.setdefault(assign(cut[i][p], book)[1], []).append(cut[i][p])
            for number, found in near.items():
                book[number] = [sum(column) // len(found) for column in zip(*found)]
    told = {i: [assign(part, book) for part, book in zip(cut[i], books)] for i, _ in rows}
    return {i: ("".join(f"{n:02x}" for _, n in t), sum(d for d, _ in t)) for i, t in told.items()}, books


def vectors(rng, count, dims):
    rows = [(i, rng.normal(0, 0.3, dims).round(2).tolist(), i % 3 or None) for i in range(count)]
    rows += [(count + i, rows[i][1], 1) for i in range(5)]
    odd = [None, [None] + [0.5] * (dims - 1), [math.nan] + [0.5] * (dims - 1), [math.inf] + [0.5] * (dims - 1)]
    return rows + [(-1 - i, vector, 2) for i, vector in enumerate(odd)]


@pytest.mark.parametrize("dims,parts", [(64, 16), (15, 3)])
def test_codes_equal_a_plain_search(spark, dims, parts):
    rows = vectors(np.random.default_rng(dims), 300, dims)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    floats = [(r.vec_id, r.embedding) for r in table.collect()]
    expected, entries = plain_codes(floats, parts, 20, 2)
    books = codes.learn_codebooks(table, parts=parts, entries=20)
    assert books.entries.tolist() == entries
    coded = codes.encode(table, books)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    restored = codes.decode(coded, books).join(table.withColumnRenamed("embedding", "raw"), "vec_id").collect()
    for row in restored:
        error = sum((round(a * 256) - math.floor(b * 256)) ** 2 for a, b in zip(row.embedding, row.raw))
        assert error == expected[row.vec_id][1]


def test_the_ready_made_run_sums_errors_by_label(spark, tmp_path):
    rows = vectors(np.random.default_rng(1), 200, 64)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    floats = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()]
    expected, books = plain_codes(floats, 16, 64, 2)
    label = {i: name for i, _, name in rows}
    out = {r.vec_id: r for r in queries.vector_codes(spark, str(tmp_path)).collect()}
    assert out.keys() == expected.keys()
    digest = sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    for i, row in out.items():
        total = sum(error for j, (_, error) in expected.items() if label[j] == label[i])
        assert (row.code, row.error, row.label_error, row.codebooks_sha256) == (*expected[i], total, digest)


def test_small_groups_get_their_totals_too(spark):
    rows = [(i, None if i < 900 else i // 2, i) for i in range(3000)]
    out = codes.add_group_total(spark.createDataFrame(rows, "id int, name int, size int"), "name", "size", "total").collect()
    expected = {i: sum(range(900)) if i < 900 else 4 * (i // 2) + 1 for i in range(3000)}
    assert {r.id: r.total for r in out} == expected and len(out) == 3000


def test_empty_and_short_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    nothing = spark.createDataFrame([(1, None)], schema)
    assert codes.learn_codebooks(nothing) is None
    assert codes.encode(nothing, None).count() == 0
    short = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [1.0]), (2, [1.0]), (3, [])], schema)
    books = codes.learn_codebooks(short, parts=2, rounds=0)
    assert {(r.vec_id, r.code, r.error) for r in codes.encode(short, books).collect()} == {(1, "0000", 0), (2, "0101", 0), (3, "0301", 0)}
    with pytest.raises(ValueError):
        codes.learn_codebooks(spark.createDataFrame([(1, [1e30])], schema))


def test_transforms_keep_distances_and_are_ordered_by_sign_changes():
    rows = np.random.default_rng(3).integers(-99, 99, (6, 13))
    turned = codes.walsh(rows)
    assert ((turned[0] - turned[1]) ** 2).sum() == 16 * ((rows[0] - rows[1]) ** 2).sum()
    patterns = codes.walsh(np.eye(16, dtype=np.int64))
    assert (np.diff(patterns, axis=0) != 0).sum(axis=0).tolist() == list(range(16))
