"""Line removal against a plain recount, and the levelled index against a single count."""

from collections import Counter

import pytest

from marketlens.llm import lines


def plain(rows, min_docs, min_chars=1):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})

    texts = [(text or "").split("\n") for _, text in rows]
    held = Counter(k for parts in texts for k in {key(x) for x in parts} if len(k) >= min_chars)
    out = []
    for (doc, _), parts in zip(rows, texts):
        kept = [x for x in parts if held[key(x)] < min_docs]
        out.append((doc, "\n".join(kept), len(parts), len(parts) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("min_docs,min_chars", [(2, 1), (3, 1), (2, 6)])
def test_matches_a_plain_recount(odd_docs, min_docs, min_chars):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    out = lines.drop_common_lines(odd_docs, min_docs=min_docs, min_chars=min_chars)
    assert out.columns == ["doc_id", "text", "row_1", "doc", "n_lines", "n_dropped"]
    got = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out.collect()]
    assert sorted(got, key=str) == plain(rows, min_docs, min_chars)


def test_empty_table(odd_docs):
    assert lines.drop_common_lines(odd_docs.where("false")).count() == 0


def test_runs_count_over_batches_and_merges(spark):
    index = lines.LineRuns(spark, min_docs=5, fanout=2)
    total = Counter()
    for batch in range(5):
        rows = [(k, -k, 1) for k in range(12) for _ in range((k + batch) % 3)]
        total.update(k for k, _, _ in rows)
        index.add(spark.createDataFrame(rows, "key_1 long, key_2 long, docs long"))
    assert {r.key_1 for r in index.common().collect()} == {k for k, n in total.items() if n >= 5}
    assert {run.level for run in index.runs} == {0, 2}


def test_later_batches_leave_out_lines_known_to_be_common(spark, tmp_path):
    def batch(*keys):
        return spark.createDataFrame([(k, k, 1) for k in keys], "key_1 long, key_2 long, docs long")

    index = lines.LineRuns(spark, min_docs=2, folder=str(tmp_path), fanout=3)
    index.add(batch(1, 1, 2))
    index.add(batch(1, 2, 3))
    assert {r.key_1 for r in spark.read.parquet(index.runs[-1].path).collect()} == {2, 3}
    again = lines.LineRuns(spark, min_docs=2, folder=str(tmp_path), fanout=3)
    assert {run.path.rsplit("/", 1)[1] for run in again.runs} == {run.path.rsplit("/", 1)[1] for run in index.runs}
    again.add(batch(3, 4))
    assert {r.key_1 for r in again.common().collect()} == {1, 2, 3}
    assert [(r.level, r.first, r.last) for r in lines.LineRuns(spark, 2, str(tmp_path)).runs] == [(1, 0, 2)]


def test_a_kept_index_counts_earlier_documents(spark, tmp_path):
    first = spark.createDataFrame([(1, "menu\nred"), (2, "blue")], "doc_id long, text string")
    second = spark.createDataFrame([(3, "Menu \ngreen")], "doc_id long, text string")
    kept = [
        {r.text for r in lines.drop_common_lines(docs, min_docs=2, folder=str(tmp_path)).collect()} for docs in (first, second)
    ]
    assert kept == [{"menu\nred", "blue"}, {"green"}]
