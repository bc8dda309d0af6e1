"""The whole pipeline on a small corpus with one planted case for each stage. All texts are made up."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)

    def text(count):
        return " ".join(f"w{rng.randint(0, 5000)}" for _ in range(count)) + "."

    item = text(25)
    rows = [(i, f"{text(60)}\n{text(30)}", "en", "s", 0) for i in range(40)]
    notice = "Shared notice of many documents."
    rows = [(i, f"{notice}\n{t}" if i < 15 else t, *rest) for i, t, *rest in rows]
    rows += [(100, "### " * 80, "en", "s", 0), (101, None, None, None, None), (102, f"{rows[20][1]} more", "en", "s", 0)]
    rows += [(103, f"{text(40)} {item} {text(40)}", "en", "s", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(out) == list(range(40))
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in out.values())
    assert out[0].n_chars == len(rows[0][1]) - len(notice) - 1
