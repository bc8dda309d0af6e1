"""The language of each text, by softmax regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm import linear

UNKNOWN = "und"


def learn_languages(labelled: DataFrame, sample: int = 1500) -> linear.Classifier | None:
    """Fit on rows with `doc_id`, `text` and `lang`; None if there is nothing to learn from.

    Rarities come from all rows. The weights are fitted on about `sample` rows of each
    language at most, chosen by a hash of the id, so the choice is the same in every run.
    """
    rows = labelled.select("doc_id", "text", "lang").where("doc_id is not null and lang is not null and text is not null")
    counts = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, sample / n)])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = rows.where(place < share[F.col("lang")]).select("text", "lang", "doc_id").collect()
    chosen = sorted((row for row in chosen if regex.search(r"\p{L}", row.text)), key=lambda row: (row.doc_id, row.text))
    classes = sorted(counts)
    targets = np.array([[row.lang == lang for lang in classes] for row in chosen], float)
    return linear.train([row.text for row in chosen], targets, classes, linear.rarity(rows, True), True)


def tell_language(docs: DataFrame, model: linear.Classifier | None) -> DataFrame:
    """All columns but `text`, with `lang_pred` and the probability `score` (both replace columns of that name).

    Only the text counts. A text that is null or has no letter is `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]

    def tell(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, letter = shared.value, regex.compile(r"\p{L}")
        for part in parts:
            told = []
            for text in (value.as_py() for value in part["text"]):
                if model and text and letter.search(text):
                    chances = model.probabilities(text)
                    told.append((model.classes[int(chances.argmax())], float(chances.max())))
                else:
                    told.append((UNKNOWN, 0.0))
            columns = [pa.array(c, t) for c, t in zip(zip(*told) if told else ([], []), (pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *columns], [*kept, "lang_pred", "score"])

    fields = [*(docs.schema[c] for c in kept), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.select(*kept, "text").mapInArrow(tell, T.StructType(fields))
