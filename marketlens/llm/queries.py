"""Ready-made runs of the corpus operators over a folder of tables.

Each takes a session and the folder that holds `documents.parquet`, applies one
operator to the whole table and returns compact figures and digests per document.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, codes, language, leaks, lines, near, passages, personal, quality, resample, secrets, toxicity, weak
from marketlens.sources.warehouse import new_location


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 20 and more words that occur earlier removed: counts and a digest of what stays."""
    out = passages.drop_repeated_passages(documents(spark, folder), window=20)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines held by ten or more documents removed: counts and a digest of what stays."""
    out = lines.drop_common_lines(documents(spark, folder), min_docs=10, min_chars=1)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether the quality rules keep it."""
    return quality.measure_quality(documents(spark, folder))


def span_digests(found: DataFrame, spans: str, base: tuple[str, ...]) -> DataFrame:
    """Counts of the `base` kinds and all spans as text, kind:start:end joined by commas, in the array's order."""

    def told(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    of_base = F.filter(spans, lambda span: span["kind"].isin(*base))
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(F.array_join(F.transform(of_base, told), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(spans, told), ",").alias("spans"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by kind, a digest of their places, and the places."""
    return span_digests(secrets.find_secrets(documents(spark, folder)), "secrets", ("assign", "access", "hex"))


def byte_pair_encoding(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Every text encoded to tokens and decoded again: token count and digests of ids and bytes.

    `ranks` names the rank file; by default the English one in the folder TOKENIZER_DIR.
    """
    table = bpe.read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bpe.encode(documents(spark, folder).select("doc_id", "text"), table).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        "token_ids",
    )
    out = bpe.decode(encoded, table)
    return out.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles, and which one of each stays."""
    groups = near.near_duplicates(documents(spark, folder), words=4, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or rephrased, with their likeness."""
    return leaks.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learnt from three quarters of the documents; the rest is held out."""
    docs = documents(spark, folder)
    part = F.pmod(F.crc32(docs["doc_id"].cast("string")), F.lit(4))
    model = language.learn_languages(docs.where(part != 2))
    held_out = F.coalesce(part == 2, F.lit(False))
    return language.tell_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the places found by pattern, and all places."""
    return span_digests(personal.find_personal_data(documents(spark, folder)), "found", ("email", "ip", "card", "phone"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each text is good, learnt from heuristics' votes on all texts."""
    docs = documents(spark, folder)
    return weak.score_quality(docs, weak.learn_quality(docs))


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is toxic, learnt from the labels of four fifths of the documents; the rest is held out."""

    def held_out(rows: DataFrame) -> Column:
        return F.coalesce(F.pmod(F.crc32(rows["doc_id"].cast("string")), F.lit(5)) == 0, F.lit(False))

    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels.where(~held_out(labels))))
    return scored.select("doc_id", held_out(scored).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 bytes for every embedding, its error, the errors of its label together, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    books = codes.learn_codebooks(vectors)
    path = new_location(spark, "vector-codes")
    coded = codes.encode(vectors, books, keep=("vec_id", "label"))
    coded.write.parquet(path)
    numbers = ",".join(map(str, books.entries.ravel().tolist())) if books else ""
    out = codes.add_group_total(spark.read.schema(coded.schema).parquet(path), "label", "error", "label_error")
    digest = F.lit(hashlib.sha256(numbers.encode()).hexdigest())
    return out.select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document weighed by its likeness to the benchmark, and a tenth of the longer ones drawn by weight."""
    return resample.resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
