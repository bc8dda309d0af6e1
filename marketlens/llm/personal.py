"""Personal data in texts: strict patterns, and a boosted model for what only looks alike.

Strict patterns with checks of their own (number ranges, check digits, digit counts)
find the sure cases. Loose patterns propose every long number and address, overlapping
the former. The loose finds that hold a sure case teach gradient-boosted trees how
personal data looks by its format and surroundings; among the rest, those that the
trees rate above a threshold calibrated on unseen finds are reported, too.

All work on texts is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import row_key
from marketlens.sources.warehouse import new_location

# Patterns by kind. They never try a place twice within one run of characters, so long runs stay cheap.
LOCAL, NAME = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
STRICT = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@{NAME}++(?:\.{NAME}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",  # shorter runs of digits are never cards
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "address": r"(?:(?<![^\s@\[(])|\G)[^\s@\[(]++(?:@|\x20?[\[(]at[\])]\x20?)[^\s@]++",
    "number": r"[+(]?[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+",
}
# What a text must hold for a pattern to be worth trying.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
NEEDED |= {"address": r"@|[\[(]at[\])]", "number": r"[0-9][\x20().-]{0,2}[0-9]"}

#: Matches whose lengths are added up at a time.
CHUNK = 256
#: Characters next to a match that the model sees.
NEAR = 12


def _found(text: Column, kind: str, pattern: str) -> list[Column]:
    """The matches of a pattern and the text between them, as two arrays."""
    worth = text.rlike(NEEDED[kind])
    return [
        F.when(worth, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias(f"{kind}_found"),
        F.when(worth, F.split(text, pattern)).alias(f"{kind}_between"),
    ]


def _starts(kind: str) -> Column:
    """Where each match starts, in code points: the running length of what comes before.

    Lengths are added up within chunks first, as growing one long array would copy it for every match.
    """
    found, between = F.col(f"{kind}_found"), F.col(f"{kind}_between")
    sizes = F.zip_with(
        F.slice(between, 1, F.size(found)),
        found,
        lambda gap, value: F.struct(F.length(gap).alias("gap"), F.length(value).alias("size")),
    )

    def within(chunk: Column) -> Column:
        return F.aggregate(
            chunk,
            F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts")),
            lambda done, match: F.struct(
                (done["end"] + match["gap"] + match["size"]).alias("end"),
                F.concat(done["starts"], F.array(done["end"] + match["gap"])).alias("starts"),
            ),
        )

    firsts = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(CHUNK))
    starts = F.aggregate(
        F.transform(firsts, lambda first: within(F.slice(sizes, first, CHUNK))),
        F.struct(F.lit(0).alias("end"), F.array().cast("array<array<int>>").alias("starts")),
        lambda done, chunk: F.struct(
            (done["end"] + chunk["end"]).alias("end"),
            F.concat(done["starts"], F.array(F.transform(chunk["starts"], lambda start: start + done["end"]))).alias("starts"),
        ),
        lambda done: F.flatten(done["starts"]),
    )
    return F.when(found.isNotNull(), starts).alias(f"{kind}_starts")


def _matches(kind: str) -> Column:
    """The matches with their places, the characters next to them, and whether they pass the check of their kind."""
    found, between, starts = (F.col(f"{kind}_{part}") for part in ("found", "between", "starts"))
    matches = F.transform(
        found,
        lambda value, i: F.struct(
            F.lit(kind).alias("kind"),
            starts[i].alias("start"),
            (starts[i] + F.length(value)).alias("end"),
            value.alias("value"),
            F.right(between[i], F.lit(NEAR)).alias("before"),
            F.left(between[i + 1], F.lit(NEAR)).alias("after"),
            _sure(kind, value).alias("sure"),
        ),
    )
    if kind == "card":  # any two digits match; only those of a card's length are worth a thought
        matches = F.filter(matches, lambda match: _digits(match["value"]).between(16, 19))
    return F.coalesce(matches, F.array())


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _sure(kind: str, value: Column) -> Column:
    """Whether a strict match passes the check of its kind."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", ""))
    if kind == "phone":
        return _digits(value).between(8, 15)
    return F.lit(True)


def _proposed(docs: DataFrame) -> DataFrame:
    """Per document the matches of the strict and of the loose patterns."""
    text = F.coalesce("text", F.lit(""))
    kinds = {**STRICT, **LOOSE}
    key = row_key(docs, "row_")
    found = docs.select("doc_id", *key, *(c for kind, pattern in kinds.items() for c in _found(text, kind, pattern)))
    found = found.select("*", *map(_starts, kinds))
    return found.select(
        "doc_id",
        "row_1",
        "row_2",
        F.concat(*map(_matches, STRICT)).alias("strict"),
        F.concat(*map(_matches, LOOSE)).alias("loose"),
    )


FEATURES = ("size", "digits", "groups", "spaces", "dots", "dashes", "joined_left", "joined_right")
FEATURES += ("named", "letters_before", "digits_before", "letters_after", "digits_after")


def _features() -> list[Column]:
    """Format and surroundings of a loose match, without the signs that the strict patterns ask for."""
    value, size = F.col("match.value"), F.length("match.value")

    def count(characters: str) -> Column:
        return size - F.length(F.regexp_replace(value, characters, ""))

    features = [size, count("[0-9]"), F.size(F.split(value, "[^0-9]+")), count(" "), count("[.]"), count("-")]
    features += [F.col("match.before").rlike("[A-Za-z0-9=/_]$"), F.col("match.after").rlike("^[A-Za-z0-9=/_]")]
    features.append(F.col("match.before").rlike(r"[A-Za-z]\W{0,2}[:=]\s*$"))  # as in "phone: "
    features += [F.length(F.regexp_replace(f"match.{side}", kind, "")) for side in ("before", "after") for kind in ("[^A-Za-z]", "[^0-9]")]
    return [F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in zip(FEATURES, features)]


def _held(matches: str, sure: bool) -> Column:
    """Whether the loose match overlaps a strict one, or one that has passed its check."""
    return F.exists(
        matches,
        lambda other: (other["start"] < F.col("match.end")) & (F.col("match.start") < other["end"]) & (other["sure"] | F.lit(not sure)),
    )


def _rated(loose: DataFrame, precision: float) -> DataFrame | None:
    """The loose matches outside strict ones that the model takes for personal data; None if it can't learn."""
    # Matches with equal features are counted, so that the trees learn from every match and still read few rows.
    place = F.pmod(F.xxhash64("row_1", "match.start", "match.kind"), F.lit(1 << 30)) / (1 << 30)
    path = new_location(loose.sparkSession, "personal-data-counts")
    loose.groupBy("label", (place < 0.7).alias("taught"), *FEATURES).agg(F.count("*").cast("double").alias("finds")).write.parquet(path)
    counted = loose.sparkSession.read.parquet(path)
    if counted.select("label").distinct().count() < 2:
        return None
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform
    trees = GBTClassifier(maxIter=10, maxDepth=3, labelCol="label", featuresCol="features", weightCol="finds", seed=1)
    model = trees.fit(assemble(counted.where("taught")))

    def chance(rows: DataFrame) -> DataFrame:
        return model.transform(assemble(rows)).withColumn("chance", F.round(vector_to_array("probability")[1], 2))

    tried = chance(counted.where("not taught")).groupBy("chance").agg(
        F.sum(F.col("label") * F.col("finds")).alias("right"), F.sum("finds").alias("all")
    )
    right = total = 0
    threshold = None
    for row in tried.orderBy(F.desc("chance")).collect():  # at most 101 rows
        right, total = right + row.right, total + row["all"]
        if right >= precision * total:
            threshold = row.chance
    return chance(loose.where("not known")).where(F.col("chance") >= threshold) if threshold else None


def find_personal_data(docs: DataFrame, precision: float = 0.98) -> DataFrame:
    """One row per document with `found`, an array of (kind, start, end) in code points.

    First come the matches of the strict patterns that pass their checks, by kind and
    start, then those that the model adds. It learns from seven tenths of all loose matches,
    and reports what it rates as surely as those of the others of which the share `precision`
    was right. A strict match that fails its check is never added back. A null text has none.
    """
    spark = docs.sparkSession
    path = new_location(spark, "personal-data")
    _proposed(docs).write.parquet(path)
    proposed = spark.read.parquet(path)
    loose = (
        proposed.where(F.size("loose") > 0)
        .select("row_1", "row_2", "strict", F.explode("loose").alias("match"))
        .select("row_1", "row_2", "match", _held("strict", True).cast("double").alias("label"), _held("strict", False).alias("known"), *_features())
    )
    rated = _rated(loose, precision)
    span = "array<struct<kind: string, start: int, end: int>>"
    sure = F.transform(F.filter("strict", lambda m: m["sure"]), lambda m: F.struct(m["kind"], m["start"], m["end"])).cast(span)
    if rated is None:
        return proposed.select("doc_id", sure.alias("found"))
    added = rated.groupBy("row_1", "row_2").agg(F.sort_array(F.collect_set(F.struct("match.kind", "match.start", "match.end"))).alias("added"))
    both = proposed.select("doc_id", "row_1", "row_2", sure.alias("sure")).join(added, ["row_1", "row_2"], "left")
    return both.select("doc_id", F.concat("sure", F.coalesce(F.col("added").cast(span), F.array().cast(span))).alias("found"))
