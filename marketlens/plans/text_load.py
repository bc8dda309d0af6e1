"""Load untyped text into typed tables, and set aside every row with a value that does not fit.

Input is delimited text with a header, all cells quoted or not, one folder or file per
table, with a first column `row_number`. An empty cell is a missing value. Each
table is read twice: once for the rows that fit, once for those set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.tables import SPECS
from marketlens.sources.warehouse import new_location, publish_release, release_folder

TEXT_FORMAT = {"header": True, "multiLine": True, "lineSep": "\n", "quote": '"', "escape": '"'}


def parse(text: Column, kind: T.DataType) -> Column:
    """The value of a text in the given type, or null if it is none: nothing is rounded or cut to fit."""
    value = text.try_cast(kind)
    if isinstance(kind, T.DecimalType):
        return F.when(value == text.try_cast("decimal(38,18)"), value)
    if isinstance(kind, (T.DoubleType, T.FloatType)):  # Java also reads 1.5d and 1.5f
        return F.when(~text.rlike("[0-9.][dDfF]$"), value)
    return value


def failing_cells(name: str, schema: T.StructType) -> Column:
    """An array of (column_name, value, reason) for a row of text cells."""
    spec, checks = SPECS[name], []
    for field in schema:
        text = F.col(field.name)
        reason = F.when(parse(text, field.dataType).isNull() & text.isNotNull(), "type")
        if field.name in spec.not_null:
            reason = reason.when(text.isNull(), "missing")
        if field.name in spec.max_length:
            reason = reason.when(F.length(text) > spec.max_length[field.name], "too_long")
        checks.append(F.struct(F.lit(field.name).alias("column_name"), text.alias("value"), reason.alias("reason")))
    return F.filter(F.array(*checks), lambda cell: cell["reason"].isNotNull())


def load_text_tables(spark: SparkSession, folder: str, schemas: dict[str, T.StructType], target: str | None = None) -> DataFrame:
    """Load every table of text under `folder` and return the list of failing cells.

    A release under `target` gets, per table, `stored/<table>` with the typed rows,
    repeats included, and `set_aside/<table>` with all cells of the other rows as text and
    their faults; `failing_cells` lists these for all tables. Readers see it once it is complete.
    """
    release = release_folder(target or new_location(spark, "text-load"))
    found = []
    for name, schema in schemas.items():
        cells = T.StructType([T.StructField("row_number", T.LongType()), *[T.StructField(c, T.StringType()) for c in schema.names]])
        rows = spark.read.schema(cells).options(**TEXT_FORMAT).csv(f"{folder}/{name}")
        rows = rows.select("row_number", *[F.nullif(c, F.lit("")).alias(c) for c in schema.names])
        rows = rows.withColumn("faults", failing_cells(name, schema))
        typed = [parse(F.col(f.name), f.dataType).alias(f.name) for f in schema]
        rows.where(F.size("faults") == 0).select("row_number", *typed).write.parquet(f"{release}/stored/{name}")
        rows.where(F.size("faults") > 0).write.parquet(f"{release}/set_aside/{name}")
        aside = spark.read.parquet(f"{release}/set_aside/{name}")
        found.append(aside.select(F.lit(name).alias("table_name"), "row_number", F.inline("faults")))
    reduce(DataFrame.unionByName, found).write.parquet(f"{release}/failing_cells")
    publish_release(spark, release)
    return spark.read.parquet(f"{release}/failing_cells")
