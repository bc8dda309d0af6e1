"""Profiles of the raw tables: column profile, numeric and categorical summaries,
value frequencies and whole-row duplicates.

Columns are unpivoted to (table, column, value) and counted per value once, so
one shuffle serves null counts, distinct counts and most-frequent values; the
value counts combine map-side, so a dominant value costs nothing extra.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.ordered import BEFORE, TOTAL, exact_percentiles, positions
from marketlens.sources.tables import LOAD_ORDER, Tables

PROFILED_TABLES = LOAD_ORDER
NUMERIC_TABLES = ("geolocation", "products", "order_headers", "order_items", "order_payments", "order_reviews")

# (table, column) pairs of the frequency tables, in report order.
FREQUENCY_COLUMNS = (
    ("order_headers", "order_status"),
    ("order_payments", "payment_type"),
    ("customers", "customer_state"),
    ("customers", "customer_city"),
    ("sellers", "seller_state"),
    ("products", "product_category_name"),
    ("order_reviews", "review_score"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _value_counts(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """(table_name, column_name, value as text, cnt) for every value of the columns, NULL included."""
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = as_text.unpivot([], cols, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt")).withColumn(
        "table_name", F.lit(table)
    )


def column_profile(spark: SparkSession, source) -> DataFrame:
    """Per column of every raw table: type, rows, nulls, null % (2 dp) and distinct values."""
    t = Tables.of(spark, source)
    frames = []
    for name in PROFILED_TABLES:
        raw = t.raw(name)
        types = spark.createDataFrame(
            [(f.name, f.dataType.simpleString()) for f in raw.schema.fields], "column_name string, data_type string"
        )
        vc = _value_counts(raw, name, raw.columns)
        prof = vc.groupBy("table_name", "column_name").agg(
            F.sum("cnt").alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("cnt"))), F.lit(0)).cast("long").alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
        frames.append(prof.join(F.broadcast(types), "column_name"))
    out = _union(frames)
    return out.select(
        "table_name",
        "column_name",
        "data_type",
        "total_rows",
        "null_count",
        F.round(F.col("null_count") * 100.0 / F.col("total_rows"), 2).alias("null_pct"),
        "distinct_count",
    )


def categorical_summary(spark: SparkSession, source) -> DataFrame:
    """Per text column of every raw table: non-null count, distinct values, the most
    frequent value (ties to the smallest in byte order) and its count."""
    t = Tables.of(spark, source)
    frames = []
    for name in PROFILED_TABLES:
        raw = t.raw(name)
        cols = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
        if cols:
            frames.append(_value_counts(raw, name, cols))
    vc = _union(frames)
    nn = F.col("value").isNotNull()
    g = vc.groupBy("table_name", "column_name").agg(
        F.coalesce(F.sum(F.when(nn, F.col("cnt"))), F.lit(0)).cast("long").alias("value_count"),
        F.count("value").alias("distinct_count"),
        F.min_by(F.when(nn, F.col("value")), F.when(nn, F.struct(-F.col("cnt"), F.col("value")))).alias("top_value"),
        F.coalesce(F.max(F.when(nn, F.col("cnt"))), F.lit(0)).cast("long").alias("top_count"),
    )
    return g


def numeric_summary(spark: SparkSession, source) -> DataFrame:
    """Per int, double, decimal or timestamp column: count, mean, sample deviation
    (not for timestamps), min, quartiles and max as doubles; timestamps in seconds
    since 1970-01-01 without zone."""
    t = Tables.of(spark, source)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    frames = []
    is_ts = {}
    for name in NUMERIC_TABLES:
        raw = t.raw(name)
        exprs = []
        for f in raw.schema.fields:
            if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.DoubleType, T.FloatType, T.DecimalType)):
                exprs.append(F.col(f.name).cast("double").alias(f.name))
                is_ts[(name, f.name)] = False
            elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
                exprs.append(F.timestamp_diff("SECOND", epoch, F.col(f.name).cast("timestamp_ntz")).cast("double").alias(f.name))
                is_ts[(name, f.name)] = True
        if exprs:
            wide = raw.select(*exprs)
            cols = wide.columns
            frames.append(wide.unpivot([], cols, "column_name", "x").withColumn("table_name", F.lit(name)))
    long = _union(frames)
    ts_rows = [(tb, c) for (tb, c), ts in is_ts.items() if ts]
    ts = spark.createDataFrame(ts_rows or [("", "")], "table_name string, column_name string").withColumn(
        "_ts", F.lit(True)
    )
    g = ["table_name", "column_name"]
    m = long.groupBy(*g).agg(
        F.count("x").alias("value_count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    p = exact_percentiles(long, "x", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], g).drop("_n")
    out = m.join(p, g, "left").join(F.broadcast(ts), g, "left")
    return out.select(
        *g,
        "value_count",
        "mean",
        F.when(F.col("_ts").isNull(), F.col("std")).alias("std"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def value_frequencies(spark: SparkSession, source) -> DataFrame:
    """Frequency table of the categorical columns over stored rows: count, % and
    cumulative % per value, most frequent first (ties by value in byte order)."""
    t = Tables.of(spark, source)
    frames = []
    for table, col in FREQUENCY_COLUMNS:
        df = t.stored(table)
        frames.append(
            df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("value_count"))
            .withColumn("column_name", F.lit(f"{table}.{col}"))
        )
    vc = _union(frames)
    p = positions(vc, [("value_count", False), ("value", True)], group=["column_name"], sums=["value_count"])
    tot = F.col(f"{TOTAL}_value_count")
    return p.select(
        "column_name",
        "value",
        "value_count",
        (F.col("value_count") * 100.0 / tot).alias("pct"),
        (F.col(BEFORE) + 1).cast("int").alias("rank"),
        ((F.col(f"{BEFORE}_value_count") + F.col("value_count")) * 100.0 / tot).alias("cumulative_pct"),
    )


def duplicate_report(spark: SparkSession, source) -> DataFrame:
    """Per raw table: rows, copies beyond the first of identical rows, and the number
    of distinct rows that are repeated (NULLs equal to NULLs)."""
    t = Tables.of(spark, source)
    frames = []
    for name in PROFILED_TABLES:
        raw = t.raw(name)
        g = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
        frames.append(
            g.agg(
                F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("total_rows"),
                F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
                F.count(F.when(F.col("_c") > 1, 1)).alias("distinct_repeated"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return _union(frames)
