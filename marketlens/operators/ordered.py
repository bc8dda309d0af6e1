"""Ordered scan: exact ranks, running sums and percentiles without a single-task window.

A window with `orderBy` and no (or a skewed) `partitionBy` sends every row of
a partition key to one task. Here the rows are first cut into ranges of the whole
sort key (buckets), so rows that tie on its first column are spread, too, and
stored once. Each (group, bucket) is windowed on its own, and a small table of
bucket totals, prefix-summed per group, supplies the offset of every bucket.
Boundaries only affect balance, so positions and running sums stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.warehouse import new_location

BEFORE = "_before"
TOTAL = "_total"


def _order_cols(order: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in order]


def default_buckets(df: DataFrame) -> int:
    return max(1, 2 * df.sparkSession.sparkContext.defaultParallelism)


def positions(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    group: Sequence[str] = (),
    weight: str | None = None,
    buckets: int | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Add `_before` (sum of weights of rows strictly before, within the group, in
    the given order) and `_total` (the group's weight sum). Weight defaults to 1 per
    row, making `_before` the 0-based row position. For every column c in `sums`,
    `_before_c` and `_total_c` are the running sum before the row and the group sum.
    `order` must make rows distinct within a group for positions to be deterministic.
    """
    group = list(group)
    w_col = F.col(weight) if weight else F.lit(1).cast("long")
    data = df.withColumn("_w", w_col.cast("long"))
    nb = default_buckets(df) if buckets is None else buckets
    ranged = data.repartitionByRange(nb, *group, *_order_cols(order)).withColumn("_b", F.spark_partition_id())
    path = new_location(df.sparkSession, "ordered-scan")
    ranged.write.parquet(path)
    data = df.sparkSession.read.schema(ranged.schema).parquet(path)
    within = Window.partitionBy(*group, "_b").orderBy(*_order_cols(order)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    measures = [("_w", BEFORE, TOTAL)] + [(c, f"{BEFORE}_{c}", f"{TOTAL}_{c}") for c in sums]
    for src, _, _ in measures:
        zero = F.lit(0).cast("long") if src == "_w" else F.lit(0)
        data = data.withColumn(f"_local{src}", F.coalesce(F.sum(src).over(within), zero))
    totals = data.groupBy(*group, "_b").agg(*[F.sum(src).alias(f"_bt{src}") for src, _, _ in measures])
    gw = Window.partitionBy(*group).orderBy("_b")
    prev = gw.rowsBetween(Window.unboundedPreceding, -1)
    off_cols = []
    for src, _, tot in measures:
        off_cols.append(F.coalesce(F.sum(f"_bt{src}").over(prev), F.lit(0)).alias(f"_off{src}"))
        off_cols.append(F.sum(f"_bt{src}").over(Window.partitionBy(*group)).alias(tot))
    offsets = totals.select(*group, "_b", *off_cols)
    out = data.join(offsets, [*group, "_b"], "inner")
    for src, before, _ in measures:
        out = out.withColumn(before, F.col(f"_off{src}") + F.col(f"_local{src}"))
    drop = ["_w", "_b"] + [f"_local{src}" for src, _, _ in measures] + [f"_off{src}" for src, _, _ in measures]
    return out.drop(*drop)


def ntile_of(pos: Column, n: Column, tiles: int) -> Column:
    """NTILE(tiles) of a 0-based position among n rows: tiles differ in size by at
    most one, larger tiles first."""
    q = F.floor(n / tiles)
    r = n % tiles
    big = r * (q + 1)
    return (
        F.when(pos < big, F.floor(pos / (q + 1)) + 1)
        .otherwise(F.floor((pos - big) / F.greatest(q, F.lit(1))) + 1 + r)
        .cast("int")
    )


def exact_percentiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    group: Sequence[str] = (),
    buckets: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Continuous percentiles with linear interpolation at position p*(n-1) of the
    ascending non-null values, per group. Values are pre-aggregated to
    (group, value, count), so ties cost nothing and no group is held in one buffer.
    A row stands for as many values as its `weight` column says, or for one.
    Returns group columns, `_n` (non-null count) and one column per name."""
    group = list(group)
    counted = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("_cnt")
    )
    pos = positions(counted, [(value, True)], group, weight="_cnt", buckets=buckets)
    aggs = [F.first(TOTAL).alias("_n")]
    lo_hi = []
    for p, name in zip(probs, names):
        k = (F.col(TOTAL) - 1) * F.lit(float(p))
        lo = F.floor(k)
        hi = F.ceil(k)
        lo_hit = (F.col(BEFORE) <= lo) & (lo < F.col(BEFORE) + F.col("_cnt"))
        hi_hit = (F.col(BEFORE) <= hi) & (hi < F.col(BEFORE) + F.col("_cnt"))
        aggs.append(F.max(F.when(lo_hit, F.col(value))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when(hi_hit, F.col(value))).alias(f"_hi_{name}"))
        aggs.append(F.first(k - lo).alias(f"_fr_{name}"))
        lo_hi.append(name)
    res = pos.groupBy(*group).agg(*aggs) if group else pos.agg(*aggs)
    for name in lo_hi:
        lo_v = F.col(f"_lo_{name}").cast("double")
        hi_v = F.col(f"_hi_{name}").cast("double")
        res = res.withColumn(name, lo_v + F.col(f"_fr_{name}") * (hi_v - lo_v))
    return res.select(*group, "_n", *names)


def dense_rank_desc(df: DataFrame, value: str, out: str, buckets: int | None = None) -> DataFrame:
    """Dense rank by value descending (1 for the largest), NULL values ranked last,
    computed through the ordered scan of distinct values."""
    distinct = df.select(value).distinct()
    ranked = positions(distinct, [(value, False)], buckets=buckets).select(
        value, (F.col(BEFORE) + 1).cast("int").alias(out)
    )
    return df.join(ranked, df[value].eqNullSafe(ranked[value]), "left").drop(ranked[value])
