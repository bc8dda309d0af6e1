"""Reusable distribution statistics over any DataFrame column, optionally per group.

Everything is an aggregate or a windowed scan on pre-aggregated (value, count)
rows, so hot groups are combined map-side and no group is held in one buffer.
Functions with a `weight` column also take such rows as input: `value_counts`
stores them once, and quantiles, caps, boxes, histograms and densities then read
that small table instead of the rows behind it.
Tail probabilities of the t and chi-square distributions come from the
Commons Math special functions bundled with Spark, called through `reflect` on
the one-row result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import SQRT_2PI
from marketlens.operators.ordered import BEFORE, TOTAL, exact_percentiles, positions
from marketlens.sources.warehouse import new_location


def _attach(df: DataFrame, stats: DataFrame, group: Sequence[str]) -> DataFrame:
    if group:
        return df.join(stats, list(group), "inner")
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(stats.withColumn("_one", F.lit(1))), "_one").drop("_one")


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct values of the columns with their number of `rows`, written once and read back."""
    path = new_location(df.sparkSession, "value-counts")
    df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _weight(weight: str | None) -> Column:
    return F.col(weight) if weight else F.lit(1).cast("long")


def moments(df: DataFrame, value: str, group: Sequence[str] = ()) -> DataFrame:
    """n, mean, sample std, min, max and the bias-corrected sample skewness and excess
    kurtosis (the pandas definitions) of the non-null values."""
    x = F.col(value).cast("double")
    g1 = F.skewness(x)
    g2 = F.kurtosis(x)
    n = F.count(x)
    aggs = [
        n.alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        g1.alias("_g1"),
        g2.alias("_g2"),
    ]
    res = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    nn = F.col("n").cast("double")
    skew = F.when(nn > 2, F.col("_g1") * F.sqrt(nn * (nn - 1)) / (nn - 2))
    kurt = F.when(nn > 3, ((nn + 1) * F.col("_g2") + 6) * (nn - 1) / ((nn - 2) * (nn - 3)))
    return res.withColumn("skewness", skew).withColumn("kurtosis", kurt).drop("_g1", "_g2")


def cut(value: Column, edges: Sequence[float], labels: Sequence[str]) -> tuple[Column, Column]:
    """Right-closed bins (e0, e1], (e1, e2], ...; the last edge may be math.inf. Values
    at or below the lowest edge, and NULLs, get no bin. Returns (index 1..k, label)."""
    idx = None
    lab = None
    for i in range(len(labels)):
        lo, hi = edges[i], edges[i + 1]
        cond = value > lo if math.isinf(hi) else (value > lo) & (value <= hi)
        idx = F.when(cond, F.lit(i + 1)) if idx is None else idx.when(cond, F.lit(i + 1))
        lab = F.when(cond, F.lit(labels[i])) if lab is None else lab.when(cond, F.lit(labels[i]))
    return idx, lab


def qcut(df: DataFrame, value: str, q: int, out: str = "band", weight: str | None = None) -> DataFrame:
    """Bins at the interpolated quantiles 0, 1/q, ..., 1 of the column: bin k holds
    values in (e(k-1), ek], bin 1 also e0; equal values share a bin."""
    probs = [i / q for i in range(1, q)]
    names = [f"_e{i}" for i in range(1, q)]
    edges = exact_percentiles(df, value, probs, names, weight=weight).drop("_n")
    v = F.col(value).cast("double")
    band = F.lit(1)
    for nme in names:
        band = band + F.when(F.col(nme) < v, 1).otherwise(0)
    return _attach(df, edges, ()).withColumn(out, F.when(v.isNotNull(), band).cast("int")).drop(*names)


def box_stats(df: DataFrame, value: str, group: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count."""
    group = list(group)
    q = exact_percentiles(df, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"], group, weight=weight).drop("_n")
    v = F.col(value).cast("double")
    j = _attach(df.where(v.isNotNull()), q, group)
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - 1.5 * iqr
    hi = F.col("q3") + 1.5 * iqr
    aggs = [
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < lo) | (v > hi), _weight(weight))), F.lit(0)).alias("outliers"),
    ]
    return j.groupBy(*group).agg(*aggs) if group else j.agg(*aggs)


def cap_at_quantile(
    df: DataFrame, value: str, p: float, out: str, group: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Cap the upper tail at the p-quantile (overall or per group); NULLs stay NULL."""
    group = list(group)
    cap = exact_percentiles(df, value, [p], ["_cap"], group, weight=weight).drop("_n")
    v = F.col(value).cast("double")
    j = df.join(cap, group, "left") if group else _attach(df, cap, ())
    return j.withColumn(out, F.when(v > F.col("_cap"), F.col("_cap")).otherwise(v)).drop("_cap")


def histogram(
    df: DataFrame, value: str, bins: int = 50, group: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Equal-width bins from min to max: bin b covers [min+(b-1)w, min+bw), the last bin
    also holds max; with w = 0 everything is in bin 1. Empty bins are included."""
    group = list(group)
    v = F.col(value).cast("double")
    data = df.where(v.isNotNull()).select(*group, v.alias("_v"), _weight(weight).alias("_c"))
    rng = data.groupBy(*group).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max")) if group else data.agg(
        F.min("_v").alias("_min"), F.max("_v").alias("_max")
    )
    rng = rng.withColumn("_w", (F.col("_max") - F.col("_min")) / bins)
    b = F.when(F.col("_w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("_v") - F.col("_min")) / F.col("_w")) + 1, F.lit(bins))
    )
    counts = _attach(data, rng, group).groupBy(*group, b.cast("int").alias("bin")).agg(F.sum("_c").alias("items"))
    grid = rng.select(*group, "_min", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, [*group, "bin"], "left")
        .select(
            *group,
            "bin",
            (F.col("_min") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
            (F.col("_min") + F.col("bin") * F.col("_w")).alias("upper"),
            F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        )
    )


def density(df: DataFrame, value: str, points: int = 101, weight: str | None = None) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth h = s * n^(-1/5) on an even grid of
    `points` values from min to max. Values are pre-aggregated to (value, count), each
    distinct value contributes one kernel per grid point, and the per-point sums are
    combined map-side. The density is NULL if all values are equal."""
    v = F.col(value).cast("double")
    counted = df.where(v.isNotNull()).groupBy(v.alias("_v")).agg(F.sum(_weight(weight)).alias("_c"))
    mean = counted.agg((F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("_mean"))
    spread = F.sum(F.pow(F.col("_v") - F.col("_mean"), 2) * F.col("_c")) / F.nullif(F.sum("_c") - 1, F.lit(0))
    st = _attach(counted, mean, ()).agg(
        F.sum("_c").alias("_n"),
        F.when(F.min("_v") < F.max("_v"), F.sqrt(spread)).alias("_s"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    ).withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2))
    st = st.withColumn(
        "_grid",
        F.transform(
            F.sequence(F.lit(0), F.lit(points - 1)),
            lambda j: F.col("_min") + j * (F.col("_max") - F.col("_min")) / (points - 1),
        ),
    )
    j = _attach(counted, st, ())
    kern = F.transform(
        "_grid", lambda g: F.col("_c") * F.exp(-F.pow(F.try_divide(g - F.col("_v"), F.col("_h")), 2) / 2)
    )
    summed = j.select(F.posexplode(kern).alias("grid_index", "_k")).groupBy("grid_index").agg(F.sum("_k").alias("_sum"))
    out = _attach(summed, st.select("_n", "_h", "_grid"), ())
    return out.select(
        F.col("grid_index").cast("int").alias("grid_index"),
        F.element_at("_grid", F.col("grid_index") + 1).alias("grid_value"),
        F.try_divide(F.col("_sum"), F.col("_n") * F.col("_h") * F.lit(SQRT_2PI)).alias("density"),
    )


def ecdf(df: DataFrame, value: str) -> DataFrame:
    """Share of non-null rows at or below each distinct value, by the ordered scan."""
    v = F.col(value).cast("double")
    counted = df.where(v.isNotNull()).groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("items"))
    p = positions(counted, [("value", True)], weight="items")
    return p.select(
        "value",
        "items",
        (F.col(BEFORE) + F.col("items")).alias("items_at_or_below"),
        ((F.col(BEFORE) + F.col("items")) / F.col(TOTAL)).alias("ecdf"),
    )


def _t_two_sided_p(t: Column, df_: Column) -> Column:
    """Two-sided tail probability of Student's t: I_x(df/2, 1/2) with x = df/(df+t^2)."""
    x = df_ / (df_ + t * t)
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        df_ / 2,
        F.lit(0.5),
    ).cast("double")


def point_biserial(df: DataFrame, flag: str, value: str) -> DataFrame:
    """Pearson r of a 0/1 flag with a value, t statistic with n-2 degrees of freedom,
    two-sided p-value and significance at 0.05; r is NULL if either is constant."""
    f = F.col(flag).cast("double")
    x = F.col(value).cast("double")
    r = df.agg(F.count(F.lit(1)).alias("n"), F.try_divide(F.covar_pop(f, x), F.stddev_pop(f) * F.stddev_pop(x)).alias("r"))
    dfree = (F.col("n") - 2).cast("double")
    t = F.col("r") * F.sqrt(F.try_divide(dfree, F.greatest(1 - F.col("r") * F.col("r"), F.lit(0.0))))
    out = r.withColumn("t_stat", t)
    p = F.when(F.col("t_stat").isNotNull() & (dfree > 0), _t_two_sided_p(F.col("t_stat"), dfree))
    out = out.withColumn("p_value", p)
    return out.select("n", "r", "t_stat", "p_value", (F.col("p_value") < 0.05).alias("significant"))


def kruskal_wallis(df: DataFrame, group: str, value: str) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H across groups with its chi-square p-value.
    H is NULL if all values are tied. Mid-ranks come from the ordered scan of distinct values with their counts."""
    v = F.col(value).cast("double")
    gv = df.where(v.isNotNull()).groupBy(group, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    per_value = gv.groupBy("_v").agg(F.sum("_c").alias("_t"))
    ranked = positions(per_value, [("_v", True)], weight="_t").select(
        "_v", "_t", (F.col(BEFORE) + (F.col("_t") + 1) / 2.0).alias("_mid")
    )
    ties = ranked.agg(
        F.sum("_t").alias("n"),
        F.sum(F.pow(F.col("_t").cast("double"), 3) - F.col("_t")).alias("_tie"),
    )
    per_group = (
        gv.join(ranked.select("_v", "_mid"), "_v", "inner")
        .groupBy(group)
        .agg(F.sum(F.col("_c") * F.col("_mid")).alias("_r"), F.sum("_c").alias("_ng"))
    )
    stat = per_group.agg(
        F.count(F.lit(1)).alias("groups"), F.sum(F.pow("_r", 2) / F.col("_ng")).alias("_s")
    )
    out = _attach(stat, ties, ())
    nn = F.col("n").cast("double")
    h0 = 12.0 / (nn * (nn + 1)) * F.col("_s") - 3 * (nn + 1)
    h = F.try_divide(h0, 1 - F.try_divide(F.col("_tie"), F.pow(nn, 3) - nn))
    out = out.withColumn("h_stat", h).withColumn("df", (F.col("groups") - 1).cast("long"))
    p = F.when(
        (F.col("df") > 0) & F.col("h_stat").isNotNull(),
        F.reflect(
            F.lit("org.apache.commons.math3.special.Gamma"),
            F.lit("regularizedGammaQ"),
            F.col("df").cast("double") / 2,
            F.col("h_stat") / 2,
        ).cast("double"),
    )
    out = out.withColumn("p_value", p)
    return out.select(
        "groups", F.col("n").cast("long").alias("n"), "h_stat", "df", "p_value", (F.col("p_value") < 0.05).alias("significant")
    )


def sample_rows(df: DataFrame, n: int, seed: int, key: Sequence[str]) -> DataFrame:
    """Up to n rows without replacement, each row equally likely, chosen by the smallest
    seeded hash of its key: the same seed gives the same rows at any partitioning, and
    the top-n runs as a per-partition top-k before one small merge."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    return df.withColumn("_h", h).orderBy("_h", *key).limit(n).drop("_h")


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of y on x: n, slope and intercept (NULL when x is constant)."""
    xx = F.col(x).cast("double")
    yy = F.col(y).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(yy, xx).alias("slope"),
        F.regr_intercept(yy, xx).alias("intercept"),
    )


def min_max_normalize(df: DataFrame, cols: Sequence[str], suffix: str = "_norm") -> DataFrame:
    """(x - min) / (max - min) per column over the frame; NULL when max = min."""
    bounds = df.agg(*[F.min(c).alias(f"_lo_{c}") for c in cols], *[F.max(c).alias(f"_hi_{c}") for c in cols])
    j = _attach(df, bounds, ())
    for c in cols:
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        j = j.withColumn(c + suffix, F.when(hi != lo, (F.col(c) - lo) / (hi - lo)))
    return j.drop(*[f"_lo_{c}" for c in cols], *[f"_hi_{c}" for c in cols])
