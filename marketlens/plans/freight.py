"""Freight analyses: freight-to-price ratio of item rows, by state, band, category
and region, with distribution summaries, tests and plot data.

The base rows are the stored items of orders with a known customer. State-level
rankings run over the per-state aggregate (one row per state), never over items.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import safe_ratio
from marketlens.operators.distribution import (
    box_stats,
    cap_at_quantile,
    cut,
    density,
    ecdf,
    histogram,
    kruskal_wallis,
    linear_trend,
    min_max_normalize,
    moments,
    qcut,
    sample_rows,
    value_counts,
)
from marketlens.operators.ordered import BEFORE, exact_percentiles, positions
from marketlens.plans.business import attach_total
from marketlens.sources.sqltext import stored
from marketlens.sources.tables import Tables

# Ratio bands of the item-level share table, right-closed: (0, 5%], (5%, 10%], ... above 100%.
RATIO_BIN_EDGES = [0, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5, 1, math.inf]
RATIO_BIN_LABELS = ["<5%", "5-10%", "10-15%", "15-20%", "20-30%", "30-50%", "50-100%", ">100%"]

# Ratio bands of the state cross-table, right-closed.
CROSSTAB_EDGES = [0, 0.1, 0.2, 0.3, 0.5, 0.8, 1, math.inf]
CROSSTAB_LABELS = ["0-10%", "10-20%", "20-30%", "30-50%", "50-80%", "80-100%", ">100%"]

# Price quintile labels, lowest first.
PRICE_BAND_LABELS = ["Very Low", "Low", "Medium", "High", "Very High"]


def _freight_base(t: Tables, with_product: bool = False) -> DataFrame:
    o = t.order_headers.select("order_id", "customer_id")
    c = t.customers.select("customer_id", "customer_state")
    extra = ["product_id"] if with_product else []
    i = t.order_items.select("order_id", "order_item_id", "price", "freight_value", *extra)
    return (
        o.join(i, "order_id", "inner")
        .join(c, "customer_id", "inner")
        .select(
            "order_id",
            "order_item_id",
            "customer_state",
            "price",
            "freight_value",
            safe_ratio("freight_value", "price").alias("freight_ratio"),
            *extra,
        )
    )


def freight_ratio_items(spark: SparkSession, source) -> DataFrame:
    """Item rows of orders with a known customer and their freight_value / price
    (NULL for a zero price); rule-breaking values are kept."""
    return _freight_base(Tables.of(spark, source))


FREIGHT_RATIO_ITEMS_CTE = stored("order_headers", "customers", "order_items") + """
, fr AS (SELECT i.order_id, i.order_item_id, c.customer_state, i.price, i.freight_value,
                CASE WHEN i.price <> 0 THEN i.freight_value::DOUBLE / i.price::DOUBLE END AS freight_ratio
         FROM s_order_headers o JOIN s_order_items i ON o.order_id = i.order_id
         JOIN s_customers c ON o.customer_id = c.customer_id)
"""

FREIGHT_RATIO_ITEMS_SQL = FREIGHT_RATIO_ITEMS_CTE + "SELECT * FROM fr"


def _state_stats(fr: DataFrame) -> DataFrame:
    """Unrounded per-state ratio statistics."""
    m = fr.groupBy("customer_state").agg(
        F.count("freight_ratio").alias("ratio_count"),
        F.avg("freight_ratio").alias("mean_ratio"),
        F.stddev_samp("freight_ratio").alias("std_ratio"),
        F.min("freight_ratio").alias("min_ratio"),
        F.max("freight_ratio").alias("max_ratio"),
        (F.sum("freight_value").cast("double") / F.count("freight_value")).alias("avg_freight"),
        (F.sum("price").cast("double") / F.count("price")).alias("avg_price"),
    )
    med = exact_percentiles(fr, "freight_ratio", [0.5], ["median_ratio"], ["customer_state"]).drop("_n")
    return m.join(med, "customer_state", "left")


def _r4(c: str):
    return F.bround(F.col(c), 4).alias(c)


def freight_by_state(spark: SparkSession, source) -> DataFrame:
    """Per customer state: ratio count, mean, median, deviation, min, max (4 dp,
    half-even), mean freight and price, and % of all ratio rows."""
    fr = freight_ratio_items(spark, source)
    s = _state_stats(fr)
    s = attach_total(s, s.agg(F.sum("ratio_count").alias("_all")))
    return s.select(
        "customer_state",
        "ratio_count",
        _r4("mean_ratio"),
        _r4("median_ratio"),
        _r4("std_ratio"),
        _r4("min_ratio"),
        _r4("max_ratio"),
        _r4("avg_freight"),
        _r4("avg_price"),
        F.bround(F.col("ratio_count") * 100.0 / F.col("_all"), 2).alias("pct_of_items"),
    ).orderBy(F.col("mean_ratio").desc_nulls_last(), "customer_state")


FREIGHT_BY_STATE_SQL = FREIGHT_RATIO_ITEMS_CTE + """
SELECT customer_state, count(freight_ratio) AS ratio_count,
       round_even(avg(freight_ratio), 4) AS mean_ratio, round_even(quantile_cont(freight_ratio, 0.5), 4) AS median_ratio,
       round_even(stddev_samp(freight_ratio), 4) AS std_ratio, round_even(min(freight_ratio), 4) AS min_ratio,
       round_even(max(freight_ratio), 4) AS max_ratio, round_even(avg(freight_value)::DOUBLE, 4) AS avg_freight,
       round_even(avg(price)::DOUBLE, 4) AS avg_price,
       round_even(100.0 * count(freight_ratio) / sum(count(freight_ratio)) OVER (), 2)::DOUBLE AS pct_of_items
FROM fr GROUP BY 1
"""


def free_shipping_split(spark: SparkSession, source) -> DataFrame:
    """Mean ratio of items with paid freight against free-shipping items (0 for a
    group without ratios), with the item counts."""
    fr = freight_ratio_items(spark, source)
    paid = F.col("freight_value") != 0
    free = F.col("freight_value") == 0
    return fr.agg(
        F.count(F.when(paid, 1)).alias("paid_items"),
        F.count(F.when(free, 1)).alias("free_items"),
        F.coalesce(F.avg(F.when(paid, F.col("freight_ratio"))), F.lit(0.0)).alias("paid_mean_ratio"),
        F.coalesce(F.avg(F.when(free, F.col("freight_ratio"))), F.lit(0.0)).alias("free_mean_ratio"),
    )


FREE_SHIPPING_SPLIT_SQL = FREIGHT_RATIO_ITEMS_CTE + """
SELECT count(*) FILTER (WHERE freight_value <> 0) AS paid_items, count(*) FILTER (WHERE freight_value = 0) AS free_items,
       coalesce(avg(freight_ratio) FILTER (WHERE freight_value <> 0), 0)::DOUBLE AS paid_mean_ratio,
       coalesce(avg(freight_ratio) FILTER (WHERE freight_value = 0), 0)::DOUBLE AS free_mean_ratio
FROM fr
"""


def _box(counted: DataFrame, value: str, group: str, mean_name: str | None = None) -> DataFrame:
    """Items, box statistics and mean of a value per group, from rows that stand for `rows` items each."""
    n = F.when(F.col(value).isNotNull(), F.col("rows"))
    mean = [F.try_divide(F.sum(F.col(value) * F.col("rows")), F.sum(n)).alias(mean_name)] if mean_name else []
    items = counted.groupBy(group).agg(F.sum("rows").alias("items"), *mean)
    boxes = box_stats(counted, value, [group], weight="rows")
    return items.join(boxes, group, "left").withColumn("outliers", F.coalesce("outliers", F.lit(0)).cast("long"))


BOX = ["q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]


def freight_by_price_band(spark: SparkSession, source) -> DataFrame:
    """Ratio distribution within five price bands cut at the price quintiles."""
    counted = value_counts(freight_ratio_items(spark, source), "price", "freight_ratio")
    banded = qcut(counted, "price", 5, out="band_index", weight="rows").where(F.col("band_index").isNotNull())
    stats = _box(banded, "freight_ratio", "band_index", mean_name="mean_ratio")
    label = F.element_at(F.array(*[F.lit(x) for x in PRICE_BAND_LABELS]), F.col("band_index"))
    return stats.select("band_index", label.alias("price_band"), "items", *BOX, "mean_ratio").orderBy("band_index")


def freight_by_top_category(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """Ratio distribution of the n most frequent raw categories, ratios capped at
    their pooled 95th percentile."""
    t = Tables.of(spark, source)
    category = "product_category_name"
    items = _freight_base(t, with_product=True).join(t.products.select("product_id", category), "product_id")
    counted = value_counts(items.where(F.col(category).isNotNull()), category, "freight_ratio")
    sizes = counted.groupBy(category).agg(F.sum("rows").alias("_rows"))
    top = sizes.orderBy(F.col("_rows").desc(), category).limit(n).select(category)
    # `top` holds at most n rows.
    counted = counted.join(F.broadcast(top), category, "left_semi")
    capped = cap_at_quantile(counted, "freight_ratio", 0.95, "capped", weight="rows")
    return _box(capped, "capped", category, mean_name="mean_capped_ratio").select(
        category, "items", *BOX, "mean_capped_ratio"
    )


def _ranked_states(fr: DataFrame) -> DataFrame:
    """States with a non-null mean ratio, position 1.. by mean ratio descending then
    state; the window runs over the per-state aggregate."""
    s = _state_stats(fr).where(F.col("mean_ratio").isNotNull())
    w = Window.orderBy(F.col("mean_ratio").desc(), F.col("customer_state").asc())
    return s.withColumn("_rank", F.row_number().over(w)).withColumn("_states", F.count(F.lit(1)).over(Window.partitionBy()))


def extreme_freight_states(spark: SparkSession, source, n: int = 5) -> DataFrame:
    """The n states with the highest and the n with the lowest mean ratio, labelled."""
    r = _ranked_states(freight_ratio_items(spark, source))
    label = F.when(F.col("_rank") <= n, F.lit(f"Top {n} (High Ratio)")).when(
        F.col("_rank") > F.col("_states") - n, F.lit(f"Bottom {n} (Low Ratio)")
    )
    return r.select(
        "customer_state",
        label.alias("state_group"),
        F.col("ratio_count").alias("items"),
        "mean_ratio",
        "median_ratio",
    ).where(F.col("state_group").isNotNull())


def freight_by_region(spark: SparkSession, source) -> DataFrame:
    """Mean and median ratio per region (customer states mapped through state_regions)."""
    t = Tables.of(spark, source)
    fr = freight_ratio_items(spark, t)
    # state_regions is a fixed list of states (tens of rows).
    regions = F.broadcast(t.state_regions.select(F.col("state").alias("customer_state"), "region"))
    j = fr.join(regions, "customer_state", "inner")
    m = j.groupBy("region").agg(F.count("freight_ratio").alias("items"), F.avg("freight_ratio").alias("mean_ratio"))
    med = exact_percentiles(j, "freight_ratio", [0.5], ["median_ratio"], ["region"]).drop("_n")
    return m.join(med, "region", "left")


FREIGHT_BY_REGION_SQL = FREIGHT_RATIO_ITEMS_CTE.replace(
    "WITH ", "WITH s_state_regions AS (SELECT * FROM state_regions), ", 1
) + """
SELECT r.region, count(freight_ratio) AS items, avg(freight_ratio) AS mean_ratio,
       quantile_cont(freight_ratio, 0.5) AS median_ratio
FROM fr JOIN s_state_regions r ON fr.customer_state = r.state GROUP BY 1
"""


def freight_ratio_distribution(spark: SparkSession, source) -> DataFrame:
    """Moments, percentiles, skewness and kurtosis of the non-null ratios."""
    fr = freight_ratio_items(spark, source)
    m = moments(fr, "freight_ratio")
    probs = [0.5, 0.01, 0.05, 0.1, 0.25, 0.75, 0.9, 0.95, 0.99]
    names = ["median", "p01", "p05", "p10", "p25", "p75", "p90", "p95", "p99"]
    p = exact_percentiles(fr, "freight_ratio", probs, names).drop("_n")
    return attach_total(m, p).select(
        "n", "mean", "median", "std", "min", "max", "p01", "p05", "p10", "p25", "p75", "p90", "p95", "p99",
        "skewness", "kurtosis",
    )


FREIGHT_RATIO_DISTRIBUTION_SQL = FREIGHT_RATIO_ITEMS_CTE + """
SELECT count(freight_ratio) AS n, avg(freight_ratio) AS mean, quantile_cont(freight_ratio, 0.5) AS median,
       stddev_samp(freight_ratio) AS std, min(freight_ratio) AS min, max(freight_ratio) AS max,
       quantile_cont(freight_ratio, 0.01) AS p01, quantile_cont(freight_ratio, 0.05) AS p05,
       quantile_cont(freight_ratio, 0.1) AS p10, quantile_cont(freight_ratio, 0.25) AS p25,
       quantile_cont(freight_ratio, 0.75) AS p75, quantile_cont(freight_ratio, 0.9) AS p90,
       quantile_cont(freight_ratio, 0.95) AS p95, quantile_cont(freight_ratio, 0.99) AS p99,
       skewness(freight_ratio) AS skewness, kurtosis(freight_ratio) AS kurtosis
FROM fr
"""


def _bands_table(spark: SparkSession, labels: list[str]) -> DataFrame:
    return spark.createDataFrame([(i + 1, b) for i, b in enumerate(labels)], "band_index int, band string")


def freight_ratio_bins(spark: SparkSession, source) -> DataFrame:
    """Share of items per ratio band (right-closed); every band listed, even empty."""
    fr = freight_ratio_items(spark, source)
    idx, _ = cut(F.col("freight_ratio"), RATIO_BIN_EDGES, RATIO_BIN_LABELS)
    counts = fr.select(idx.alias("band_index")).where(F.col("band_index").isNotNull()).groupBy("band_index").agg(
        F.count(F.lit(1)).alias("items")
    )
    total = counts.agg(F.sum("items").alias("_all"))
    bands = F.broadcast(_bands_table(spark, RATIO_BIN_LABELS))
    j = bands.join(counts, "band_index", "left").withColumn("items", F.coalesce("items", F.lit(0)).cast("long"))
    return attach_total(j, total).select(
        "band_index",
        "band",
        "items",
        F.coalesce(F.try_divide(F.col("items").cast("double"), F.col("_all").cast("double")), F.lit(0.0)).alias(
            "proportion"
        ),
    ).orderBy("band_index")


FREIGHT_RATIO_BINS_SQL = FREIGHT_RATIO_ITEMS_CTE + """
, b AS (SELECT * FROM (VALUES (1, '<5%', 0.0, 0.05), (2, '5-10%', 0.05, 0.1), (3, '10-15%', 0.1, 0.15),
        (4, '15-20%', 0.15, 0.2), (5, '20-30%', 0.2, 0.3), (6, '30-50%', 0.3, 0.5), (7, '50-100%', 0.5, 1.0),
        (8, '>100%', 1.0, 'inf'::DOUBLE)) AS t(band_index, band, lo, hi)),
c AS (SELECT b.band_index, count(fr.freight_ratio) AS items FROM b LEFT JOIN fr
      ON fr.freight_ratio > b.lo AND fr.freight_ratio <= b.hi GROUP BY 1)
SELECT b.band_index, b.band, c.items, coalesce(c.items / nullif(sum(c.items) OVER (), 0), 0)::DOUBLE AS proportion
FROM b JOIN c ON b.band_index = c.band_index
"""


def state_ratio_band_crosstab(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """For the n states with the highest mean ratio: share of each state's banded items per band."""
    fr = freight_ratio_items(spark, source)
    top = _ranked_states(fr).where(F.col("_rank") <= n).select("customer_state")
    _, lab = cut(F.col("freight_ratio"), CROSSTAB_EDGES, CROSSTAB_LABELS)
    # `top` holds at most n rows.
    sel = fr.join(F.broadcast(top), "customer_state", "left_semi").select("customer_state", lab.alias("band"))
    counts = sel.where(F.col("band").isNotNull()).groupBy("customer_state", "band").agg(F.count(F.lit(1)).alias("items"))
    per_state = counts.groupBy("customer_state").agg(F.sum("items").alias("_state_items"))
    return counts.join(per_state, "customer_state").select(
        "customer_state", "band", "items", (F.col("items") / F.col("_state_items")).alias("share")
    )


def state_freight_box_stats(spark: SparkSession, source, n: int = 15) -> DataFrame:
    """Box statistics of the ratio for the n states with the highest mean ratio, each
    capped at its own 99th percentile."""
    ratios = freight_ratio_items(spark, source).where(F.col("freight_ratio").isNotNull())
    counted = value_counts(ratios, "customer_state", "freight_ratio")
    mean = F.sum(F.col("freight_ratio") * F.col("rows")) / F.sum("rows")
    top = counted.groupBy("customer_state").agg(mean.alias("mean")).orderBy(F.desc("mean"), "customer_state").limit(n)
    # `top` holds at most n rows.
    counted = counted.join(F.broadcast(top), "customer_state", "left_semi")
    capped = cap_at_quantile(counted, "freight_ratio", 0.99, "capped", ["customer_state"], weight="rows")
    return _box(capped, "capped", "customer_state").select("customer_state", "items", *BOX)


def item_sample(spark: SparkSession, source, n: int = 5000, seed: int = 42) -> DataFrame:
    """Reproducible sample without replacement of up to n freight item rows."""
    fr = freight_ratio_items(spark, source)
    return sample_rows(fr, n, seed, ["order_id", "order_item_id"])


def freight_price_trend(spark: SparkSession, source) -> DataFrame:
    """Least-squares line of freight value on price over all freight item rows."""
    return linear_trend(freight_ratio_items(spark, source), "price", "freight_value")


FREIGHT_PRICE_TREND_SQL = FREIGHT_RATIO_ITEMS_CTE + """
SELECT count(*) AS n, regr_slope(freight_value::DOUBLE, price::DOUBLE) AS slope,
       regr_intercept(freight_value::DOUBLE, price::DOUBLE) AS intercept FROM fr
"""


def state_metric_normalize(spark: SparkSession, source, n: int = 20) -> DataFrame:
    """Min-max normalised mean ratio, median ratio, mean freight and mean price of the
    n states with the highest (rounded) mean ratio."""
    s = freight_by_state(spark, source).where(F.col("mean_ratio").isNotNull())
    w = Window.orderBy(F.col("mean_ratio").desc(), F.col("customer_state").asc())
    top = s.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    cols = ["mean_ratio", "median_ratio", "avg_freight", "avg_price"]
    out = min_max_normalize(top, cols)
    return out.select("customer_state", *[f"{c}_norm" for c in cols])


def _capped_ratios(spark: SparkSession, source) -> DataFrame:
    ratios = freight_ratio_items(spark, source).where(F.col("freight_ratio").isNotNull())
    return cap_at_quantile(value_counts(ratios, "freight_ratio"), "freight_ratio", 0.99, "x", weight="rows")


def freight_ratio_histogram(spark: SparkSession, source, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins of the ratio capped at its 99th percentile, on the linear
    and on the log1p scale."""
    x = _capped_ratios(spark, source)
    lin = x.select(F.lit("linear").alias("scale"), F.col("x").alias("v"), "rows")
    log = x.where(F.col("x") >= -1).select(F.lit("log1p").alias("scale"), F.log1p("x").alias("v"), "rows")
    return histogram(lin.unionByName(log), "v", bins, ["scale"], weight="rows").orderBy("scale", "bin")


def freight_ratio_density(spark: SparkSession, source, points: int = 101) -> DataFrame:
    """Gaussian kernel density of the capped ratio (Scott's bandwidth) on an even grid."""
    return density(_capped_ratios(spark, source), "x", points, weight="rows").orderBy("grid_index")


def freight_ratio_ecdf(spark: SparkSession, source) -> DataFrame:
    """Share of items with a ratio at or below each distinct ratio value."""
    return ecdf(freight_ratio_items(spark, source), "freight_ratio")


FREIGHT_RATIO_ECDF_SQL = FREIGHT_RATIO_ITEMS_CTE + """
, v AS (SELECT freight_ratio AS value, count(*) AS items FROM fr WHERE freight_ratio IS NOT NULL GROUP BY 1)
SELECT value, items, sum(items) OVER (ORDER BY value) AS items_at_or_below,
       (sum(items) OVER (ORDER BY value) / sum(items) OVER ())::DOUBLE AS ecdf
FROM v
"""


def freight_ratio_kruskal_wallis(spark: SparkSession, source) -> DataFrame:
    """Kruskal-Wallis test of the ratio across customer states."""
    return kruskal_wallis(freight_ratio_items(spark, source), "customer_state", "freight_ratio")


def freight_ratio_quantiles_approx(spark: SparkSession, source, accuracy: int = 10000) -> DataFrame:
    """Approximate ratio quantiles per state from mergeable sketches (rank error at
    most n/accuracy); item counts stay exact."""
    fr = freight_ratio_items(spark, source).where(F.col("freight_ratio").isNotNull())
    probs = [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
    names = ["p25", "p50", "p75", "p90", "p95", "p99"]
    g = fr.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.percentile_approx("freight_ratio", probs, accuracy).alias("_p")
    )
    return g.select("customer_state", "items", *[F.col("_p")[i].alias(nm) for i, nm in enumerate(names)])


def free_shipping_thresholds(spark: SparkSession, source, budget_pct: int = 5) -> DataFrame:
    """Per customer state the lowest basket value from which shipping could be free while
    the freight waived stays within `budget_pct` percent of the state's revenue.

    Baskets of equal value qualify together, so they are added up first and the ordered
    scan runs over distinct basket values.
    """
    t = Tables.of(spark, source)
    price, freight = (F.sum(F.coalesce(c, F.lit(0))).cast("decimal(20,2)") for c in ("price", "freight_value"))
    baskets = (
        t.order_items.groupBy("order_id").agg(price.alias("value"), freight.alias("freight"))
        .join(t.order_headers.select("order_id", "customer_id"), "order_id")
        .join(t.customers.select("customer_id", "customer_state"), "customer_id")
    )
    # States are told apart by a text that is never null, as joins on null keys find nothing.
    state = F.concat(F.lit("="), "customer_state")
    values = baskets.groupBy(F.coalesce(state, F.lit("")).alias("state"), "value").agg(
        F.first("customer_state").alias("customer_state"),
        F.count(F.lit(1)).alias("baskets"),
        F.sum("freight").cast("decimal(20,2)").alias("freight"),
        F.sum("value").cast("decimal(20,2)").alias("worth"),
    )
    above = positions(values, [("value", False)], ["state"], weight="baskets", sums=["freight", "worth"])
    waived = (F.col("_before_freight") + F.col("freight")).cast("decimal(20,2)")
    fits = waived * 100 <= F.col("_total_worth") * budget_pct
    point = F.struct("value", (F.col(BEFORE) + F.col("baskets")).alias("baskets"), waived.alias("freight"))
    return (
        above.groupBy("state")
        .agg(
            F.first("customer_state").alias("customer_state"),
            F.sum("baskets").alias("baskets"),
            F.sum("worth").cast("decimal(20,2)").alias("revenue"),
            F.min(F.when(fits, point)).alias("point"),
        )
        .select(
            "customer_state",
            "baskets",
            "revenue",
            F.col("point.value").alias("threshold"),
            F.coalesce("point.baskets", F.lit(0)).cast("long").alias("qualifying_baskets"),
            F.coalesce("point.freight", F.lit(0)).cast("decimal(20,2)").alias("waived_freight"),
        )
    )


FREE_SHIPPING_THRESHOLDS_SQL = stored("order_headers", "customers", "order_items") + """
, b AS (SELECT customer_state, order_id, sum(coalesce(price, 0)) AS v, sum(coalesce(freight_value, 0)) AS f
        FROM s_order_items JOIN s_order_headers USING (order_id) JOIN s_customers USING (customer_id) GROUP BY ALL),
r AS (SELECT *, sum(v) OVER (PARTITION BY customer_state) AS revenue,
             sum(f) OVER (PARTITION BY customer_state ORDER BY v DESC) AS waived FROM b),
s AS (SELECT customer_state, count(*) AS baskets, any_value(revenue) AS revenue,
             min(v) FILTER (WHERE waived * 100 <= revenue * 5) AS threshold FROM r GROUP BY 1)
SELECT s.customer_state, s.baskets, s.revenue, s.threshold, count(b.order_id) AS qualifying_baskets,
       coalesce(sum(b.f), 0) AS waived_freight
FROM s LEFT JOIN b ON b.customer_state IS NOT DISTINCT FROM s.customer_state AND b.v >= s.threshold GROUP BY 1, 2, 3, 4
"""
