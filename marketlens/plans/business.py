"""Business questions over the stored warehouse rows.

Each job takes (spark, source), where source is the folder of raw tables or a
`Tables` bundle, plus keyword parameters, and returns a lazy DataFrame. Next to
each job is its reference SQL (DuckDB dialect over the raw tables as views),
which the test suite runs against the same tables.

Scale notes: every grouping is a hash aggregate with map-side partial
aggregation, so hot sellers or states are combined before the shuffle. The
order-keyed tables are hash-partitioned on order_id when deduplicated, so the
order/item/payment/review joins on order_id reuse that partitioning. Results
that are global shares attach a one-row total through a broadcast equi-join
instead of a whole-result window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    calendar_days,
    dec,
    item_gmv,
    month_start,
    rounded_days,
    safe_ratio,
    seconds_between,
)
from marketlens.operators.ordered import BEFORE, TOTAL, dense_rank_desc, exact_percentiles, ntile_of, positions
from marketlens.sources.sqltext import stored
from marketlens.sources.tables import Tables


def attach_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (a scalar subquery),
    as a broadcast equi-join on a constant key."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one").drop("_one")


def _delivered(t: Tables) -> DataFrame:
    return t.order_headers.where(F.col("order_status") == "delivered")


# --------------------------------------------------------------------------- monthly GMV

def monthly_gmv(spark: SparkSession, source) -> DataFrame:
    """Monthly distinct orders, product sales, freight and GMV over all orders; orders
    without items still count as orders (left join), and missing amounts count as 0."""
    t = Tables.of(spark, source)
    o = t.order_headers.select("order_id", month_start("order_purchase_timestamp").alias("month"))
    i = t.order_items.select("order_id", "price", "freight_value")
    j = o.join(i, "order_id", "left")
    return (
        j.groupBy("month")
        .agg(
            F.countDistinct("order_id").alias("order_count"),
            F.coalesce(F.sum("price"), dec(0, 20)).alias("total_sales"),
            F.coalesce(F.sum("freight_value"), dec(0, 20)).alias("total_freight_value"),
            F.coalesce(F.sum(F.coalesce("price", dec(0, 10)) + F.coalesce("freight_value", dec(0, 10))), dec(0, 21)).alias("total_gmv"),
        )
        .orderBy("month")
    )


MONTHLY_GMV_SQL = stored("order_headers", "order_items") + """
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       count(DISTINCT o.order_id) AS order_count,
       CAST(coalesce(sum(i.price), 0) AS DECIMAL(20,2)) AS total_sales,
       CAST(coalesce(sum(i.freight_value), 0) AS DECIMAL(20,2)) AS total_freight_value,
       CAST(coalesce(sum(i.price), 0) + coalesce(sum(i.freight_value), 0) AS DECIMAL(21,2)) AS total_gmv
FROM s_order_headers o LEFT JOIN s_order_items i ON o.order_id = i.order_id
GROUP BY 1 ORDER BY 1
"""


# --------------------------------------------------------------------------- order status

def order_status_summary_rows(spark: SparkSession, source) -> DataFrame:
    """Orders per status, all stored orders as the total, and the percentage."""
    t = Tables.of(spark, source)
    counts = t.order_headers.groupBy("order_status").agg(F.count(F.lit(1)).alias("number_of_orders"))
    total = t.order_headers.agg(F.count(F.lit(1)).alias("total_orders"))
    return attach_total(counts, total).select(
        "order_status",
        "number_of_orders",
        "total_orders",
        F.round(F.col("number_of_orders") * 100.0 / F.col("total_orders"), 6).alias("percentage_of_total"),
    )


ORDER_STATUS_SUMMARY_SQL = stored("order_headers") + """
SELECT order_status, count(*) AS number_of_orders,
       sum(count(*)) OVER () ::BIGINT AS total_orders,
       round(100.0 * count(*) / sum(count(*)) OVER (), 6)::DOUBLE AS percentage_of_total
FROM s_order_headers GROUP BY order_status
"""


# --------------------------------------------------------------------------- categories

def top_categories_by_revenue(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The n categories with the highest item revenue; English name where a
    translation exists (even an empty one), else the raw name, else 'unknown'."""
    t = Tables.of(spark, source)
    i = t.order_items.select("product_id", "price")
    p = t.products.select("product_id", "product_category_name")
    # The translation table is a fixed list of categories (tens of rows).
    tr = F.broadcast(t.category_translation.select("product_category_name", "product_category_name_english"))
    j = i.join(p, "product_id", "left").join(tr, "product_category_name", "left")
    name = F.coalesce("product_category_name_english", "product_category_name", F.lit("unknown"))
    return (
        j.groupBy(name.alias("category_name"))
        .agg(
            F.sum("price").alias("total_revenue"),
            (F.sum("price").cast("double") / F.count("price")).alias("average_price"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category_name").asc())
        .limit(n)
    )


TOP_CATEGORIES_BY_REVENUE_SQL = stored("order_items", "products", "category_translation") + """
SELECT coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category_name,
       CAST(sum(i.price) AS DECIMAL(20,2)) AS total_revenue, avg(i.price)::DOUBLE AS average_price
FROM s_order_items i LEFT JOIN s_products p ON i.product_id = p.product_id
LEFT JOIN s_category_translation t ON p.product_category_name = t.product_category_name
GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, category_name LIMIT 10
"""


def payment_type_breakdown(spark: SparkSession, source) -> DataFrame:
    """Per payment type: payment rows, total value and mean instalments (2 dp)."""
    t = Tables.of(spark, source)
    return (
        t.order_payments.groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("payment_type_count"),
            F.sum("payment_value").alias("total_value"),
            F.round(F.avg("payment_installments"), 2).alias("average_number_of_installments"),
        )
        .orderBy(F.col("total_value").desc_nulls_first())
    )


PAYMENT_TYPE_BREAKDOWN_SQL = stored("order_payments") + """
SELECT payment_type, count(*) AS payment_type_count, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value,
       round(avg(payment_installments), 2)::DOUBLE AS average_number_of_installments
FROM s_order_payments GROUP BY payment_type
"""


def category_review_scores(spark: SparkSession, source, more_than: int = 50) -> DataFrame:
    """Review score per raw category, weighted by item rows, for categories with more
    than `more_than` distinct reviews; items of unknown products form the NULL group."""
    t = Tables.of(spark, source)
    i = t.order_items.select("order_id", "product_id")
    p = t.products.select("product_id", "product_category_name")
    r = t.order_reviews.select("order_id", "review_id", "review_score")
    j = i.join(r, "order_id", "left").join(p, "product_id", "left")
    return (
        j.groupBy("product_category_name")
        .agg(
            F.countDistinct("review_id").alias("number_of_reviews"),
            F.avg("review_score").alias("average_review_score"),
        )
        .where(F.col("number_of_reviews") > more_than)
        .orderBy(F.col("average_review_score").desc_nulls_first(), "product_category_name")
    )


CATEGORY_REVIEW_SCORES_SQL = stored("order_items", "products", "order_reviews") + """
SELECT p.product_category_name, count(DISTINCT r.review_id) AS number_of_reviews,
       avg(r.review_score)::DOUBLE AS average_review_score
FROM s_order_items i LEFT JOIN s_products p ON i.product_id = p.product_id
LEFT JOIN s_order_reviews r ON i.order_id = r.order_id
GROUP BY 1 HAVING count(DISTINCT r.review_id) > 50
"""


def customers_by_state(spark: SparkSession, source) -> DataFrame:
    """Per stored customer state: distinct persons and distinct cities (exact text)."""
    t = Tables.of(spark, source)
    return (
        t.customers.groupBy("customer_state")
        .agg(
            F.countDistinct("customer_unique_id").alias("number_of_customers"),
            F.countDistinct("customer_city").alias("number_of_distinct_cities"),
        )
        .orderBy(F.col("number_of_customers").desc(), "customer_state")
    )


CUSTOMERS_BY_STATE_SQL = stored("customers") + """
SELECT customer_state, count(DISTINCT customer_unique_id) AS number_of_customers,
       count(DISTINCT customer_city) AS number_of_distinct_cities
FROM s_customers GROUP BY customer_state
"""


def delivery_timeliness(spark: SparkSession, source) -> DataFrame:
    """Delivered orders by 'Late' (delivered after the estimate timestamp), 'On Time'
    or 'missing' (no delivery time), with their share (6 dp)."""
    t = Tables.of(spark, source)
    d = _delivered(t)
    cat = (
        F.when(F.col("order_delivered_customer_date").isNull(), "missing")
        .when(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), "Late")
        .otherwise("On Time")
    )
    counts = d.groupBy(cat.alias("delivery_category")).agg(F.count(F.lit(1)).alias("count_orders_category"))
    total = d.agg(F.count(F.lit(1)).alias("_all"))
    return attach_total(counts, total).select(
        "delivery_category",
        "count_orders_category",
        F.round(F.col("count_orders_category") / F.col("_all"), 6).alias("proportion"),
    )


DELIVERY_TIMELINESS_SQL = stored("order_headers") + """
SELECT CASE WHEN order_delivered_customer_date IS NULL THEN 'missing'
            WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 'Late'
            ELSE 'On Time' END AS delivery_category,
       count(*) AS count_orders_category,
       round(count(*) / sum(count(*)) OVER (), 6)::DOUBLE AS proportion
FROM s_order_headers WHERE order_status = 'delivered' GROUP BY 1
"""


def top_sellers(spark: SparkSession, source, n: int = 10, by: str = "orders") -> DataFrame:
    """The n sellers with the most distinct delivered orders (by='orders') or the most
    item revenue (by='revenue'); itemless delivered orders form a NULL seller group."""
    t = Tables.of(spark, source)
    o = _delivered(t).select("order_id")
    i = t.order_items.select(F.col("order_id").alias("item_order_id"), "order_id", "seller_id", "price")
    j = o.join(i, "order_id", "left")
    g = j.groupBy("seller_id").agg(
        F.sum("price").alias("total_revenue"),
        F.countDistinct("item_order_id").alias("distinct_order_count"),
    )
    if by == "orders":
        order = [F.col("distinct_order_count").desc(), F.col("seller_id").asc_nulls_last()]
    elif by == "revenue":
        order = [F.col("total_revenue").desc_nulls_last(), F.col("seller_id").asc_nulls_last()]
    else:
        raise ValueError("by must be 'orders' or 'revenue'")
    return g.orderBy(*order).limit(n)


TOP_SELLERS_SQL = stored("order_headers", "order_items") + """
SELECT i.seller_id, CAST(sum(i.price) AS DECIMAL(20,2)) AS total_revenue,
       count(DISTINCT i.order_id) AS distinct_order_count
FROM s_order_headers o LEFT JOIN s_order_items i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'
GROUP BY i.seller_id ORDER BY distinct_order_count DESC, i.seller_id ASC NULLS LAST LIMIT 10
"""


def customer_lifetime_value(spark: SparkSession, source) -> DataFrame:
    """Mean lifetime spend and order count of one-time against repeat persons."""
    t = Tables.of(spark, source)
    o = t.order_headers.select("order_id", "customer_id")
    i = t.order_items.select("order_id", item_gmv().alias("gmv"))
    c = t.customers.select("customer_id", "customer_unique_id")
    # Pre-aggregate items per order so the person-level grouping sees one row per order.
    per_order = i.groupBy("order_id").agg(F.sum("gmv").alias("gmv"))
    j = o.join(per_order, "order_id", "left").join(c, "customer_id", "left")
    person = j.groupBy("customer_unique_id").agg(
        F.sum("gmv").alias("total_value"),
        F.countDistinct("order_id").alias("total_orders_placed"),
    )
    typ = F.when(F.col("total_orders_placed") > 1, "repeat").otherwise("one time")
    return (
        person.groupBy(typ.alias("customer_type"))
        .agg(
            (F.sum("total_value").cast("double") / F.count("total_value")).alias("average_total_value"),
            F.avg("total_orders_placed").alias("average_total_orders_placed"),
        )
        .orderBy("customer_type")
    )


CUSTOMER_LIFETIME_VALUE_SQL = stored("order_headers", "order_items", "customers") + """
, per_person AS (
  SELECT c.customer_unique_id, sum(i.price + i.freight_value) AS total_value,
         count(DISTINCT o.order_id) AS total_orders_placed
  FROM s_order_headers o LEFT JOIN s_order_items i ON o.order_id = i.order_id
  LEFT JOIN s_customers c ON o.customer_id = c.customer_id
  GROUP BY c.customer_unique_id)
SELECT CASE WHEN total_orders_placed > 1 THEN 'repeat' ELSE 'one time' END AS customer_type,
       avg(total_value)::DOUBLE AS average_total_value, avg(total_orders_placed)::DOUBLE AS average_total_orders_placed
FROM per_person GROUP BY 1
"""


def gmv_running_growth(spark: SparkSession, source) -> DataFrame:
    """Monthly delivered GMV with running total, previous row's GMV and growth %.
    The window runs over the monthly aggregate (one row per month), never over orders."""
    t = Tables.of(spark, source)
    o = _delivered(t).select("order_id", month_start("order_purchase_timestamp").alias("month"))
    i = t.order_items.select("order_id", item_gmv().alias("g"))
    m = o.join(i, "order_id", "left").groupBy("month").agg(F.sum("g").alias("gmv"))
    w = Window.orderBy("month")
    prev = F.lag("gmv", 1, 0).over(w).cast("decimal(21,2)")
    out = m.select(
        "month",
        "gmv",
        F.sum("gmv").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"),
        prev.alias("previous_month_gmv"),
    )
    growth = F.when(
        F.col("previous_month_gmv") != 0,
        F.round((F.col("gmv") - F.col("previous_month_gmv")) * 100 / F.col("previous_month_gmv"), 2),
    )
    return out.withColumn("month_over_month_growth_percentage", growth.cast("double")).orderBy("month")


GMV_RUNNING_GROWTH_SQL = stored("order_headers", "order_items") + """
, m AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
         CAST(sum(i.price + i.freight_value) AS DECIMAL(21,2)) AS gmv
  FROM s_order_headers o LEFT JOIN s_order_items i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered' GROUP BY 1),
w AS (
  SELECT month, gmv,
         CAST(sum(gmv) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(31,2)) AS running_total,
         CAST(lag(gmv, 1, 0) OVER (ORDER BY month) AS DECIMAL(21,2)) AS previous_month_gmv
  FROM m)
SELECT *, CASE WHEN previous_month_gmv <> 0
               THEN round((gmv - previous_month_gmv) * 100 / previous_month_gmv, 2)::DOUBLE END
          AS month_over_month_growth_percentage
FROM w
"""


# --------------------------------------------------------------------------- delays

def _order_seller_delays(t: Tables) -> DataFrame:
    """One row per distinct (order, seller) among items of delivered orders, with
    delay_days = greatest(round(seconds late / 86400), 0); no delivery time gives 0."""
    o = _delivered(t).select(
        "order_id",
        F.greatest(
            rounded_days("order_estimated_delivery_date", "order_delivered_customer_date"), F.lit(0.0)
        ).alias("delay_days"),
    )
    pairs = t.order_items.select("order_id", "seller_id").distinct()
    return o.join(pairs, "order_id", "inner")


def seller_delay_percentiles(spark: SparkSession, source, min_orders: int = 20) -> DataFrame:
    """Per seller with at least min_orders delivered (order, seller) pairs: mean,
    median, 90th and 95th percentile days late. Delays are whole days, so the
    exact percentiles run on (seller, delay, count) rows: a seller's whole history
    is never held in one buffer."""
    t = Tables.of(spark, source)
    d = _order_seller_delays(t)
    stats = d.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.round(F.avg("delay_days"), 2).alias("avg_delay_days"),
    ).where(F.col("delivered_orders") >= min_orders)
    pct = exact_percentiles(
        d, "delay_days", [0.5, 0.9, 0.95], ["median_delay_days", "p90_delay_days", "p95_delay_days"], ["seller_id"]
    ).drop("_n")
    return stats.join(pct, "seller_id", "left").orderBy(F.col("avg_delay_days").desc(), "seller_id")


SELLER_DELAY_PERCENTILES_SQL = stored("order_headers", "order_items") + """
, d AS (
  SELECT DISTINCT i.order_id, i.seller_id,
         greatest(round(epoch(o.order_delivered_customer_date - o.order_estimated_delivery_date) / 86400.0), 0) AS delay_days
  FROM s_order_headers o JOIN s_order_items i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered')
SELECT seller_id, count(*) AS delivered_orders, round(avg(coalesce(delay_days, 0)), 2)::DOUBLE AS avg_delay_days,
       quantile_cont(coalesce(delay_days, 0), 0.5)::DOUBLE AS median_delay_days,
       quantile_cont(coalesce(delay_days, 0), 0.9)::DOUBLE AS p90_delay_days,
       quantile_cont(coalesce(delay_days, 0), 0.95)::DOUBLE AS p95_delay_days
FROM d GROUP BY seller_id HAVING count(*) >= 20
"""


def overall_delivery_delay(spark: SparkSession, source) -> DataFrame:
    """Mean days late over all delivered (order, seller) pairs, no per-seller minimum."""
    t = Tables.of(spark, source)
    d = _order_seller_delays(t)
    return d.agg(F.count(F.lit(1)).alias("pairs"), F.round(F.avg("delay_days"), 2).alias("avg_delay_days"))


OVERALL_DELIVERY_DELAY_SQL = stored("order_headers", "order_items") + """
, d AS (
  SELECT DISTINCT i.order_id, i.seller_id,
         coalesce(greatest(round(epoch(o.order_delivered_customer_date - o.order_estimated_delivery_date) / 86400.0), 0), 0) AS delay_days
  FROM s_order_headers o JOIN s_order_items i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered')
SELECT count(*) AS pairs, round(avg(delay_days), 2)::DOUBLE AS avg_delay_days FROM d
"""


def seller_delay_percentiles_approx(spark: SparkSession, source, min_orders: int = 20, accuracy: int = 10000) -> DataFrame:
    """Approximate per-seller delay percentiles from mergeable quantile sketches
    (bounded memory per group, combined map-side); rank error at most n/accuracy."""
    t = Tables.of(spark, source)
    d = _order_seller_delays(t)
    pct = F.percentile_approx("delay_days", [0.5, 0.9, 0.95], accuracy)
    g = d.groupBy("seller_id").agg(F.count(F.lit(1)).alias("delivered_orders"), pct.alias("_p"))
    return g.where(F.col("delivered_orders") >= min_orders).select(
        "seller_id",
        "delivered_orders",
        F.col("_p")[0].cast("double").alias("median_delay_days"),
        F.col("_p")[1].cast("double").alias("p90_delay_days"),
        F.col("_p")[2].cast("double").alias("p95_delay_days"),
    )


# --------------------------------------------------------------------------- repeat purchases

def _first_two_orders(t: Tables) -> DataFrame:
    """Per person (orders inner-joined to customers): the first and second purchase
    times, ordered by purchase time then order_id. The row_number filter is planned
    as a partial per-partition top-2 before the shuffle, so a very active person
    does not move all their orders."""
    o = t.order_headers.select("order_id", "customer_id", "order_purchase_timestamp")
    c = t.customers.select("customer_id", "customer_unique_id")
    j = o.join(c, "customer_id", "inner")
    w = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    top = j.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= 2)
    return top.groupBy("customer_unique_id").agg(
        F.max(F.when(F.col("_n") == 1, F.col("order_purchase_timestamp"))).alias("first_order_date"),
        F.max(F.when(F.col("_n") == 2, F.col("order_purchase_timestamp"))).alias("second_order_date"),
    )


def second_order_gap(spark: SparkSession, source) -> DataFrame:
    """Per person with two or more orders: first and second purchase times and the gap."""
    t = Tables.of(spark, source)
    f = _first_two_orders(t).where(F.col("second_order_date").isNotNull())
    secs = seconds_between("first_order_date", "second_order_date")
    return f.select(
        "customer_unique_id",
        "first_order_date",
        "second_order_date",
        secs.alias("seconds_between_orders"),
        (secs / 86400).cast("int").alias("days_between_orders"),
    )


SECOND_ORDER_GAP_SQL = stored("order_headers", "customers") + """
, n AS (
  SELECT c.customer_unique_id, o.order_purchase_timestamp AS ts,
         row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS k
  FROM s_order_headers o JOIN s_customers c ON o.customer_id = c.customer_id),
p AS (
  SELECT customer_unique_id, max(CASE WHEN k = 1 THEN ts END) AS first_order_date,
         max(CASE WHEN k = 2 THEN ts END) AS second_order_date
  FROM n WHERE k <= 2 GROUP BY 1)
SELECT customer_unique_id, first_order_date, second_order_date,
       CAST(epoch(second_order_date) - epoch(first_order_date) AS BIGINT) AS seconds_between_orders,
       CAST(trunc((epoch(second_order_date) - epoch(first_order_date)) / 86400) AS INTEGER) AS days_between_orders
FROM p WHERE second_order_date IS NOT NULL
"""


def cohort_repeat_rate(spark: SparkSession, source, days: int = 90) -> DataFrame:
    """Per first-purchase month: persons, persons whose second order came within
    `days` x 86400 seconds of the first, and that share in percent."""
    t = Tables.of(spark, source)
    f = _first_two_orders(t)
    within = seconds_between("first_order_date", "second_order_date") <= days * 86400
    return (
        f.groupBy(month_start("first_order_date").alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            F.count(F.when(within, 1)).alias("repeat_persons"),
        )
        .withColumn("repeat_rate_pct", F.col("repeat_persons") * 100.0 / F.col("cohort_size"))
        .orderBy("cohort_month")
    )


COHORT_REPEAT_RATE_SQL = stored("order_headers", "customers") + """
, n AS (
  SELECT c.customer_unique_id, o.order_purchase_timestamp AS ts,
         row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS k
  FROM s_order_headers o JOIN s_customers c ON o.customer_id = c.customer_id),
p AS (
  SELECT customer_unique_id, max(CASE WHEN k = 1 THEN ts END) AS f, max(CASE WHEN k = 2 THEN ts END) AS s
  FROM n WHERE k <= 2 GROUP BY 1)
SELECT CAST(date_trunc('month', f) AS DATE) AS cohort_month, count(*) AS cohort_size,
       count(*) FILTER (WHERE epoch(s) - epoch(f) <= 90 * 86400) AS repeat_persons,
       (100.0 * count(*) FILTER (WHERE epoch(s) - epoch(f) <= 90 * 86400) / count(*))::DOUBLE AS repeat_rate_pct
FROM p GROUP BY 1
"""


# --------------------------------------------------------------------------- reviews

def review_by_delay_bucket(spark: SparkSession, source) -> DataFrame:
    """Mean review score of delivered orders per calendar-day delay bucket, from
    'very early' to 'very late' (a missing delivery time counts as 'very late')."""
    t = Tables.of(spark, source)
    d = calendar_days("order_delivered_customer_date", "order_estimated_delivery_date")
    bucket = (
        F.when(d > 5, "very early")
        .when(d > 0, "early")
        .when(d == 0, "on time")
        .when(d >= -2, "slightly late")
        .when(d >= -5, "moderately late")
        .otherwise("very late")
    )
    o = _delivered(t).select("order_id", bucket.alias("delay_bucket"))
    r = t.order_reviews.select("order_id", "review_score")
    return (
        o.join(r, "order_id", "left")
        .groupBy("delay_bucket")
        .agg(F.countDistinct("order_id").alias("orders"), F.round(F.avg("review_score"), 2).alias("average_review"))
    )


REVIEW_BY_DELAY_BUCKET_SQL = stored("order_headers", "order_reviews") + """
, o AS (
  SELECT order_id, CAST(order_estimated_delivery_date AS DATE) - CAST(order_delivered_customer_date AS DATE) AS d
  FROM s_order_headers WHERE order_status = 'delivered')
SELECT CASE WHEN d > 5 THEN 'very early' WHEN d > 0 THEN 'early' WHEN d = 0 THEN 'on time'
            WHEN d >= -2 THEN 'slightly late' WHEN d >= -5 THEN 'moderately late' ELSE 'very late' END AS delay_bucket,
       count(DISTINCT o.order_id) AS orders, round(avg(r.review_score), 2)::DOUBLE AS average_review
FROM o LEFT JOIN s_order_reviews r ON o.order_id = r.order_id GROUP BY 1
"""


def seller_rankings(spark: SparkSession, source, min_orders: int = 0) -> DataFrame:
    """Sellers ranked by mean review score and by reviewed revenue (items inner-joined
    to every review of their order): dense ranks and quartiles. Ranks and tiles come
    from the ordered scan, so no single task sorts every seller."""
    t = Tables.of(spark, source)
    i = t.order_items.select("order_id", "seller_id", "price")
    r = t.order_reviews.select("order_id", "review_score")
    s = (
        i.join(r, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.avg("review_score").alias("average_review_score"),
            F.sum("price").alias("total_revenue"),
            F.countDistinct("order_id").alias("_orders"),
        )
        .where(F.col("_orders") >= min_orders)
        .drop("_orders")
    )
    s = dense_rank_desc(s, "average_review_score", "review_score_rank")
    s = dense_rank_desc(s, "total_revenue", "total_revenue_rank")
    s = positions(s, [("average_review_score", False), ("seller_id", True)])
    s = s.withColumn("review_score_quartile", ntile_of(F.col(BEFORE), F.col(TOTAL), 4)).drop(BEFORE, TOTAL)
    s = positions(s, [("total_revenue", False), ("seller_id", True)])
    s = s.withColumn("total_revenue_quartile", ntile_of(F.col(BEFORE), F.col(TOTAL), 4)).drop(BEFORE, TOTAL)
    return s.select(
        "seller_id",
        "average_review_score",
        "review_score_rank",
        "review_score_quartile",
        "total_revenue",
        "total_revenue_rank",
        "total_revenue_quartile",
    )


SELLER_RANKINGS_SQL = stored("order_items", "order_reviews") + """
, s AS (
  SELECT i.seller_id, avg(r.review_score)::DOUBLE AS average_review_score, CAST(sum(i.price) AS DECIMAL(20,2)) AS total_revenue
  FROM s_order_items i JOIN s_order_reviews r ON i.order_id = r.order_id GROUP BY i.seller_id)
SELECT seller_id, average_review_score,
       CAST(dense_rank() OVER (ORDER BY average_review_score DESC NULLS LAST) AS INTEGER) AS review_score_rank,
       CAST(ntile(4) OVER (ORDER BY average_review_score DESC NULLS LAST, seller_id) AS INTEGER) AS review_score_quartile,
       total_revenue,
       CAST(dense_rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS total_revenue_rank,
       CAST(ntile(4) OVER (ORDER BY total_revenue DESC NULLS LAST, seller_id) AS INTEGER) AS total_revenue_quartile
FROM s
"""


# --------------------------------------------------------------------------- baskets

def product_pairs(spark: SparkSession, source) -> DataFrame:
    """How often two different products share an order, counting item-row pairs.
    Items are first reduced to (order, product, units); the self-join then pairs
    distinct products of one order and multiplies their unit counts."""
    t = Tables.of(spark, source)
    units = t.order_items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    a = units.select("order_id", F.col("product_id").alias("product_1"), F.col("n").alias("n1"))
    b = units.select("order_id", F.col("product_id").alias("product_2"), F.col("n").alias("n2"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_1") < F.col("product_2"))
        .groupBy("product_1", "product_2")
        .agg(F.sum(F.col("n1") * F.col("n2")).alias("times_together"))
    )
    p = t.products.select("product_id", "product_category_name")
    p1 = p.select(F.col("product_id").alias("product_1"), F.col("product_category_name").alias("product_1_name"))
    p2 = p.select(F.col("product_id").alias("product_2"), F.col("product_category_name").alias("product_2_name"))
    return pairs.join(p1, "product_1", "left").join(p2, "product_2", "left").select(
        "product_1", "product_1_name", "product_2", "product_2_name", "times_together"
    )


PRODUCT_PAIRS_SQL = stored("order_items", "products") + """
SELECT a.product_id AS product_1, p1.product_category_name AS product_1_name,
       b.product_id AS product_2, p2.product_category_name AS product_2_name, count(*) AS times_together
FROM s_order_items a JOIN s_order_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
LEFT JOIN s_products p1 ON a.product_id = p1.product_id
LEFT JOIN s_products p2 ON b.product_id = p2.product_id
GROUP BY 1, 2, 3, 4
"""


def multi_payment_orders(spark: SparkSession, source) -> DataFrame:
    """Orders paid with two or more distinct payment types: the sorted distinct types,
    total paid, largest instalment count, and the number of such orders."""
    t = Tables.of(spark, source)
    g = (
        t.order_payments.groupBy("order_id")
        .agg(
            F.array_sort(F.collect_set("payment_type")).alias("_types"),
            F.sum("payment_value").alias("total_payment_value"),
            F.max("payment_installments").alias("maximum_installment_count"),
        )
        .where(F.size("_types") >= 2)
    )
    res = g.select(
        "order_id",
        F.array_join("_types", ", ").alias("payment_types"),
        "total_payment_value",
        "maximum_installment_count",
    )
    return attach_total(res, res.agg(F.count(F.lit(1)).alias("total_orders"))).orderBy("order_id")


MULTI_PAYMENT_ORDERS_SQL = stored("order_payments") + """
, g AS (
  SELECT order_id, string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type) AS payment_types,
         CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_payment_value,
         max(payment_installments) AS maximum_installment_count
  FROM s_order_payments GROUP BY order_id HAVING count(DISTINCT payment_type) > 1)
SELECT *, count(*) OVER () AS total_orders FROM g
"""


def multi_payment_sequences(spark: SparkSession, source) -> DataFrame:
    """Orders with two or more distinct payment types: every payment's type in
    sequence order (repeats kept), the payment count, total paid and order count."""
    t = Tables.of(spark, source)
    g = (
        t.order_payments.groupBy("order_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("payment_sequential", "payment_type"))).alias("_seq"),
            F.countDistinct("payment_type").alias("_kinds"),
            F.count(F.lit(1)).alias("payment_count"),
            F.sum("payment_value").alias("total_payment_value"),
        )
        .where(F.col("_kinds") >= 2)
    )
    res = g.select(
        "order_id",
        F.array_join(F.transform("_seq", lambda s: s["payment_type"]), ", ").alias("payment_types"),
        "payment_count",
        "total_payment_value",
    )
    return attach_total(res, res.agg(F.count(F.lit(1)).alias("total_orders"))).orderBy("order_id")


MULTI_PAYMENT_SEQUENCES_SQL = stored("order_payments") + """
, g AS (
  SELECT order_id, string_agg(payment_type, ', ' ORDER BY payment_sequential) AS payment_types,
         count(*) AS payment_count, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_payment_value
  FROM s_order_payments GROUP BY order_id HAVING count(DISTINCT payment_type) > 1)
SELECT *, count(*) OVER () AS total_orders FROM g
"""


def freight_share_by_category_state(spark: SparkSession, source, min_orders: int = 30) -> DataFrame:
    """Mean freight as a percentage of price per raw category and customer state, over
    orders delivered, shipped or invoiced, for groups with at least min_orders orders."""
    t = Tables.of(spark, source)
    i = t.order_items.select("order_id", "product_id", "price", "freight_value")
    p = t.products.select("product_id", "product_category_name")
    o = t.order_headers.where(F.col("order_status").isin("delivered", "shipped", "invoiced")).select(
        "order_id", "customer_id"
    )
    c = t.customers.select("customer_id", "customer_state")
    j = i.join(o, "order_id", "inner").join(p, "product_id", "left").join(c, "customer_id", "left")
    ratio = safe_ratio(F.col("freight_value") * 100, F.col("price"))
    return (
        j.groupBy("product_category_name", "customer_state")
        .agg(
            F.round(F.avg(ratio), 2).alias("average_freight_as_percentage_of_price"),
            F.countDistinct("order_id").alias("total_orders"),
        )
        .where(F.col("total_orders") >= min_orders)
        .orderBy(F.col("average_freight_as_percentage_of_price").desc_nulls_first())
    )


FREIGHT_SHARE_BY_CATEGORY_STATE_SQL = stored("order_items", "products", "order_headers", "customers") + """
SELECT p.product_category_name, c.customer_state,
       round(avg(CASE WHEN i.price <> 0 THEN 100.0 * i.freight_value::DOUBLE / i.price::DOUBLE END), 2)::DOUBLE
         AS average_freight_as_percentage_of_price,
       count(DISTINCT o.order_id) AS total_orders
FROM s_order_items i JOIN s_order_headers o ON i.order_id = o.order_id
LEFT JOIN s_products p ON i.product_id = p.product_id
LEFT JOIN s_customers c ON o.customer_id = c.customer_id
WHERE o.order_status IN ('delivered', 'shipped', 'invoiced')
GROUP BY 1, 2 HAVING count(DISTINCT o.order_id) >= 30
"""
