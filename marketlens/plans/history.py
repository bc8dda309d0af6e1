"""How orders, payments and reviews develop over time.

Status shares by month, review trends of sellers, payments that match no items, and
the versions an order went through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import dec, month_start
from marketlens.sources.sqltext import stored
from marketlens.sources.tables import POS_FILE, POS_ROW, Tables, read_raw


def order_status_summary_history(spark: SparkSession, source) -> DataFrame:
    """Orders per status in each purchase month, with their share of the month's orders."""
    orders = Tables.of(spark, source).order_headers
    counts = orders.groupBy(month_start("order_purchase_timestamp").alias("month"), "order_status").agg(
        F.count(F.lit(1)).alias("number_of_orders")
    )
    total = F.sum("number_of_orders").over(Window.partitionBy("month"))
    share = F.round(F.col("number_of_orders") * 100.0 / total, 6).cast("double")
    return counts.select(
        "month",
        "order_status",
        "number_of_orders",
        total.alias("total_orders"),
        share.alias("percentage_of_total"),
    )


ORDER_STATUS_SUMMARY_HISTORY_SQL = stored("order_headers") + """
, m AS (SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, order_status, count(*) AS n
        FROM s_order_headers GROUP BY ALL)
SELECT month, order_status, n AS number_of_orders, CAST(sum(n) OVER w AS BIGINT) AS total_orders,
       CAST(round(100.0 * n / sum(n) OVER w, 6) AS DOUBLE) AS percentage_of_total
FROM m WINDOW w AS (PARTITION BY month)
"""


def seller_review_trend(spark: SparkSession, source, min_reviews: int = 5) -> DataFrame:
    """Monthly mean review score per seller, with the change from the seller's last listed month.

    A review counts once for each seller of its order. Months with fewer than
    `min_reviews` reviews are neither listed nor compared.
    """
    t = Tables.of(spark, source)
    sellers = t.order_items.select("order_id", "seller_id").distinct()
    months = t.order_headers.select("order_id", month_start("order_purchase_timestamp").alias("month"))
    scores = (
        t.order_reviews.select("order_id", "review_score")
        .join(months, "order_id")
        .join(sellers, "order_id")
        .groupBy("seller_id", "month")
        .agg(F.count(F.lit(1)).alias("review_count"), F.avg("review_score").alias("average_review_score"))
        .where(F.col("review_count") >= min_reviews)
    )
    previous = F.lag("average_review_score").over(Window.partitionBy("seller_id").orderBy("month"))
    change = F.col("average_review_score") - F.col("previous_average_score")
    return scores.withColumn("previous_average_score", previous).select(
        "*", change.alias("score_change"), (change < 0).alias("is_degrading")
    )


SELLER_REVIEW_TREND_SQL = stored("order_headers", "order_items", "order_reviews") + """
, m AS (
  SELECT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
         count(*) AS review_count, avg(r.review_score) AS average_review_score
  FROM s_order_reviews r JOIN s_order_headers o ON r.order_id = o.order_id
  JOIN (SELECT DISTINCT order_id, seller_id FROM s_order_items) i ON r.order_id = i.order_id
  GROUP BY ALL HAVING count(*) >= 5),
p AS (SELECT *, lag(average_review_score) OVER (PARTITION BY seller_id ORDER BY month) AS previous_average_score FROM m)
SELECT *, average_review_score - previous_average_score AS score_change,
       average_review_score < previous_average_score AS is_degrading FROM p
"""


def payment_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Orders whose payments don't add up to the value of their items, with both totals."""
    t = Tables.of(spark, source)
    value = F.coalesce("price", dec(0, 10)) + F.coalesce("freight_value", dec(0, 10))
    items = t.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum(value).alias("item_total")
    )
    payments = t.order_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"), F.sum("payment_value").alias("paid_total")
    )
    orders = t.order_headers.select("order_id", "order_status")
    orders = orders.join(items, "order_id", "left").join(payments, "order_id", "left")
    totals = [F.coalesce(c, dec(0)).cast("decimal(20,2)").alias(c) for c in ("item_total", "paid_total")]
    rows = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("item_rows", "payment_rows")]
    difference = (F.col("paid_total") - F.col("item_total")).cast("decimal(20,2)")
    both = orders.select("order_id", "order_status", *rows, *totals).withColumn("difference", difference)
    return both.where(F.col("difference") != 0)


PAYMENT_RECONCILIATION_SQL = stored("order_headers", "order_items", "order_payments") + """
, i AS (SELECT order_id, count(*) AS n, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS v
        FROM s_order_items GROUP BY 1),
p AS (SELECT order_id, count(*) AS n, sum(payment_value) AS v FROM s_order_payments GROUP BY 1)
SELECT o.order_id, o.order_status, coalesce(i.n, 0) AS item_rows, coalesce(p.n, 0) AS payment_rows,
       CAST(coalesce(i.v, 0) AS DECIMAL(20,2)) AS item_total, CAST(coalesce(p.v, 0) AS DECIMAL(20,2)) AS paid_total,
       CAST(coalesce(p.v, 0) - coalesce(i.v, 0) AS DECIMAL(20,2)) AS difference
FROM s_order_headers o LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id
WHERE coalesce(p.v, 0) <> coalesce(i.v, 0)
"""


def order_version_history(spark: SparkSession, source) -> DataFrame:
    """Every state an order went through across the daily drops, with the drops it was valid from and to.

    The first row of an order in a drop is its state there; a new version begins where
    that differs from the order's preceding drop in any column.
    """
    t = Tables.of(spark, source)
    raw = read_raw(spark, t.root, "order_headers", positioned=True)
    state = [c for c in raw.columns if c not in ("order_id", "batch_date", POS_FILE, POS_ROW)]
    in_drop = Window.partitionBy("order_id", "batch_date").orderBy(POS_FILE, POS_ROW)
    # Partitioned by order from the start: all three windows run without another shuffle.
    drops = raw.repartition("order_id").withColumn("_n", F.row_number().over(in_drop)).where("_n = 1")
    order = Window.partitionBy("order_id").orderBy("batch_date")
    now = F.struct(*state)
    before = F.lag(now).over(order)
    versions = drops.withColumn("_before", before).where(F.col("_before").isNull() | ~now.eqNullSafe(F.col("_before")))
    following = F.lead("batch_date").over(order)
    return versions.select(
        "order_id",
        F.row_number().over(order).alias("version"),
        *state,
        F.col("batch_date").alias("valid_from"),
        following.alias("valid_to"),
        following.isNull().alias("is_current"),
    )


ORDER_VERSION_HISTORY_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS p FROM order_headers),
d AS (SELECT * EXCLUDE (p, n)
      FROM (SELECT *, row_number() OVER (PARTITION BY order_id, batch_date ORDER BY p) AS n FROM r) WHERE n = 1),
s AS (SELECT *, row(customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                    order_delivered_customer_date, order_estimated_delivery_date) AS state FROM d),
v AS (SELECT * FROM (SELECT *, lag(state) OVER w AS before, row_number() OVER w AS k FROM s
                     WINDOW w AS (PARTITION BY order_id ORDER BY batch_date))
      WHERE k = 1 OR state IS DISTINCT FROM before)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_id, order_status, order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       batch_date AS valid_from, lead(batch_date) OVER w AS valid_to, lead(batch_date) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY order_id ORDER BY batch_date)
"""
