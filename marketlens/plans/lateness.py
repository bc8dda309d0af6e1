"""Where orders lose time, and which sellers are late more often than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import calendar_days, month_start, seconds_between
from marketlens.operators.ordered import BEFORE, TOTAL, exact_percentiles, positions
from marketlens.plans.business import attach_total
from marketlens.sources.sqltext import stored
from marketlens.sources.tables import Tables

STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}


def order_stage_times(spark: SparkSession, source) -> DataFrame:
    """Hours that orders wait for approval, hand-over and delivery: mean, median and 90th
    percentile per purchase month. An order counts in each stage whose two times it has."""
    orders = Tables.of(spark, source).order_headers
    waits = F.array(
        *[F.struct(F.lit(name).alias("stage"), seconds_between(*ends).alias("seconds")) for name, ends in STAGES.items()]
    )
    times = orders.select(month_start("order_purchase_timestamp").alias("month"), F.explode(waits).alias("wait"))
    times = times.select("month", "wait.*").where("month is not null and seconds is not null")
    group = ["month", "stage"]
    means = times.groupBy(*group).agg((F.avg("seconds") / 3600).alias("mean_hours"))
    marks = exact_percentiles(times, "seconds", [0.5, 0.9], ["median", "p90"], group)
    return means.join(marks, group).select(
        *group,
        F.col("_n").alias("orders"),
        "mean_hours",
        (F.col("median") / 3600).alias("median_hours"),
        (F.col("p90") / 3600).alias("p90_hours"),
    )


ORDER_STAGE_TIMES_SQL = stored("order_headers") + """
, w AS (
  SELECT order_purchase_timestamp AS bought, 'approval' AS stage, order_purchase_timestamp AS a, order_approved_at AS b FROM s_order_headers
  UNION ALL SELECT order_purchase_timestamp, 'handling', order_approved_at, order_delivered_carrier_date FROM s_order_headers
  UNION ALL SELECT order_purchase_timestamp, 'transit', order_delivered_carrier_date, order_delivered_customer_date FROM s_order_headers),
h AS (SELECT date_trunc('month', bought)::DATE AS month, stage, (epoch(b) - epoch(a)) / 3600 AS hours FROM w)
SELECT month, stage, count(*) AS orders, avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS median_hours,
       quantile_cont(hours, 0.9) AS p90_hours
FROM h WHERE hours IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2
"""


def binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """Probability of k or more successes in n independent trials with chance p each."""
    k, n = k.cast("double"), n.cast("double")
    tail = F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"), p, k, n - k + 1)
    return F.when(k <= 0, 1.0).otherwise(tail.cast("double"))


def reject_chance(df: DataFrame, p_value: str, out: str, rate: float) -> DataFrame:
    """Flag the rows that the Benjamini-Hochberg procedure tells from chance at a false discovery rate.

    The ordered scan ranks distinct p-values; all rows up to the largest one that is at most
    its rank's share of `rate` are flagged.
    """
    values = df.groupBy(p_value).agg(F.count(F.lit(1)).alias("_rows"))
    ranked = positions(values, [(p_value, True)], weight="_rows")
    passes = F.col(p_value) <= (F.col(BEFORE) + F.col("_rows")) / F.col(TOTAL) * rate
    limit = ranked.agg(F.max(F.when(passes, F.col(p_value))).alias("_limit"))
    flag = F.coalesce(F.col(p_value) <= F.col("_limit"), F.lit(False))
    return attach_total(df, limit).withColumn(out, flag).drop("_limit")


def late_seller_watchlist(spark: SparkSession, source, rate: float = 0.05) -> DataFrame:
    """Per seller: delivered orders, how many were late, their mean review score, and the chance
    of as many late ones if every order were late with the overall probability.

    An order counts once for each of its sellers. Deliveries before or on the promised day are
    on time. Flagged sellers stand out at a false discovery rate of `rate`.
    """
    t = Tables.of(spark, source)
    late = calendar_days("order_estimated_delivery_date", "order_delivered_customer_date") > 0
    delivered = t.order_headers.where("order_status = 'delivered' and order_delivered_customer_date is not null")
    delivered = delivered.select("order_id", F.coalesce(late, F.lit(False)).cast("long").alias("late"))
    scores = t.order_reviews.groupBy("order_id").agg(F.avg("review_score").alias("score"))
    sales = t.order_items.where("seller_id is not null").select("order_id", "seller_id").distinct()
    sellers = (
        sales.join(delivered, "order_id")
        .join(scores, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(1 - F.col("late")).alias("on_time_orders"),
            F.sum("late").alias("late_orders"),
            F.avg("score").alias("average_review_score"),
        )
    )
    overall = sellers.agg((F.sum("late_orders") / F.sum("orders")).alias("_p"))
    chance = binomial_tail(F.col("late_orders"), F.col("orders"), F.col("_p"))
    return reject_chance(attach_total(sellers, overall).withColumn("p_value", chance).drop("_p"), "p_value", "is_flagged", rate)
