"""Bring stored orders up to their newest state.

The daily load only inserts, so an order keeps the state in which it first arrived.
The merge replaces changed orders in a new version of the order table and reports
how much delivered value each month was missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import month_start
from marketlens.sources.tables import POS_FILE, POS_ROW, Tables, first_per_key, read_raw
from marketlens.sources.warehouse import new_location, publish_snapshot, read_snapshot, snapshot_exists


def newest_states(t: Tables) -> DataFrame:
    """Per order its first row in file order within its latest drop."""
    rows = read_raw(t.spark, t.root, "order_headers", positioned=True)
    age = F.coalesce(-F.unix_date("batch_date"), F.lit(1))  # rows without a drop day come last
    return first_per_key(rows.withColumn("_age", age), ["order_id"], ["order_id"], ("_age", POS_FILE, POS_ROW)).drop("_age")


def order_state_merge(spark: SparkSession, source, location: str | None = None) -> DataFrame:
    """Replace each stored order that differs from its newest state, and report per purchase month
    the replaced orders, and delivered orders and their GMV before and after.

    `location` holds the versions of the stored order table; without any yet, the stored rows are
    the first. Readers see the version before or after the merge, and a second run replaces nothing.
    A difference in the drop day alone is none. Orders without a purchase time are merged but belong
    to no month of the report.
    """
    t = Tables.of(spark, source)
    location = location or new_location(spark, "order-states")
    before = read_snapshot(spark, location) if snapshot_exists(spark, location) else publish_snapshot(
        spark, t.order_headers, location, ["order_id"]
    )
    columns = before.columns
    pairs = before.select("order_id", F.struct(*columns).alias("old")).join(
        newest_states(t).select("order_id", F.struct(*columns).alias("new")), "order_id", "left"
    )
    differs = [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in columns if c not in ("order_id", "batch_date")]
    changed = F.col("new").isNotNull() & reduce(lambda a, b: a | b, differs)
    # Both states are stored together, so that the new version and the report agree.
    path = new_location(spark, "order-state-pairs")
    pairs.select("old", F.when(changed, F.col("new")).otherwise(F.col("old")).alias("new"), changed.alias("changed")).write.parquet(path)
    pairs = spark.read.parquet(path)
    if not pairs.where("changed").isEmpty():
        publish_snapshot(spark, pairs.select("new.*"), location, ["order_id"])

    value = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    gmv = t.order_items.groupBy("order_id").agg(F.sum(value).alias("gmv"))
    sides = F.explode(F.array(*[F.struct(F.lit(side == "new").alias("after"), F.col(side).alias("row")) for side in ("old", "new")]))
    rows = pairs.select("changed", sides.alias("side")).select(
        "changed",
        "side.after",
        F.col("side.row.order_id").alias("order_id"),
        month_start("side.row.order_purchase_timestamp").alias("month"),
        (F.col("side.row.order_status") == "delivered").alias("delivered"),
    )
    after, delivered = F.col("after"), F.col("delivered")
    money = [
        F.coalesce(F.sum(F.when(delivered & side, F.col("gmv"))), F.lit(0)).cast("decimal(20,2)").alias(name)
        for name, side in (("gmv_before", ~after), ("gmv_after", after))
    ]
    return rows.where("month is not null").join(gmv, "order_id", "left").groupBy("month").agg(
        F.count_if(F.col("changed") & after).alias("updated_orders"),
        F.count_if(delivered & ~after).alias("delivered_before"),
        F.count_if(delivered & after).alias("delivered_after"),
        *money,
    )
