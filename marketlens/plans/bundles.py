"""Sets of product categories that are often bought together, for bundles and cross-selling."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import trim_all
from marketlens.sources.tables import Tables
from marketlens.sources.warehouse import new_location


def category_baskets(spark: SparkSession, source) -> DataFrame:
    """The distinct categories of each order with any, as the array `categories`."""
    t = Tables.of(spark, source)
    known = t.products.select("product_id", trim_all("product_category_name").alias("category")).where("category != ''")
    bought = t.order_items.select("order_id", "product_id").join(known, "product_id")
    return bought.groupBy("order_id").agg(F.collect_set("category").alias("categories"))


def frequent_sets(baskets: DataFrame, items: str, min_support: float, least: int = 2) -> DataFrame:
    """Every set of two or more items that at least `least` baskets, and the share `min_support` of them, contain.

    Returns the sorted set under the name of the basket column, `baskets` (how many contain
    it), `support` (their share) and `lift`, the support over what it would be if the items
    were bought independently. Sets are grown from item prefixes (FP-growth), each task
    taking the baskets that matter for its share of the items.
    """
    spark = baskets.sparkSession
    path = new_location(spark, "baskets")
    baskets.select(items).write.parquet(path)
    stored = spark.read.parquet(path)
    total = stored.count()
    enough = max(min_support, least / max(total, 1))
    # A hair below the limit, as products of floating-point shares and counts may land just above it.
    growth = FPGrowth(itemsCol=items, minSupport=min(1.0, enough * (1 - 1e-9)))
    found_path = new_location(spark, "frequent-sets")
    growth.fit(stored).freqItemsets.write.parquet(found_path)
    found = spark.read.parquet(found_path).withColumn("support", F.col("freq") / F.lit(total))
    found = found.where((F.col("freq") >= least) & (F.col("support") >= min_support)).withColumn("items", F.array_sort("items"))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("support").alias("share"))
    members = found.where(F.size("items") > 1).withColumn("item", F.explode("items")).join(single, "item")
    return members.groupBy(F.col("items").alias(items), F.col("freq").alias("baskets"), "support").agg(
        (F.col("support") / F.product("share")).alias("lift")
    )


def category_bundles(spark: SparkSession, source, min_support: float = 0.0005) -> DataFrame:
    """Sets of two or more categories found in at least two orders and the share `min_support` of all.

    An order counts once for each set, however many products or units it holds. Items of
    unknown products or without a category are left out.
    """
    return frequent_sets(category_baskets(spark, source), "categories", min_support)
