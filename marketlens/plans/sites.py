"""Warehouse sites that are as near as possible to where orders go.

This is a weighted k-median on the globe. A few passes over all places pick candidates,
each more likely the further it is from those picked before (k-means|| seeding, by distance);
swaps among these few hundred find the best set of sites; and some more passes move every
site to the median of the places that it serves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import trim_all
from marketlens.plans.features import zip_centroids
from marketlens.sources.tables import Tables, pad_zip
from marketlens.sources.warehouse import new_location

def order_places(spark: SparkSession, source) -> DataFrame:
    """Where orders go: `lat`, `lng` of each buyer's zip centroid and the number of `orders` there."""
    t = Tables.of(spark, source)
    zip_code = pad_zip(trim_all("customer_zip_code_prefix")).alias("zip_code_prefix")
    buyers = t.customers.select("customer_id", zip_code)
    zips = t.order_headers.select("customer_id").join(buyers, "customer_id").groupBy("zip_code_prefix").agg(F.count("*").alias("orders"))
    centroids = zip_centroids(spark, t).select(
        "zip_code_prefix", F.round("centroid_lat", 9).alias("lat"), F.round("centroid_lng", 9).alias("lng")
    )
    located = zips.join(centroids, "zip_code_prefix").where("lat is not null and lng is not null")
    return located.groupBy("lat", "lng").agg(F.sum("orders").alias("orders"))


def distances_km(lat: np.ndarray, lng: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Great-circle distance from each place to each site (rows of latitude and longitude), by the haversine formula."""
    lat, lng, to_lat, to_lng = (np.radians(x) for x in (lat[:, None], lng[:, None], sites[:, 0], sites[:, 1]))
    a = np.sin((to_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((to_lng - lng) / 2) ** 2
    return 2 * 6371.0 * np.arctan2(np.sqrt(a), np.sqrt(np.maximum(0.0, 1 - a)))


def with_nearest(places: DataFrame, sites: np.ndarray) -> DataFrame:
    """Add the number of the nearest `site` (of equally near ones the first) and the distance `km`."""

    def measure(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in parts:
            for start in range(0, whole.num_rows, 4096):
                part = whole.slice(start, 4096)
                km = distances_km(part["lat"].to_numpy(), part["lng"].to_numpy(), sites)
                columns = [*part.columns, pa.array(km.argmin(axis=1)), pa.array(km.min(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "site", "km"])

    return places.mapInArrow(measure, T.StructType([*places.schema]).add("site", "long").add("km", "double"))


def candidate_sites(places: DataFrame, k: int, rounds: int = 4, each: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Some places that stand for all, and how many orders are nearest to each.

    The first is the one with the most orders. Every round then adds about `each`, with a
    chance in proportion to orders and distance from those before, drawn by a hash so that
    a rerun picks the same. There are at least `k` if so many places exist.
    """
    first = places.orderBy(F.desc("orders"), "lat", "lng").select("lat", "lng").limit(1).collect()
    picked = np.array(first, float).reshape(-1, 2)
    turn = 0
    while len(picked) and (turn < rounds or len(picked) < k):
        near = with_nearest(places, picked).withColumn("cost", F.col("km") * F.col("orders"))
        cost = near.agg(F.sum("cost")).first()[0]
        if not cost:
            break
        draw = F.pmod(F.xxhash64("lat", "lng", F.lit(turn)), F.lit(1 << 30)) / (1 << 30)
        chosen = near.where((F.col("cost") > 0) & (draw * float(cost) < each * F.col("cost"))).select("lat", "lng").collect()
        picked = np.concatenate([picked, np.array(sorted(chosen), float).reshape(-1, 2)])
        turn += 1
    served = np.zeros(len(picked))
    if len(picked):
        for row in with_nearest(places, picked).groupBy("site").agg(F.sum("orders").alias("orders")).collect():
            served[row.site] = row.orders
    return picked, served


def best_of_candidates(candidates: np.ndarray, orders: np.ndarray, k: int, starts: int = 8, seed: int = 1) -> np.ndarray:
    """The `k` candidates with the least total distance that swapping one at a time leads to, from several starts."""
    km = distances_km(candidates[:, 0], candidates[:, 1], candidates)
    rng = np.random.default_rng(seed)
    best, least = None, np.inf
    for _ in range(starts):
        sites = rng.choice(len(candidates), min(k, len(candidates)), replace=False)
        cost = orders @ km[:, sites].min(axis=1)
        while True:
            # Distances without each site in turn, and what every candidate in its place would make of them.
            without = [np.delete(km[:, sites], i, axis=1).min(axis=1, initial=np.inf) for i in range(len(sites))]
            swapped = np.array([orders @ np.minimum(rest[:, None], km) for rest in without])
            out, into = np.unravel_index(swapped.argmin(), swapped.shape)
            if swapped[out, into] >= cost * (1 - 1e-9):
                break
            sites[out], cost = into, swapped[out, into]
        if cost < least:
            best, least = candidates[sites], cost
    return best


def median_sites(places: DataFrame, k: int, rounds: int = 12) -> list[tuple[float, float, int, float]]:
    """`k` sites for places (lat, lng, orders): latitude, longitude, orders served and their mean distance.

    With fewer places than `k`, each is a site. The sites with the most orders come first.
    """
    candidates, orders = candidate_sites(places, k)
    if not len(candidates):
        return []
    sites, found, least = best_of_candidates(candidates, orders, k), [], np.inf
    weight = F.col("orders") / F.greatest("km", F.lit(0.001))
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    for _ in range(rounds):
        sites = sites.round(6)
        pulls = [F.sum(weight * axis).alias(name) for name, axis in axes.items()]
        served = with_nearest(places, sites).groupBy("site").agg(
            F.sum("orders").alias("orders"), F.sum(F.col("km") * F.col("orders")).alias("cost"), *pulls
        )
        rows = served.collect()
        cost = sum(row.cost for row in rows)
        if cost < least:
            found = [(*sites[row.site].tolist(), row.orders, round(row.cost / row.orders, 9)) for row in rows]
        if cost >= least * (1 - 1e-4):
            break
        least, sites = cost, sites.copy()
        for row in rows:
            sites[row.site] = math.degrees(math.atan2(row.z, math.hypot(row.x, row.y))), math.degrees(math.atan2(row.y, row.x))
    return sorted(found, key=lambda site: (-site[2], site[:2]))


def warehouse_sites(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """Where to put `k` warehouses so that the mean distance to the buyer of an order is least.

    Orders whose buyer's zip prefix has no known point are left out. Sites are numbered from
    the one that is nearest to the most orders.
    """
    path = new_location(spark, "order-places")
    order_places(spark, source).write.parquet(path)
    sites = median_sites(spark.read.parquet(path), k)
    rows = [(number, *site) for number, site in enumerate(sites, 1)]
    return spark.createDataFrame(rows, "site int, site_lat double, site_lng double, orders bigint, mean_distance_km double")
