"""Category bundles against a count of all subsets, and warehouse sites against the best of all choices."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from marketlens.plans import bundles, sites
from marketlens.sources.tables import Tables


def all_sets(baskets, min_support):
    counts = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), n))
    total, out = len(baskets), {}
    for items, count in counts.items():
        if len(items) > 1 and count >= 2 and count >= min_support * total:
            expected = np.prod([counts[(item,)] / total for item in items])
            out[items] = (count, pytest.approx(count / total), pytest.approx(count / total / expected))
    return out


@pytest.mark.parametrize("count,support", [(1, 0.0), (7, 0.0005), (400, 0.0005), (400, 0.05)])
def test_frequent_sets_equal_a_count_of_all_subsets(spark, count, support):
    rng = random.Random(count)
    names = ["a", "b", "c c", "é", "Z", "zz", "𝒳"]
    baskets = [set(rng.choices(names, weights=[9, 5, 5, 2, 2, 1, 1], k=rng.randint(1, 6))) for _ in range(count)]
    rows = spark.createDataFrame([(sorted(b, reverse=True),) for b in baskets], "goods array<string>")
    found = bundles.frequent_sets(rows, "goods", support).collect()
    assert {tuple(r.goods): (r.baskets, r.support, r.lift) for r in found} == all_sets(baskets, support)
    assert len(found) == len({tuple(r.goods) for r in found})


def test_bundles_of_orders(spark, tmp_path):
    products = [("p1", " toys "), ("p2", "toys"), ("p3", "garden"), ("p4", None), ("p5", "\t"), ("p6", "books")]
    orders = {"o1": "p1 p2 p3 p3", "o2": "p2 p3 p4", "o3": "p4 p5", "o4": "p6 p1 p3 unknown", "o5": "p6"}
    items = [(order, line, p) for order, line_up in orders.items() for line, p in enumerate(line_up.split(), 1)]
    spark.createDataFrame(products, "product_id string, product_category_name string").write.parquet(f"{tmp_path}/products.parquet")
    spark.createDataFrame(items, "order_id string, order_item_id int, product_id string").write.parquet(f"{tmp_path}/order_items.parquet")
    (row,) = bundles.category_bundles(spark, str(tmp_path)).collect()
    assert tuple(row) == (["garden", "toys"], 3, 0.75, pytest.approx(0.75 / (0.75 * 0.75)))


def test_bundles_of_the_shop(spark, sf001):
    t = Tables(spark, sf001)
    baskets = [set(r.categories) for r in bundles.category_baskets(spark, t).collect()]
    found = {tuple(r.categories): (r.baskets, r.support, r.lift) for r in bundles.category_bundles(spark, t).collect()}
    assert found and found == all_sets(baskets, 0.0005)


@pytest.mark.parametrize("seed,count,k", [(1, 14, 3), (2, 25, 2), (3, 3, 5), (4, 12, 5)])
def test_sites_are_near_the_best_choice(spark, seed, count, k):
    rng = np.random.default_rng(seed)
    places = np.column_stack([rng.uniform(-30, 5, count), rng.uniform(-70, -35, count)]).round(3)
    orders = rng.integers(1, 500, count)
    table = spark.createDataFrame([(*p, int(n)) for p, n in zip(places.tolist(), orders)], "lat double, lng double, orders long")
    found = sites.median_sites(table, k)
    km = sites.distances_km(places[:, 0], places[:, 1], places)
    best = min(orders @ km[:, list(chosen)].min(axis=1) for chosen in itertools.combinations(range(count), min(k, count)))
    assert len(found) == min(k, count) and sum(site[2] for site in found) == orders.sum()
    assert sum(site[2] * site[3] for site in found) <= best * 1.02 + 1e-6
    assert sites.median_sites(table.repartition(3), k) == found


def test_sites_of_the_shop_follow_from_their_coordinates(spark, sf001):
    out = sites.warehouse_sites(spark, sf001).collect()
    places = np.array(sites.order_places(spark, sf001).collect(), float)
    km = sites.distances_km(places[:, 0], places[:, 1], np.array([(r.site_lat, r.site_lng) for r in out]))
    orders = np.bincount(km.argmin(axis=1), places[:, 2], len(out))
    assert [r.site for r in out] == [1, 2, 3, 4, 5] and orders.tolist() == [r.orders for r in out]
    means = np.bincount(km.argmin(axis=1), places[:, 2] * km.min(axis=1)) / orders
    assert [r.mean_distance_km for r in out] == pytest.approx(means.tolist())


def test_no_orders_and_no_sites(spark):
    assert sites.median_sites(spark.createDataFrame([], "lat double, lng double, orders long"), 5) == []
