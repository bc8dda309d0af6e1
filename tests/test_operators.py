"""Hand-computed cases for the ordered scan and the statistics."""

import math

import pytest
from pyspark.sql import functions as F

from marketlens.functions.columns import haversine_km
from marketlens.operators import distribution as d
from marketlens.operators.ordered import BEFORE, TOTAL, exact_percentiles, ntile_of, positions


def _frame(spark, values, name="x"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], f"{name} double")


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_positions_exact_at_any_bucketing(spark, buckets):
    vals = [5.0, 1.0, 3.0, 3.0, 9.0, 7.0, 2.0, 8.0, 4.0, 6.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, x double")
    p = positions(df, [("x", True), ("id", True)], buckets=buckets, sums=["x"]).collect()
    ordered = sorted(zip(vals, range(len(vals))))
    expect = {i: (k, sum(v for v, _ in ordered[:k])) for k, (_, i) in enumerate(ordered)}
    for r in p:
        assert (r[BEFORE], r[f"{BEFORE}_x"]) == expect[r["id"]]
        assert r[TOTAL] == len(vals)


def test_percentiles_interpolate(spark):
    df = _frame(spark, [1, 2, 3, 4, 10, 30, None])
    r = exact_percentiles(df, "x", [0.5, 0.25, 0.9], ["m", "q", "p"], buckets=4).first()
    assert r["_n"] == 6
    assert r["m"] == pytest.approx(3.5)
    assert r["q"] == pytest.approx(2.25)
    assert r["p"] == pytest.approx(20.0)


def test_ntile_matches_sql_definition(spark):
    n = 11
    df = spark.range(n).withColumn("t", ntile_of(F.col("id"), F.lit(n), 4))
    assert [r["t"] for r in df.orderBy("id").collect()] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4]


def test_moments_match_pandas_definitions(spark):
    m = d.moments(_frame(spark, [1, 2, 3, 4, 10, 30]), "x").first()
    assert m["skewness"] == pytest.approx(2.052366, abs=1e-6)
    assert m["kurtosis"] == pytest.approx(4.265900, abs=1e-6)


def test_kruskal_wallis_example(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 4.0), ("b", 5.0), ("b", 6.0)], "g string, x double")
    r = d.kruskal_wallis(df, "g", "x").first()
    assert r["h_stat"] == pytest.approx(3.857143, abs=1e-6)
    assert r["df"] == 1 and 0 < r["p_value"] < 0.05


def test_point_biserial_p_value(spark):
    rows = [(0, 1.0), (0, 2.0), (0, 1.5), (1, 3.0), (1, 4.0), (1, 3.5), (0, 2.2), (1, 2.9)]
    r = d.point_biserial(spark.createDataFrame(rows, "f int, x double"), "f", "x").first()
    n = len(rows)
    assert r["t_stat"] == pytest.approx(r["r"] * math.sqrt((n - 2) / (1 - r["r"] ** 2)))
    assert 0 <= r["p_value"] < 0.01 and r["significant"]


def test_cut_is_right_closed_and_skips_zero(spark):
    edges = [0, 0.05, 0.1, math.inf]
    idx, _ = d.cut(F.col("x"), edges, ["a", "b", "c"])
    got = [r[0] for r in _frame(spark, [0.0, 0.05, 0.051, 2.0, -1.0]).select(idx).collect()]
    assert got == [None, 1, 2, 3, None]


def test_histogram_counts_every_value_and_keeps_empty_bins(spark):
    h = d.histogram(_frame(spark, [0.0, 0.0, 1.0, 10.0]), "x", bins=5).orderBy("bin").collect()
    assert [r["items"] for r in h] == [3, 0, 0, 0, 1]


def test_density_integrates_to_about_one(spark):
    vals = [float(i % 17) / 3 for i in range(300)]
    dens = d.density(_frame(spark, vals), "x", points=101).orderBy("grid_index").collect()
    step = dens[1]["grid_value"] - dens[0]["grid_value"]
    assert sum(r["density"] for r in dens) * step == pytest.approx(1.0, abs=0.15)


def test_gini_of_small_example(spark):
    from marketlens.operators.ordered import positions as pos

    df = spark.createDataFrame([(10.0, 1), (4.0, 1), (3.0, 1), (1.0, 1)], "v double, c long")
    p = pos(df, [("v", True)], weight="c", buckets=2)
    s = p.agg(F.sum(F.col("v") * (F.col("c") * F.col(BEFORE) + F.col("c") * (F.col("c") + 1) / 2)).alias("s")).first()["s"]
    gini = 2 * s / (4 * 18.0) - 5 / 4
    assert gini == pytest.approx(0.388889, abs=1e-6)


def test_haversine_one_degree(spark):
    r = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d")).first()
    assert r["d"] == pytest.approx(111.194927, abs=1e-6)


def test_sample_is_stable_and_bounded(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    a = {r["k"] for r in d.sample_rows(df, 50, 7, ["k"]).collect()}
    b = {r["k"] for r in d.sample_rows(df.repartition(7), 50, 7, ["k"]).collect()}
    c = {r["k"] for r in d.sample_rows(df, 50, 8, ["k"]).collect()}
    assert a == b and len(a) == 50 and a != c
