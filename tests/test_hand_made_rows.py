"""Small made-up tables with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.operators import distribution, ordered
from marketlens.plans import business


@pytest.fixture(scope="module")
def orders(spark, tmp_path_factory):
    """Three orders in one month: complete amounts, one amount missing, and no items; one more with no amount at all."""
    root = str(tmp_path_factory.mktemp("orders"))
    day = dt.datetime(2023, 5, 2, 10)
    spark.createDataFrame([(o, day) for o in "abcd"], "order_id string, order_purchase_timestamp timestamp").write.parquet(
        f"{root}/order_headers.parquet"
    )
    items = [("a", 1, Decimal("10.00"), Decimal("2.50")), ("b", 1, None, Decimal("4.00")), ("b", 2, Decimal("6.00"), Decimal("1.00"))]
    items += [("d", 1, None, None)]
    schema = "order_id string, order_item_id int, price decimal(10,2), freight_value decimal(10,2)"
    spark.createDataFrame(items, schema).write.parquet(f"{root}/order_items.parquet")
    return root


def test_a_missing_amount_counts_as_nothing(spark, orders):
    (month,) = business.monthly_gmv(spark, orders).collect()
    assert tuple(month) == (dt.date(2023, 5, 1), 4, Decimal("16.00"), Decimal("7.50"), Decimal("23.50"))


@pytest.mark.parametrize("rows,r", [([(0, 1.0), (0, 1.0)], None), ([(1, 1.0), (1, 2.0)], None), ([(0, 1.0), (1, 2.0), (1, 2.0)], 1.0)])
def test_point_biserial_of_constant_and_perfect_columns(spark, rows, r):
    got = distribution.point_biserial(spark.createDataFrame(rows, "f int, x double"), "f", "x").first()
    assert got.r == (None if r is None else pytest.approx(r))


def test_equal_values_have_no_density_and_no_rank_test(spark):
    df = spark.createDataFrame([("a", 2.0), ("b", 2.0), ("b", 2.0)], "g string, x double")
    assert {row.density for row in distribution.density(df, "x").collect()} == {None}
    assert distribution.kruskal_wallis(df, "g", "x").first().h_stat is None
    df = spark.createDataFrame([("a", float(i)) for i in (1, 2, 3)] + [("b", float(i)) for i in (4, 5, 6)], "g string, x double")
    assert distribution.kruskal_wallis(df, "g", "x").first().h_stat == pytest.approx(3.857143, abs=1e-6)


def test_positions_spread_rows_that_tie_on_the_first_column(spark, monkeypatch):
    df = spark.range(4000).select(F.when(F.col("id") < 3900, 1).otherwise(F.col("id")).alias("v"), "id")
    out = ordered.positions(df, [("v", False), ("id", True)], buckets=8, sums=["v"])
    rows = sorted(out.collect(), key=lambda r: (-r.v, r.id))
    assert [r._before for r in rows] == list(range(4000))
    assert rows[-1]._before_v == sum(r.v for r in rows[:-1]) and rows[0]._total == 4000
    ranged = df.repartitionByRange(8, F.col("v").desc_nulls_last(), F.col("id").asc_nulls_first())
    assert ranged.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1000


def test_box_statistics_of_known_values(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (1, 2, 3, 4, 100)] + [("b", None)], "g string, x double")
    (box,) = distribution.box_stats(df, "x", ["g"]).collect()
    assert tuple(box) == ("a", 2.0, 3.0, 4.0, 1.0, 4.0, 1)
