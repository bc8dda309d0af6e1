"""Stage times and late sellers, and the newest states of orders."""

import math

import pytest
from pyspark.sql import functions as F

from marketlens.plans import freight, lateness, order_states
from marketlens.sources.tables import Tables
from marketlens.sources.warehouse import read_snapshot
from tests.oracle import assert_same, duckdb_rows


@pytest.mark.parametrize("job,sql", [
    (lateness.order_stage_times, lateness.ORDER_STAGE_TIMES_SQL),
    (freight.free_shipping_thresholds, freight.FREE_SHIPPING_THRESHOLDS_SQL),
], ids=["order_stage_times", "free_shipping_thresholds"])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, sql)


def test_late_sellers_against_exact_tails(spark, sf001):
    rows = lateness.late_seller_watchlist(spark, sf001).collect()
    p = sum(r.late_orders for r in rows) / sum(r.orders for r in rows)
    for r in rows:
        tail = 1 - sum(math.comb(r.orders, i) * p**i * (1 - p) ** (r.orders - i) for i in range(r.late_orders))
        assert r.p_value == pytest.approx(tail, abs=1e-9) and r.on_time_orders + r.late_orders == r.orders


def test_false_discoveries_are_bounded(spark):
    values = [0.001, 0.012, 0.012, 0.03, 0.2, 0.9]  # 0.03 is within 4/6 of 0.05, 0.2 is not within 5/6
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = sorted((r.p, r.flag) for r in lateness.reject_chance(df, "p", "flag", 0.05).collect())
    assert [flag for _, flag in got] == [True] * 4 + [False] * 2
    assert not lateness.reject_chance(df.where("p > 0.1"), "p", "flag", 0.05).where("flag").count()


def test_orders_move_to_their_newest_state_once(spark, odd, tmp_path):
    place = str(tmp_path / "orders")
    stored = Tables(spark, odd).order_headers
    first = order_states.order_state_merge(spark, odd, place).agg(F.sum("updated_orders"), F.sum("delivered_before")).first()
    _, newest = duckdb_rows(odd, """
        SELECT order_id, order_status FROM (SELECT *, row_number() OVER () AS pos FROM order_headers)
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC NULLS LAST, pos) = 1""")
    merged = read_snapshot(spark, place)
    assert sorted(map(str, newest)) == sorted(str((r.order_id, r.order_status)) for r in merged.collect())
    assert first[0] > 0 and merged.count() == stored.count()
    again = order_states.order_state_merge(spark, odd, place).agg(F.sum("updated_orders")).first()
    assert again[0] == 0
