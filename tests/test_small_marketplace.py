"""Jobs over ten made-up orders whose figures can be worked out by hand.

Order i costs 10 * i; freight is a tenth of the price in state AA (odd orders) and a fifth
in BB (even ones), but half for order 9. Order 10 has a second item like the first.
Orders 1 to 4 are from January 2022, the others from January 2023. Orders arrive a day
early, in time or a day late by turns.
"""

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.plans import freight


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("shop"))
    orders, items, customers = [], [], []
    for i in range(1, 11):
        bought = dt.datetime(2022 if i < 5 else 2023, 1, i)
        promised = bought + dt.timedelta(days=9)
        orders.append((f"o{i:02}", f"c{i}", "delivered", bought, promised + dt.timedelta(days=i % 3 - 1), promised))
        customers.append((f"c{i}", "AA" if i % 2 else "BB"))
        price, share = Decimal(10 * i), Decimal("0.5") if i == 9 else Decimal("0.1") * (1 if i % 2 else 2)
        items += [(f"o{i:02}", line, price, price * share) for line in range(1, 3 if i == 10 else 2)]
    tables = {
        "order_headers": (orders, "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
                                  "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp"),
        "order_items": (items, "order_id string, order_item_id int, price decimal(10,2), freight_value decimal(10,2)"),
        "customers": (customers, "customer_id string, customer_state string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_price_bands(spark, shop):
    rows = freight.freight_by_price_band(spark, shop).collect()
    assert [(r.price_band, r["items"]) for r in rows] == list(zip(freight.PRICE_BAND_LABELS, [3, 2, 2, 2, 2]))
    assert [r.mean_ratio for r in rows] == pytest.approx([0.4 / 3, 0.15, 0.15, 0.35, 0.2])


def test_states_by_freight(spark, shop):
    rows = {r.customer_state: r for r in freight.extreme_freight_states(spark, shop, n=1).collect()}
    assert (rows["BB"].state_group, rows["AA"].state_group) == ("Top 1 (High Ratio)", "Bottom 1 (Low Ratio)")
    assert (rows["BB"].mean_ratio, rows["AA"].mean_ratio) == pytest.approx((0.2, 0.18))
    boxes = {r.customer_state: r for r in freight.state_freight_box_stats(spark, shop).collect()}
    assert tuple(boxes["AA"])[1:] == pytest.approx((5, 0.1, 0.1, 0.1, 0.1, 0.1, 1))
    norms = {tuple(r) for r in freight.state_metric_normalize(spark, shop).collect()}
    assert norms == {("AA", 0.0, 0.0, 0.0, 0.0), ("BB", 1.0, 1.0, 1.0, 1.0)}
