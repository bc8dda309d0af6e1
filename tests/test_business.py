import pytest

from marketlens.plans import business as b
from tests.oracle import assert_same

CASES = [
    (b.monthly_gmv, b.MONTHLY_GMV_SQL),
    (b.order_status_summary_rows, b.ORDER_STATUS_SUMMARY_SQL),
    (b.top_categories_by_revenue, b.TOP_CATEGORIES_BY_REVENUE_SQL),
    (b.payment_type_breakdown, b.PAYMENT_TYPE_BREAKDOWN_SQL),
    (b.category_review_scores, b.CATEGORY_REVIEW_SCORES_SQL),
    (b.customers_by_state, b.CUSTOMERS_BY_STATE_SQL),
    (b.delivery_timeliness, b.DELIVERY_TIMELINESS_SQL),
    (b.top_sellers, b.TOP_SELLERS_SQL),
    (b.customer_lifetime_value, b.CUSTOMER_LIFETIME_VALUE_SQL),
    (b.gmv_running_growth, b.GMV_RUNNING_GROWTH_SQL),
    (b.seller_delay_percentiles, b.SELLER_DELAY_PERCENTILES_SQL),
    (b.overall_delivery_delay, b.OVERALL_DELIVERY_DELAY_SQL),
    (b.second_order_gap, b.SECOND_ORDER_GAP_SQL),
    (b.cohort_repeat_rate, b.COHORT_REPEAT_RATE_SQL),
    (b.review_by_delay_bucket, b.REVIEW_BY_DELAY_BUCKET_SQL),
    (b.seller_rankings, b.SELLER_RANKINGS_SQL),
    (b.product_pairs, b.PRODUCT_PAIRS_SQL),
    (b.multi_payment_orders, b.MULTI_PAYMENT_ORDERS_SQL),
    (b.multi_payment_sequences, b.MULTI_PAYMENT_SEQUENCES_SQL),
    (b.freight_share_by_category_state, b.FREIGHT_SHARE_BY_CATEGORY_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
