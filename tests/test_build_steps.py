import pytest

from orderlake.plans import build_steps as b
from tests.oracle import assert_same

CASES = [
    (b.order_item_totals, b.ORDER_ITEM_TOTALS_SQL),
    (b.order_payment_total, b.ORDER_PAYMENT_TOTAL_SQL),
    (b.order_review_mean, b.ORDER_REVIEW_MEAN_SQL),
    (b.category_domain, b.CATEGORY_DOMAIN_SQL),
    (b.translate_categories, b.TRANSLATE_CATEGORIES_SQL),
    (b.attach_sellers, b.ATTACH_SELLERS_SQL),
    (b.attach_customers, b.ATTACH_CUSTOMERS_SQL),
    (b.attach_products, b.ATTACH_PRODUCTS_SQL),
    (b.join_order_chain, b.JOIN_ORDER_CHAIN_SQL),
    (b.sales_table, b.SALES_TABLE_SQL),
    (b.title_case_cities, b.TITLE_CASE_CITIES_SQL),
    (b.bronze_orders, b.BRONZE_ORDERS_SQL),
    (b.bronze_order_items, b.BRONZE_ORDER_ITEMS_SQL),
    (b.bronze_order_reviews, b.BRONZE_ORDER_REVIEWS_SQL),
    (b.silver_customers, b.SILVER_CUSTOMERS_SQL),
    (b.silver_sellers, b.SILVER_SELLERS_SQL),
    (b.silver_orders, b.SILVER_ORDERS_SQL),
    (b.silver_order_items, b.SILVER_ORDER_ITEMS_SQL),
    (b.silver_order_payments, b.SILVER_ORDER_PAYMENTS_SQL),
    (b.silver_order_reviews, b.SILVER_ORDER_REVIEWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), sf_mid, sql)
