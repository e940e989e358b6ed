"""Each build step of the sales table as a query over the raw tables.

Every function takes ``(spark, folder)``, reads the raw tables it needs from
``<folder>/<table>.parquet`` and returns a lazy DataFrame.  ``*_SQL`` beside
each is the same result in DuckDB SQL over views named like the tables; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.columns import category_domain as domain_of
from orderlake.plans import retail
from orderlake.plans.sqltext import ORDER_ROLLUPS, SALES_TABLE, title, ts
from orderlake.functions.text import title_case
from orderlake.sources.tables import read_table


def raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table under its declared schema."""
    return read_table(spark, folder, name, retail.RAW_SCHEMAS[name])


def bronze(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return retail.bronze_table(name, raw(spark, folder, name))


def silver(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return retail.silver_table(name, bronze(spark, folder, name))


def silver_catalog(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: silver(spark, folder, name) for name in retail.RAW_TABLES}


# --- per-order roll-ups -----------------------------------------------------

def order_item_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: value of its lines, freight, and the item count as the highest line number."""
    return retail.order_item_totals(silver(spark, folder, "order_items"))


ORDER_ITEM_TOTALS_SQL = """
SELECT order_id, CAST(COALESCE(SUM(price), 0) AS DOUBLE) AS total_order_value,
       CAST(COALESCE(SUM(freight_value), 0) AS DOUBLE) AS total_freight_value,
       CAST(MAX(order_item_id) AS BIGINT) AS number_of_items_ordered
FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id"""


def order_payment_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total paid per order."""
    return retail.order_payment_total(silver(spark, folder, "order_payments"))


ORDER_PAYMENT_TOTAL_SQL = """
SELECT order_id, CAST(COALESCE(SUM(payment_value), 0) AS DOUBLE) AS total_payment
FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id"""


def order_review_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review score per order."""
    return retail.order_review_mean(silver(spark, folder, "order_reviews"))


ORDER_REVIEW_MEAN_SQL = """
SELECT order_id, CAST(AVG(review_score) AS DOUBLE) AS review_score
FROM order_reviews WHERE order_id IS NOT NULL GROUP BY order_id"""


def category_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null product category names with their ascending position."""
    return domain_of(bronze(spark, folder, "products"), "product_category_name")


CATEGORY_DOMAIN_SQL = """
SELECT product_category_name,
       CAST(row_number() OVER (ORDER BY product_category_name) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT product_category_name FROM products
      WHERE product_category_name IS NOT NULL)"""


# --- lookups ----------------------------------------------------------------

def translate_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Every product with its original and English category name."""
    return retail.translate_categories(
        silver(spark, folder, "products"), silver(spark, folder, "category_translation")
    )


TRANSLATE_CATEGORIES_SQL = """
SELECT p.product_id, p.product_category_name AS original_category_name,
       t.product_category_name_english AS english_category_name
FROM products p LEFT JOIN category_translation t
  ON p.product_category_name = t.product_category_name"""


def attach_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line with its seller's location; unknown sellers give nulls."""
    return retail.attach_sellers(silver(spark, folder, "order_items"), silver(spark, folder, "sellers"))


ATTACH_SELLERS_SQL = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       s.seller_zip_code_prefix, {title('s.seller_city')} AS seller_city, s.seller_state
FROM order_items i LEFT JOIN sellers s ON s.seller_id = i.seller_id"""


def attach_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Each order row with its customer's identity and location; unknown customers give nulls."""
    orders = silver(spark, folder, "shop_orders").select("order_id", "customer_id", "order_status")
    return retail.attach_customers(orders, silver(spark, folder, "customers"))


ATTACH_CUSTOMERS_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_status, c.customer_unique_id,
       c.customer_zip_code_prefix, {title('c.customer_city')} AS customer_city, c.customer_state
FROM shop_orders o LEFT JOIN customers c ON c.customer_id = o.customer_id"""


def attach_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line with its product's categories; lines of unknown products are dropped."""
    products = retail.translate_categories(
        silver(spark, folder, "products"), silver(spark, folder, "category_translation")
    )
    return retail.attach_products(silver(spark, folder, "order_items"), products)


ATTACH_PRODUCTS_SQL = f"""
WITH {ORDER_ROLLUPS}
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       pr.original_category_name, pr.english_category_name
FROM order_items i JOIN pr ON pr.product_id = i.product_id"""


def join_order_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Orders x lines x payments with the per-order payment, line and review roll-ups."""
    tables = retail.stage_aggregates(silver_catalog(spark, folder))
    return retail.join_order_chain(
        tables["shop_orders"],
        tables["order_items"],
        tables["order_payments"],
        tables["aggregated_order_payments"],
        tables["aggregated_order_items"],
        tables["aggregated_reviews"],
    )


JOIN_ORDER_CHAIN_SQL = f"""
WITH {ORDER_ROLLUPS}
SELECT o.order_id, o.customer_id, o.order_status,
       {ts('o.order_purchase_timestamp')} AS order_purchase_timestamp,
       {ts('o.order_approved_at')} AS order_approved_at,
       i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value, p.payment_value,
       pt.total_payment, it.total_order_value, it.total_freight_value,
       it.number_of_items_ordered, rv.review_score
FROM shop_orders o
JOIN order_items i ON i.order_id = o.order_id
JOIN order_payments p ON p.order_id = o.order_id
JOIN pt ON pt.order_id = o.order_id
JOIN it ON it.order_id = o.order_id
JOIN rv ON rv.order_id = o.order_id"""


def sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """The order-line sales table, as a lazy plan over the raw tables."""
    return retail.stage_gold(silver_catalog(spark, folder))


SALES_TABLE_SQL = SALES_TABLE


# --- cleaning ---------------------------------------------------------------

def title_case_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct customer and seller city with its title case."""
    cities = (
        raw(spark, folder, "customers").select(F.col("customer_city").alias("city"))
        .unionByName(raw(spark, folder, "sellers").select(F.col("seller_city").alias("city")))
        .where(F.col("city").isNotNull())
        .distinct()
    )
    return cities.withColumn("title_city", title_case("city"))


TITLE_CASE_CITIES_SQL = f"""
SELECT city, {title('city')} AS title_city FROM (
  SELECT customer_city AS city FROM customers UNION SELECT seller_city FROM sellers)
WHERE city IS NOT NULL"""


def bronze_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order export with its five timestamp columns parsed."""
    return bronze(spark, folder, "shop_orders")


BRONZE_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       {ts('order_purchase_timestamp')} AS order_purchase_timestamp,
       {ts('order_approved_at')} AS order_approved_at,
       {ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {ts('order_delivered_customer_date')} AS order_delivered_customer_date,
       {ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM shop_orders"""


def bronze_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with the shipping deadline parsed."""
    return bronze(spark, folder, "order_items")


BRONZE_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id,
       {ts('shipping_limit_date')} AS shipping_limit_date, price, freight_value
FROM order_items"""


def bronze_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with creation and answer times parsed, text unchanged."""
    return bronze(spark, folder, "order_reviews")


BRONZE_ORDER_REVIEWS_SQL = f"""
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       {ts('review_creation_date')} AS review_creation_date,
       {ts('review_answer_timestamp')} AS review_answer_timestamp
FROM order_reviews"""


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with title-cased city names."""
    return silver(spark, folder, "customers")


SILVER_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       {title('customer_city')} AS customer_city, customer_state
FROM customers"""


def silver_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers with title-cased city names."""
    return silver(spark, folder, "sellers")


SILVER_SELLERS_SQL = f"""
SELECT seller_id, seller_zip_code_prefix, {title('seller_city')} AS seller_city, seller_state
FROM sellers"""


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders without the carrier, delivery and estimated dates."""
    return silver(spark, folder, "shop_orders")


SILVER_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       {ts('order_purchase_timestamp')} AS order_purchase_timestamp,
       {ts('order_approved_at')} AS order_approved_at
FROM shop_orders"""


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines without the shipping deadline."""
    return silver(spark, folder, "order_items")


SILVER_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_items"""


def silver_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments reduced to order id and amount."""
    return silver(spark, folder, "order_payments")


SILVER_ORDER_PAYMENTS_SQL = "SELECT order_id, payment_value FROM order_payments"


def silver_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review scores and creation dates without text or answer time."""
    return silver(spark, folder, "order_reviews")


SILVER_ORDER_REVIEWS_SQL = f"""
SELECT review_id, order_id, review_score, {ts('review_creation_date')} AS review_creation_date
FROM order_reviews"""
