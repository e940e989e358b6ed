"""One sales table from the exports of several countries.

Every export is first expressed in the shared raw tables; then the same build
runs for each country on its own, because order, product and seller ids recur
across countries and must never be matched or summed across them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.plans import retail
from orderlake.plans.sales import table
from orderlake.plans.sqltext import SALES_TABLE
from orderlake.session import run_dir
from orderlake.sources.layers import write_partitioned
from orderlake.sources.tables import read_table

SALES_BY_COUNTRY_SCHEMA = T.StructType([T.StructField("country", T.StringType()), *retail.GOLD_SCHEMA.fields])


def build_by_country(exports: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """The sales table of every country's raw tables, with ``country`` in front.

    An export may hold ``translated_products`` (product with both category
    names) instead of products and a translation.
    """
    parts = []
    for country, tables in exports.items():
        silver = {name: retail.silver_table(name, retail.bronze_table(name, df)) for name, df in tables.items()}
        parts.append(retail.stage_gold(silver).select(F.lit(country).alias("country"), *retail.GOLD_COLUMNS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _iso(name: str) -> Column:
    """``DD/MM/YYYY[ HH:MM]`` text in year-month-day order; other text stays as it is, for the build to refuse."""
    return F.regexp_replace(name, r"^(\d{2})/(\d{2})/(\d{4})", "$3-$2-$1").alias(name)


def mexican_export(orders: DataFrame, ratings: DataFrame, items: DataFrame, shops: DataFrame) -> dict[str, DataFrame]:
    """The Mexican export as shared raw tables.

    Its orders hold their buyer, lines and payments as nested columns, amounts
    in cents and scores in half points.  A buyer's record is its own key.
    """
    orders = orders.withColumn("order_id", F.col("order_no").cast("string"))
    buyer = F.when(F.col("buyer").isNotNull(), F.sha2(F.to_json("buyer"), 256))
    lines = orders.select("order_id", F.explode("lines").alias("line"))
    payments = orders.select("order_id", F.posexplode("payments").alias("at", "payment"))
    return {
        "shop_orders": orders.select(
            "order_id", buyer.alias("customer_id"), F.col("status").alias("order_status"),
            _iso("placed_at").alias("order_purchase_timestamp"), _iso("approved_at").alias("order_approved_at"),
            _iso("shipped_at").alias("order_delivered_carrier_date"),
            _iso("delivered_at").alias("order_delivered_customer_date"),
            _iso("promised_on").alias("order_estimated_delivery_date"),
        ),
        "order_items": lines.select(
            "order_id", F.col("line.line_no").alias("order_item_id"), F.col("line.item_ref").alias("product_id"),
            F.col("line.shop_ref").alias("seller_id"), F.lit(None).cast("string").alias("shipping_limit_date"),
            (F.col("line.price_cents") / 100).alias("price"), (F.col("line.shipping_cents") / 100).alias("freight_value"),
        ),
        "order_payments": payments.select(
            "order_id", (F.col("at") + 1).cast("long").alias("payment_sequential"),
            F.col("payment.method").alias("payment_type"), F.col("payment.instalments").alias("payment_installments"),
            (F.col("payment.amount_cents") / 100).alias("payment_value"),
        ),
        "order_reviews": ratings.select(
            F.col("rating_no").cast("string").alias("review_id"), F.col("order_no").cast("string").alias("order_id"),
            (F.col("points") / 2).alias("review_score"), F.lit(None).cast("string").alias("review_comment_title"),
            F.col("comment").alias("review_comment_message"), _iso("rated_on").alias("review_creation_date"),
            F.lit(None).cast("string").alias("review_answer_timestamp"),
        ),
        "customers": orders.where("buyer is not null").select(
            buyer.alias("customer_id"), F.col("buyer.buyer_ref").alias("customer_unique_id"),
            F.col("buyer.postcode").alias("customer_zip_code_prefix"), F.col("buyer.city").alias("customer_city"),
            F.col("buyer.state").alias("customer_state"),
        ).distinct(),
        "sellers": shops.select(
            F.col("shop_ref").alias("seller_id"), F.col("postcode").alias("seller_zip_code_prefix"),
            F.col("city").alias("seller_city"), F.col("state").alias("seller_state"),
        ),
        "translated_products": items.select(
            F.col("item_ref").alias("product_id"), F.col("category").alias("original_category_name"),
            F.col("category_english").alias("english_category_name"),
        ),
    }


def multi_country_sales_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the Brazilian and Mexican sales table, write it by country and English category, and read it back."""
    brazil = {name: table(spark, folder, name) for name in retail.RAW_TABLES}
    mexico = mexican_export(*[read_table(spark, folder, f"mx_{name}") for name in ("orders", "ratings", "items", "shops")])
    sales = build_by_country({"BR": brazil, "MX": mexico})
    path = f"{run_dir(spark, 'sales-by-country')}/sales"
    write_partitioned(sales, path, ["country", *retail.DEFAULT_PARTITION_COLUMNS], "sales by country")
    return spark.read.schema(SALES_BY_COUNTRY_SCHEMA).parquet(path).select(*SALES_BY_COUNTRY_SCHEMA.names)


def _iso_sql(name: str) -> str:
    return rf"regexp_replace({name}, '^(\d{{2}})/(\d{{2}})/(\d{{4}})', '\3-\2-\1')"


# The second export under the shared names, so that the same sales-table SQL reads it.
MULTI_COUNTRY_SALES_BUILD_SQL = f"""
SELECT 'BR' AS country, * FROM ({SALES_TABLE})
UNION ALL
SELECT 'MX' AS country, x.* REPLACE (own.category_english AS english_category_name) FROM (
  WITH shop_orders AS (
    SELECT CAST(order_no AS VARCHAR) AS order_id, CASE WHEN buyer IS NOT NULL THEN CAST(buyer AS VARCHAR) END AS customer_id,
           {_iso_sql('placed_at')} AS order_purchase_timestamp, {_iso_sql('approved_at')} AS order_approved_at FROM mx_orders),
  order_items AS (
    SELECT CAST(order_no AS VARCHAR) AS order_id, l.line_no AS order_item_id, l.item_ref AS product_id, l.shop_ref AS seller_id,
           l.price_cents / 100.0 AS price, l.shipping_cents / 100.0 AS freight_value
    FROM (SELECT order_no, unnest(lines) AS l FROM mx_orders)),
  order_payments AS (
    SELECT CAST(order_no AS VARCHAR) AS order_id, p.amount_cents / 100.0 AS payment_value
    FROM (SELECT order_no, unnest(payments) AS p FROM mx_orders)),
  order_reviews AS (SELECT CAST(order_no AS VARCHAR) AS order_id, points / 2.0 AS review_score FROM mx_ratings),
  customers AS (
    SELECT DISTINCT CAST(buyer AS VARCHAR) AS customer_id, buyer.postcode AS customer_zip_code_prefix,
           buyer.city AS customer_city, buyer.state AS customer_state FROM mx_orders WHERE buyer IS NOT NULL),
  sellers AS (SELECT shop_ref AS seller_id, postcode AS seller_zip_code_prefix, city AS seller_city, state AS seller_state FROM mx_shops),
  products AS (SELECT item_ref AS product_id, category AS product_category_name FROM mx_items),
  category_translation AS (SELECT NULL AS product_category_name, NULL AS product_category_name_english)
  SELECT * FROM ({SALES_TABLE})) x JOIN mx_items own ON own.item_ref = x.product_id"""
