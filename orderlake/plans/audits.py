"""Audits of the sales table: fan-out per order, how much it overstates sales,
and which orders it leaves out and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.build_steps import sales_table
from orderlake.plans.sales import table
from orderlake.plans.sqltext import SALES_TABLE


def _count_by_order(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias(name))


def gold_fanout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per order in the sales table: its rows against order rows x known-product lines x payments."""
    gold = _count_by_order(sales_table(spark, folder), "gold_rows")
    products = table(spark, folder, "products").select("product_id")
    known_lines = table(spark, folder, "order_items").join(products, "product_id", "left_semi")
    parts = (
        gold.join(_count_by_order(table(spark, folder, "shop_orders"), "order_rows"), "order_id")
        .join(_count_by_order(known_lines, "line_rows"), "order_id")
        .join(_count_by_order(table(spark, folder, "order_payments"), "payment_rows"), "order_id")
    )
    return parts.select(
        "order_id", "order_rows", "line_rows", "payment_rows", "gold_rows",
        (F.col("gold_rows") == F.col("order_rows") * F.col("line_rows") * F.col("payment_rows")).alias("holds"),
    )


GOLD_FANOUT_CHECK_SQL = f"""
WITH g AS (SELECT order_id, COUNT(*) AS gold_rows FROM ({SALES_TABLE}) GROUP BY 1),
o AS (SELECT order_id, COUNT(*) AS order_rows FROM shop_orders GROUP BY 1),
l AS (SELECT order_id, COUNT(*) AS line_rows FROM order_items i
      WHERE i.product_id IN (SELECT product_id FROM products) GROUP BY 1),
p AS (SELECT order_id, COUNT(*) AS payment_rows FROM order_payments GROUP BY 1)
SELECT g.order_id, o.order_rows, l.line_rows, p.payment_rows, g.gold_rows,
       g.gold_rows = o.order_rows * l.line_rows * p.payment_rows AS holds
FROM g JOIN o USING (order_id) JOIN l USING (order_id) JOIN p USING (order_id)"""


def _gold_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per order that has rows in the sales table: its order rows, known-product lines
    (with their summed price) and payments.

    The sales table is an inner join, so an order has ``order_rows x
    line_rows x payment_rows`` rows there exactly when it has a review and
    each count is positive; this derives it without building the fan-out.
    """
    products = table(spark, folder, "products").select("product_id")
    lines = (
        table(spark, folder, "order_items").join(products, "product_id", "left_semi")
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("line_rows"), F.sum("price").alias("line_price"))
    )
    reviewed = table(spark, folder, "order_reviews").select("order_id")
    return (
        _count_by_order(table(spark, folder, "shop_orders"), "order_rows")
        .join(lines, "order_id")
        .join(_count_by_order(table(spark, folder, "order_payments"), "payment_rows"), "order_id")
        .join(reviewed, "order_id", "left_semi")
    )


def gold_overcount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sales-table rows and summed price against the true summed price of all order lines.

    Each order's share of the sales table is derived from its counts
    (``order_rows x payment_rows`` copies of each known-product line), so the
    audit costs one pass per table, not a pass over the fan-out.
    """
    per_order = _gold_orders(spark, folder)
    copies = F.col("order_rows") * F.col("payment_rows")
    gold = per_order.agg(
        F.coalesce(F.sum(copies * F.col("line_rows")), F.lit(0)).cast("bigint").alias("gold_rows"),
        F.sum(copies * F.col("line_price")).alias("gold_price"),
    )
    item_price = table(spark, folder, "order_items").agg(F.sum("price")).scalar()
    return gold.select(
        "gold_rows", "gold_price", item_price.alias("item_price"),
        F.try_divide(F.col("gold_price"), F.col("item_price")).alias("ratio"),
    )


GOLD_OVERCOUNT_AUDIT_SQL = f"""
WITH g AS (SELECT COUNT(*) AS gold_rows, SUM(price) AS gold_price FROM ({SALES_TABLE})),
i AS (SELECT SUM(price) AS item_price FROM order_items)
SELECT gold_rows, gold_price, item_price,
       CASE WHEN item_price = 0 THEN NULL ELSE gold_price / item_price END AS ratio FROM g, i"""


def orders_missing_from_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of the export with no sales-table row and the first reason that holds."""
    orders = table(spark, folder, "shop_orders").where(F.col("order_id").isNotNull())
    status = orders.groupBy("order_id").agg(F.max("order_status").alias("order_status"))
    items = table(spark, folder, "order_items")
    products = table(spark, folder, "products").select("product_id", F.lit(True).alias("known"))
    line_flags = (
        items.join(products, "product_id", "left")
        .groupBy("order_id").agg(F.max(F.coalesce("known", F.lit(False))).alias("any_known"))
    )
    pays = table(spark, folder, "order_payments").select("order_id").distinct().withColumn("has_payment", F.lit(True))
    revs = table(spark, folder, "order_reviews").select("order_id").distinct().withColumn("has_review", F.lit(True))
    gold_orders = _gold_orders(spark, folder).select("order_id")
    flagged = (
        status.join(gold_orders, "order_id", "left_anti")
        .join(line_flags, "order_id", "left")
        .join(pays, "order_id", "left")
        .join(revs, "order_id", "left")
    )
    reason = (
        F.when(F.col("any_known").isNull(), "no_item")
        .when(F.col("has_payment").isNull(), "no_payment")
        .when(F.col("has_review").isNull(), "no_review")
        .when(~F.col("any_known"), "unknown_products")
    )
    return flagged.select("order_id", "order_status", reason.alias("reason"))


ORDERS_MISSING_FROM_GOLD_SQL = f"""
WITH st AS (SELECT order_id, MAX(order_status) AS order_status FROM shop_orders
            WHERE order_id IS NOT NULL GROUP BY 1),
g AS (SELECT DISTINCT order_id FROM ({SALES_TABLE})),
lf AS (SELECT i.order_id, bool_or(p.product_id IS NOT NULL) AS any_known
       FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id GROUP BY 1)
SELECT st.order_id, st.order_status,
       CASE WHEN lf.any_known IS NULL THEN 'no_item'
            WHEN st.order_id NOT IN (SELECT order_id FROM order_payments) THEN 'no_payment'
            WHEN st.order_id NOT IN (SELECT order_id FROM order_reviews) THEN 'no_review'
            WHEN NOT lf.any_known THEN 'unknown_products' END AS reason
FROM st LEFT JOIN lf USING (order_id)
WHERE st.order_id NOT IN (SELECT order_id FROM g)"""
