"""Sales by state, category and month with every subtotal, for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import month_start
from orderlake.plans.sales import CATEGORIES_CTE, ORDER_CUSTOMER_CTE, SALES_LINES_CTE, order_customer, product_categories, sales_lines, table
from orderlake.plans.sqltext import month

#: Sketches hold up to two to this power hashes, for a standard error below one percent.
SKETCH_SIZE = 14


def cube_with_buyers(lines: DataFrame, levels: dict[str, str], buyer: str) -> DataFrame:
    """Lines, revenue and estimated distinct ``buyer`` for every combination of the columns in ``levels`` and every subtotal.

    ``levels`` names for each column the flag that is true where the column is
    summed over.  Lines are reduced to the finest combinations once, each with a
    sketch of its buyers; subtotals merge those, so no line is repeated per level.
    """
    finest = lines.groupBy(*levels).agg(
        F.count("*").alias("lines"), F.sum("price").alias("revenue"), F.theta_sketch_agg(buyer, SKETCH_SIZE).alias("buyers")
    )
    flags = [(F.grouping(column) == 1).alias(flag) for column, flag in levels.items()]
    return finest.cube(*levels).agg(
        *flags, F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"),
        F.theta_sketch_estimate(F.theta_union_agg("buyers", SKETCH_SIZE)).cast("double").alias("approx_buyers"),
    )


def sales_with_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines, revenue and distinct buyers by customer state, English category and month, and all subtotals."""
    orders = table(spark, folder, "shop_orders")
    buyers = order_customer(orders, table(spark, folder, "customers"), ["customer_state", "customer_unique_id"])
    categories = product_categories(table(spark, folder, "products"), table(spark, folder, "category_translation"))
    lines = sales_lines(table(spark, folder, "order_items"), orders).join(buyers, "order_id", "left").join(categories, "product_id", "left")
    lines = lines.withColumn("month", month_start("purchased_at"))
    levels = {"customer_state": "all_states", "english_category_name": "all_categories", "month": "all_months"}
    return cube_with_buyers(lines, levels, "customer_unique_id")


#: With exact numbers of buyers.
SALES_WITH_SUBTOTALS_SQL = f"""
WITH {SALES_LINES_CTE}, {CATEGORIES_CTE}, {ORDER_CUSTOMER_CTE},
l AS (SELECT oc.customer_state, pc.english_category_name, {month('sl.purchased_at')} AS month, sl.price, oc.customer_unique_id
      FROM sl LEFT JOIN oc ON oc.order_id = sl.order_id LEFT JOIN pc ON pc.product_id = sl.product_id)
SELECT customer_state, english_category_name, month, GROUPING(customer_state) = 1 AS all_states,
       GROUPING(english_category_name) = 1 AS all_categories, GROUPING(month) = 1 AS all_months,
       COUNT(*) AS lines, SUM(price) AS revenue, CAST(COUNT(DISTINCT customer_unique_id) AS DOUBLE) AS buyers
FROM l GROUP BY CUBE (customer_state, english_category_name, month)"""
