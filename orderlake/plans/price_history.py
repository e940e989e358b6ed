"""What a product was sold for before: each order line next to its product's previous price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.ranking import previous_in_group
from orderlake.plans.sales import SALES_LINES_CTE, sales_lines, table


def with_previous_price(lines: DataFrame) -> DataFrame:
    """Add ``previous_at``, ``previous_price`` and ``price_change`` to lines with ``product_id``, ``purchased_at`` and ``price``.

    The previous price is that of the latest earlier moment at which the product
    was sold, the lowest if it had several then.  Lines are first reduced to one
    row per product and moment; moments of a much-sold product are spread over
    partitions, never sorted in one task.
    """
    moments = lines.groupBy("product_id", "purchased_at").agg(F.min("price").alias("price"))
    before = previous_in_group(moments, "product_id", "purchased_at", ["purchased_at", "price"]).drop("price")
    return lines.join(before, ["product_id", "purchased_at"]).select(
        *lines.columns,
        F.col("previous_purchased_at").alias("previous_at"), "previous_price",
        (F.col("price") - F.col("previous_price")).alias("price_change"),
    )


def previous_selling_price(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line with the price at which its product was last sold before, and the change since."""
    lines = sales_lines(table(spark, folder, "order_items"), table(spark, folder, "shop_orders"))
    dated = lines.where(F.col("purchased_at").isNotNull())
    return with_previous_price(dated).select(
        "order_id", "order_item_id", "product_id", "purchased_at", "price", "previous_at", "previous_price", "price_change"
    )


PREVIOUS_SELLING_PRICE_SQL = f"""
WITH {SALES_LINES_CTE},
m AS (SELECT product_id, purchased_at, MIN(price) AS price FROM sl WHERE purchased_at IS NOT NULL GROUP BY 1, 2),
b AS (SELECT product_id, purchased_at, lag(purchased_at) OVER w AS previous_at, lag(price) OVER w AS previous_price
      FROM m WINDOW w AS (PARTITION BY product_id ORDER BY purchased_at))
SELECT sl.order_id, sl.order_item_id, sl.product_id, sl.purchased_at, sl.price, b.previous_at, b.previous_price,
       sl.price - b.previous_price AS price_change
FROM sl JOIN b ON b.product_id = sl.product_id AND b.purchased_at = sl.purchased_at"""
