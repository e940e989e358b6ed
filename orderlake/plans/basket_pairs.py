"""Products bought together: unordered product pairs held by at least two orders.

Only products found in two or more orders can form such a pair, so the others
go first.  The rest of each order is dealt into blocks of products, and pairs
are formed between two blocks at a time: an order of any size spreads over as
many tasks as it has pairs of blocks, and every pair is still formed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.sales import table

BLOCK_PRODUCTS = 200


def product_pairs(lines: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Exact ``product_a, product_b, orders`` for pairs held by two or more distinct orders."""
    basket = lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id"
    ).distinct()
    shared = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    basket = basket.join(shared, "product_id", "left_semi")
    sizes = basket.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block_products).cast("int").alias("_blocks"))
    sized = basket.join(sizes, "order_id").withColumn("_own", F.pmod(F.xxhash64("product_id"), F.col("_blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks").cast("bigint") - 1))
    first = sized.select("order_id", F.col("product_id").alias("product_a"), F.col("_own").alias("_a"), every.alias("_b"))
    second = sized.select("order_id", F.col("product_id").alias("product_b"), every.alias("_a"), F.col("_own").alias("_b"))
    pairs = first.join(second, ["order_id", "_a", "_b"]).where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= 2)


def copurchased_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different products found together in at least two distinct orders."""
    return product_pairs(table(spark, folder, "order_items"))


COPURCHASED_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 2"""
