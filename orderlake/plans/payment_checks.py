"""Orders whose payments do not add up to what was due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.sales import table


def _cents(amount: str) -> Column:
    return F.coalesce(F.round(F.col(amount) * 100).cast("long"), F.lit(0))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose paid and due amounts differ by more cents than they have payments.

    Due are the price and freight of an order's distinct lines.  Amounts are
    compared in whole cents, and one cent per payment is allowed for the
    rounding of split payments.
    """
    orders = table(spark, folder, "shop_orders").where("order_id is not null").select("order_id").distinct()
    due = table(spark, folder, "order_items").dropDuplicates().groupBy("order_id").agg(
        F.sum(_cents("price") + _cents("freight_value")).alias("due")
    )
    paid = table(spark, folder, "order_payments").groupBy("order_id").agg(
        F.sum(_cents("payment_value")).alias("paid"), F.count("*").alias("payments")
    )
    joined = orders.join(due, "order_id", "left").join(paid, "order_id", "left")
    difference = F.coalesce("paid", F.lit(0)) - F.coalesce("due", F.lit(0))
    finding = (
        F.when(F.col("due").isNull(), "no_lines").when(F.col("paid").isNull(), "no_payment")
        .when(difference < 0, "underpaid").otherwise("overpaid")
    )
    return joined.where(F.abs(difference) > F.coalesce("payments", F.lit(0))).select(
        "order_id",
        (F.coalesce("due", F.lit(0)) / 100).alias("due"),
        (F.coalesce("paid", F.lit(0)) / 100).alias("paid"),
        (difference / 100).alias("difference"),
        finding.alias("finding"),
    )


PAYMENT_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL),
d AS (SELECT order_id, SUM(COALESCE(round(price * 100), 0) + COALESCE(round(freight_value * 100), 0)) AS due
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
p AS (SELECT order_id, SUM(COALESCE(round(payment_value * 100), 0)) AS paid, COUNT(*) AS n FROM order_payments GROUP BY 1),
j AS (SELECT order_id, due, paid, COALESCE(n, 0) AS n, COALESCE(paid, 0) - COALESCE(due, 0) AS diff
      FROM o LEFT JOIN d USING (order_id) LEFT JOIN p USING (order_id))
SELECT order_id, COALESCE(due, 0) / 100 AS due, COALESCE(paid, 0) / 100 AS paid, diff / 100 AS difference,
       CASE WHEN due IS NULL THEN 'no_lines' WHEN paid IS NULL THEN 'no_payment'
            WHEN diff < 0 THEN 'underpaid' ELSE 'overpaid' END AS finding
FROM j WHERE abs(diff) > n"""
