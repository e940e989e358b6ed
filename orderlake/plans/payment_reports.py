"""Payment reports: payment type mix and instalment use by order value band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.sales import table, with_share

# Order value bands as (label, lower bound inclusive, upper bound exclusive or None).
PRICE_BANDS = (("[0,50)", 0, 50), ("[50,100)", 50, 100), ("[100,200)", 100, 200),
               ("[200,500)", 200, 500), ("[500,inf)", 500, None))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, orders, value, mean instalments and value share per payment type."""
    per_type = (
        table(spark, folder, "order_payments").dropDuplicates()
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.countDistinct("order_id").alias("orders"),
            F.sum("payment_value").alias("value"),
            F.avg("payment_installments").alias("avg_installments"),
        )
    )
    return with_share(per_type, "value", "share_of_value")


PAYMENT_MIX_SQL = """
WITH t AS (SELECT payment_type, COUNT(*) AS payments, COUNT(DISTINCT order_id) AS orders,
                  SUM(payment_value) AS value, AVG(payment_installments) AS avg_installments
           FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1)
SELECT *, CASE WHEN SUM(value) OVER () = 0 THEN NULL ELSE value / SUM(value) OVER () END AS share_of_value
FROM t"""


def _band():
    total = F.col("total")
    expr = None
    for label, lo, hi in PRICE_BANDS:
        cond = total >= lo if hi is None else (total >= lo) & (total < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def installments_by_price_band(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, card payments, mean card instalments and multi-instalment share per value band."""
    pays = table(spark, folder, "order_payments").dropDuplicates()
    card = F.col("payment_type") == "credit_card"
    per_order = pays.groupBy("order_id").agg(
        F.sum("payment_value").alias("total"),
        F.count(F.when(card, 1)).alias("cards"),
        F.sum(F.when(card, F.col("payment_installments"))).alias("inst"),
        F.max(F.when(card & (F.col("payment_installments") > 1), 1).otherwise(0)).alias("multi"),
    )
    return (
        per_order.where(F.col("total") >= 0)
        .withColumn("band", _band())
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("cards").alias("card_payments"),
            F.try_divide(F.sum("inst"), F.sum("cards")).cast("double").alias("avg_installments"),
            F.avg(F.col("multi").cast("double")).alias("multi_share"),
        )
    )


INSTALLMENTS_BY_PRICE_BAND_SQL = """
WITH p AS (SELECT DISTINCT * FROM order_payments),
o AS (SELECT order_id, SUM(payment_value) AS total,
             COUNT(*) FILTER (WHERE payment_type = 'credit_card') AS cards,
             SUM(payment_installments) FILTER (WHERE payment_type = 'credit_card') AS inst,
             MAX(CASE WHEN payment_type = 'credit_card' AND payment_installments > 1 THEN 1 ELSE 0 END) AS multi
      FROM p GROUP BY order_id),
b AS (SELECT *, CASE WHEN total < 50 THEN '[0,50)' WHEN total < 100 THEN '[50,100)'
                     WHEN total < 200 THEN '[100,200)' WHEN total < 500 THEN '[200,500)'
                     ELSE '[500,inf)' END AS band FROM o WHERE total >= 0)
SELECT band, COUNT(*) AS orders, SUM(cards) AS card_payments,
       CASE WHEN SUM(cards) = 0 THEN NULL ELSE SUM(inst) / SUM(cards) END AS avg_installments,
       AVG(CAST(multi AS DOUBLE)) AS multi_share
FROM b GROUP BY band"""
