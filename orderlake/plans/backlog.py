"""How many orders each seller had open at once, by a sweep over the times orders were placed and delivered.

No two orders are ever compared.  Each order adds one when it is placed and takes
one away when it is delivered.  Changes are summed per day first, so that the
running count inside a day starts from the balance of the days before, and a
large seller's changes are spread over as many groups as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.functions.dates import month_start, parse_timestamp
from orderlake.plans.sales import table
from orderlake.plans.sqltext import month, ts

CLOSED_STATUSES = ("delivered", "canceled", "unavailable")


def open_times(orders: DataFrame) -> DataFrame:
    """``order_id, opened_at, closed_at``: from the earliest purchase to the latest delivery of an order's rows.

    ``closed_at`` is null while an order is open.  Orders without a delivery time
    that are over all the same, and those delivered no later than bought, are left out.
    """
    times = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(parse_timestamp("order_purchase_timestamp")).alias("opened_at"),
        F.max(parse_timestamp("order_delivered_customer_date")).alias("closed_at"),
        F.max(F.col("order_status").isin(*CLOSED_STATUSES)).alias("over"),
    )
    still_open = F.col("closed_at").isNull() & ~F.coalesce("over", F.lit(False))
    return times.where((F.col("closed_at") > F.col("opened_at")) | (F.col("opened_at").isNotNull() & still_open)).drop("over")


def peak_open(spans: DataFrame, key: str, last_month) -> DataFrame:
    """Per ``key`` and month: the most ``spans`` (``opened_at``, ``closed_at``) open at once, and since when.

    ``last_month`` ends the result; months without an open span have no row.
    """
    started = spans.select(key, F.col("opened_at").alias("at"), F.lit(1).alias("change"))
    ended = spans.where("closed_at is not null").select(key, F.col("closed_at").alias("at"), F.lit(-1).alias("change"))
    months = spans.groupBy(key).agg(month_start(F.min("opened_at")).alias("first"))
    months = months.where(F.col("first") <= last_month)
    each = F.explode(F.sequence("first", last_month, F.expr("INTERVAL 1 MONTH")))
    begun = months.select(key, each.alias("at")).select(key, F.col("at").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"))
    changes = started.union(ended).union(begun).groupBy(key, "at").agg(F.sum("change").alias("change"))

    changes = changes.withColumn("day", F.col("at").cast("date"))
    days = changes.groupBy(key, "day").agg(F.sum("change").alias("change"))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy(key, "day").orderBy("at"))
    counted = changes.withColumn("open", so_far).join(days, [key, "day"]).withColumn("open", F.col("open") + F.col("carried"))
    first_peak = F.min(F.struct((-F.col("open")).alias("less"), "at"))
    peaks = counted.groupBy(key, month_start("day").alias("month")).agg(first_peak.alias("peak"))
    return peaks.where((F.col("peak.less") < 0) & (F.col("month") <= last_month)).select(
        key, "month", (-F.col("peak.less")).alias("peak_open"), F.col("peak.at").alias("peak_at")
    )


def open_orders_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and month, the most of its orders that were open at the same moment, and the first such moment."""
    orders = table(spark, folder, "shop_orders")
    sellers = table(spark, folder, "order_items").select("seller_id", "order_id").distinct()
    last_month = orders.agg(month_start(F.max(parse_timestamp("order_purchase_timestamp")))).scalar()
    return peak_open(sellers.join(open_times(orders), "order_id"), "seller_id", last_month)


OPEN_ORDERS_BY_SELLER_SQL = f"""
WITH t AS (SELECT order_id, MIN({ts('order_purchase_timestamp')}) AS a, MAX({ts('order_delivered_customer_date')}) AS b,
                  bool_or(order_status IN ('delivered', 'canceled', 'unavailable')) AS over_
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
s AS (SELECT i.seller_id, t.a, t.b FROM (SELECT DISTINCT seller_id, order_id FROM order_items) i JOIN t USING (order_id)
      WHERE t.b > t.a OR (t.a IS NOT NULL AND t.b IS NULL AND NOT t.over_)),
l AS (SELECT {month(f"MAX({ts('order_purchase_timestamp')})")} AS last FROM shop_orders),
m AS (SELECT seller_id, unnest(generate_series({month('MIN(a)')}, ANY_VALUE(last), INTERVAL 1 MONTH)) AS t
      FROM s, l GROUP BY seller_id),
p AS (SELECT DISTINCT seller_id, t FROM (SELECT seller_id, a AS t FROM s UNION ALL SELECT * FROM m)),
c AS (SELECT p.seller_id, p.t, COUNT(*) AS n
      FROM p JOIN s ON s.seller_id = p.seller_id AND s.a <= p.t AND (s.b IS NULL OR s.b > p.t) GROUP BY 1, 2)
SELECT seller_id, {month('t')} AS month, MAX(n) AS peak_open, arg_min(t, (-n, t)) AS peak_at
FROM c GROUP BY 1, 2"""
