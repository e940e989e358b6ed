"""Order-level reports: lifecycle funnel, approval latency, date anomalies,
seasonality, holiday weeks and basket sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import month_start, parse_timestamp, week_start
from orderlake.plans.sales import (
    CURRENT_STATUS_CTE,
    SALES_LINES_CTE,
    current_status,
    purchase_times,
    sales_lines,
    seconds_between,
    table,
    with_share,
)
from orderlake.plans.sqltext import month, ts, week


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per purchase month and current status, with the status's share of the month."""
    orders = table(spark, folder, "shop_orders")
    per_order = current_status(orders).join(purchase_times(orders), "order_id")
    counts = (
        per_order.withColumn("month_start", month_start("purchased_at"))
        .groupBy("month_start", "order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return with_share(counts, "orders", "share", by=["month_start"]).select(
        "month_start", "order_status", "orders", F.col("share").cast("double")
    )


ORDER_STATUS_FUNNEL_SQL = f"""
WITH {CURRENT_STATUS_CTE},
op AS (SELECT order_id, MIN({ts('order_purchase_timestamp')}) AS purchased_at
       FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
m AS (SELECT {month('op.purchased_at')} AS month_start, cs.order_status, COUNT(*) AS orders
      FROM cs JOIN op USING (order_id) GROUP BY 1, 2)
SELECT month_start, order_status, orders,
       CAST(orders AS DOUBLE) / SUM(orders) OVER (PARTITION BY month_start) AS share FROM m"""


def _parsed_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    orders = table(spark, folder, "shop_orders").dropDuplicates()
    return orders.select(
        "order_id",
        parse_timestamp("order_purchase_timestamp").alias("purchased"),
        parse_timestamp("order_approved_at").alias("approved"),
        parse_timestamp("order_delivered_carrier_date").alias("carrier"),
        parse_timestamp("order_delivered_customer_date").alias("delivered"),
    )


def approval_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from purchase to payment approval, per purchase month."""
    rows = _parsed_distinct_orders(spark, folder).where(
        F.col("purchased").isNotNull() & F.col("approved").isNotNull()
    )
    hours = seconds_between("purchased", "approved") / F.lit(3600.0)
    return (
        rows.select(month_start("purchased").alias("month_start"), hours.alias("h"))
        .groupBy("month_start")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("h").alias("avg_hours"),
            F.max("h").alias("max_hours"),
            F.avg(F.when(F.col("h") > 24, 1.0).otherwise(0.0)).alias("over_day_share"),
            F.count(F.when(F.col("h") < 0, 1)).alias("negative"),
        )
    )


APPROVAL_LATENCY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT {ts('order_purchase_timestamp')} AS p, {ts('order_approved_at')} AS a FROM d),
h AS (SELECT {month('p')} AS month_start, (epoch_us(a) - epoch_us(p)) / 3600000000.0 AS h
      FROM r WHERE p IS NOT NULL AND a IS NOT NULL)
SELECT month_start, COUNT(*) AS rows, AVG(h) AS avg_hours, MAX(h) AS max_hours,
       AVG(CASE WHEN h > 24 THEN 1.0 ELSE 0.0 END) AS over_day_share,
       COUNT(*) FILTER (WHERE h < 0) AS negative
FROM h GROUP BY month_start"""

# Lifecycle checks: (name, earlier date, later date); a row fails when the
# later date is strictly before the earlier one.
DATE_ORDER_CHECKS = (
    ("approved_before_purchase", "purchased", "approved"),
    ("carrier_before_approval", "approved", "carrier"),
    ("delivered_before_carrier", "carrier", "delivered"),
    ("delivered_before_purchase", "purchased", "delivered"),
)


def order_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """``(order_id, anomaly)`` for every lifecycle date pair out of order in any of the order's rows."""
    rows = _parsed_distinct_orders(spark, folder)
    flags: list[Column] = [
        F.when(F.col(later) < F.col(earlier), F.lit(name)) for name, earlier, later in DATE_ORDER_CHECKS
    ]
    return (
        rows.select("order_id", F.explode(F.array_compact(F.array(*flags))).alias("anomaly"))
        .distinct()
    )


ORDER_DATE_ANOMALIES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT order_id, {ts('order_purchase_timestamp')} AS purchased,
             {ts('order_approved_at')} AS approved, {ts('order_delivered_carrier_date')} AS carrier,
             {ts('order_delivered_customer_date')} AS delivered FROM d)
SELECT DISTINCT order_id, anomaly FROM (
  SELECT order_id, 'approved_before_purchase' AS anomaly FROM r WHERE approved < purchased
  UNION ALL SELECT order_id, 'carrier_before_approval' FROM r WHERE carrier < approved
  UNION ALL SELECT order_id, 'delivered_before_carrier' FROM r WHERE delivered < carrier
  UNION ALL SELECT order_id, 'delivered_before_purchase' FROM r WHERE delivered < purchased)"""


def monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, revenue and mean price per calendar month of purchase."""
    lines = sales_lines(table(spark, folder, "order_items"), table(spark, folder, "shop_orders"))
    return (
        lines.withColumn("month_start", month_start("purchased_at"))
        .where(F.col("month_start").isNotNull())
        .groupBy("month_start")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("price").alias("revenue"),
        )
        .withColumn("avg_price", F.col("revenue") / F.col("lines"))
    )


MONTHLY_SEASONALITY_SQL = f"""
WITH {SALES_LINES_CTE}
SELECT {month('purchased_at')} AS month_start, COUNT(DISTINCT order_id) AS orders,
       COUNT(*) AS lines, SUM(price) AS revenue, SUM(price) / COUNT(*) AS avg_price
FROM sl WHERE purchased_at IS NOT NULL GROUP BY 1"""


# Fixed-date holidays as (month, day), plus the day after the fourth Thursday of November.
FIXED_HOLIDAYS = ((1, 1), (4, 21), (5, 1), (9, 7), (10, 12), (11, 2), (11, 15), (12, 25))


def _holidays_of_year(year: Column) -> Column:
    fixed = [F.make_date(year, F.lit(m), F.lit(d)) for m, d in FIXED_HOLIDAYS]
    nov1 = F.make_date(year, F.lit(11), F.lit(1))
    first_thursday = F.next_day(F.date_sub(nov1, 1), "Thu")
    return F.array(*fixed, F.date_add(first_thursday, 22))


def holiday_week_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly orders and revenue, whether the week holds a holiday and days to the next one."""
    lines = sales_lines(table(spark, folder, "order_items"), table(spark, folder, "shop_orders"))
    weekly = (
        lines.withColumn("week_start", week_start("purchased_at"))
        .where(F.col("week_start").isNotNull())
        .groupBy("week_start")
        .agg(F.countDistinct("order_id").alias("orders"), F.sum("price").alias("revenue"))
    )
    y = F.year("week_start")
    days = F.concat(_holidays_of_year(y), _holidays_of_year(y + 1))
    upcoming = F.filter(days, lambda d: d >= F.col("week_start"))
    to_next = F.datediff(F.array_min(upcoming), F.col("week_start"))
    return weekly.select(
        "week_start", "orders", "revenue",
        (to_next <= 6).alias("has_holiday"),
        to_next.cast("int").alias("days_to_holiday"),
    )


HOLIDAY_WEEK_SALES_SQL = f"""
WITH {SALES_LINES_CTE},
w AS (SELECT {week('purchased_at')} AS week_start, COUNT(DISTINCT order_id) AS orders,
             SUM(price) AS revenue FROM sl WHERE purchased_at IS NOT NULL GROUP BY 1),
yrs AS (SELECT DISTINCT y FROM (SELECT year(week_start) AS y FROM w UNION ALL SELECT year(week_start) + 1 FROM w)),
hol AS (SELECT make_date(y, m, d) AS day FROM yrs,
          (VALUES (1, 1), (4, 21), (5, 1), (9, 7), (10, 12), (11, 2), (11, 15), (12, 25)) v(m, d)
        UNION ALL
        SELECT CAST(make_date(y, 11, 1) + INTERVAL 1 DAY * (((4 - dayofweek(make_date(y, 11, 1))) + 7) % 7 + 22) AS DATE) FROM yrs),
nx AS (SELECT w.week_start, MIN(hol.day) AS next_day FROM w JOIN hol ON hol.day >= w.week_start GROUP BY 1)
SELECT w.week_start, w.orders, w.revenue, date_diff('day', w.week_start, nx.next_day) <= 6 AS has_holiday,
       CAST(date_diff('day', w.week_start, nx.next_day) AS INTEGER) AS days_to_holiday
FROM w JOIN nx USING (week_start)"""


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per number of distinct lines, and how many skip a line number."""
    items = table(spark, folder, "order_items").where(F.col("order_id").isNotNull())
    per_order = items.groupBy("order_id").agg(
        F.countDistinct("order_item_id").alias("lines"), F.max("order_item_id").alias("top")
    )
    return per_order.groupBy("lines").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("top") > F.col("lines"), 1)).alias("max_line_orders"),
    )


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH o AS (SELECT order_id, COUNT(DISTINCT order_item_id) AS lines, MAX(order_item_id) AS top
           FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT lines, COUNT(*) AS orders, COUNT(*) FILTER (WHERE top > lines) AS max_line_orders
FROM o GROUP BY lines"""


# Lifecycle steps: (name, from column, to column) of the parsed order dates.
LIFECYCLE_STEPS = (
    ("approval", "purchased", "approved"),
    ("handover", "approved", "carrier"),
    ("transit", "carrier", "delivered"),
)


def order_lifecycle_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours of each lifecycle step (purchase to approval, approval to carrier
    hand-over, hand-over to delivery) per purchase month, over distinct order rows.

    Each step averages the rows where both of its dates are known; ``orders``
    counts distinct orders of the month.  Shows which step drives late deliveries.
    """
    rows = _parsed_distinct_orders(spark, folder).where(F.col("purchased").isNotNull())
    steps = [
        F.avg(seconds_between(a, b) / F.lit(3600.0)).alias(f"{name}_hours") for name, a, b in LIFECYCLE_STEPS
    ]
    return (
        rows.withColumn("month_start", month_start("purchased"))
        .groupBy("month_start")
        .agg(F.countDistinct("order_id").alias("orders"), *steps)
    )


ORDER_LIFECYCLE_DURATIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT order_id, {ts('order_purchase_timestamp')} AS purchased, {ts('order_approved_at')} AS approved,
             {ts('order_delivered_carrier_date')} AS carrier, {ts('order_delivered_customer_date')} AS delivered FROM d)
SELECT {month('purchased')} AS month_start, COUNT(DISTINCT order_id) AS orders,
       AVG((epoch_us(approved) - epoch_us(purchased)) / 3600000000.0) AS approval_hours,
       AVG((epoch_us(carrier) - epoch_us(approved)) / 3600000000.0) AS handover_hours,
       AVG((epoch_us(delivered) - epoch_us(carrier)) / 3600000000.0) AS transit_hours
FROM r WHERE purchased IS NOT NULL GROUP BY 1"""
