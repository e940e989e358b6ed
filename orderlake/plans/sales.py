"""Shared building blocks of the sales reports.

*Sales lines* are the distinct order-line rows whose order is in the order
export, each with its order's purchase time (the earliest parsed purchase
timestamp among the order's rows).  Reports start from them rather than from
the line x payment sales table, whose fan-out would overcount sales.

The SQL constants are the same definitions as DuckDB common table
expressions for the reports' reference SQL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import parse_timestamp
from orderlake.functions.text import title_case
from orderlake.plans import retail
from orderlake.plans.sqltext import title, ts
from orderlake.sources.tables import read_table

# Order lifecycle, earliest to latest; an unknown status counts before all.
STATUS_LIFECYCLE = (
    "created", "approved", "invoiced", "processing", "shipped", "delivered", "unavailable", "canceled",
)
LOST_STATUSES = ("canceled", "unavailable")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name, retail.RAW_SCHEMAS[name])


def purchase_times(orders: DataFrame) -> DataFrame:
    """``order_id, purchased_at``: the earliest parsed purchase time of each order."""
    return (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(parse_timestamp("order_purchase_timestamp")).alias("purchased_at"))
    )


def sales_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct order-line rows of known orders, with ``purchased_at``.

    The join comes first and the de-duplication second: the join output is
    already hash-partitioned on ``order_id``, which also clusters every line
    column, so the distinct needs no shuffle of its own.
    """
    return items.join(purchase_times(orders), "order_id").dropDuplicates()


def order_scores(reviews: DataFrame) -> DataFrame:
    """``order_id, score``: mean of an order's non-null review scores, null if none."""
    return (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.avg("review_score").alias("score"))
    )


def status_rank(col: str | Column = "order_status") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(0)
    for i, s in enumerate(STATUS_LIFECYCLE, start=1):
        expr = F.when(c == s, F.lit(i)).otherwise(expr)
    return expr


def current_status(orders: DataFrame) -> DataFrame:
    """``order_id, order_status``: the status latest in the lifecycle (ties by text)."""
    return (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct(status_rank().alias("r"), F.col("order_status").alias("s"))).alias("m"))
        .select("order_id", F.col("m.s").alias("order_status"))
    )


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """``product_id, english_category_name``: exact-match translation or null."""
    return retail.translate_categories(products, translation).select("product_id", "english_category_name")


def order_customers(orders: DataFrame, customers: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Distinct ``order_id`` with columns of each customers row matching one of its customer ids."""
    keys = orders.where(F.col("order_id").isNotNull()).select("order_id", "customer_id").distinct()
    return keys.join(customers.select("customer_id", *cols), "customer_id").select("order_id", *cols).distinct()


def order_states(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``order_id, customer_state``: the least state by text among matching customers rows."""
    return (
        order_customers(orders, customers, ["customer_state"])
        .groupBy("order_id")
        .agg(F.min("customer_state").alias("customer_state"))
    )


def order_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct ``order_id, customer_unique_id`` pairs through matching customers rows."""
    return order_customers(orders, customers, ["customer_unique_id"])


def order_customer(orders: DataFrame, customers: DataFrame, cols: Iterable[str]) -> DataFrame:
    """``order_id`` with columns of its customer: the least customer id found in ``customers`` if its rows name several."""
    found = order_customers(orders, customers.withColumn("_customer", F.col("customer_id")), ["_customer", *cols])
    least = found.groupBy("order_id").agg(F.min(F.struct("_customer", *cols)).alias("m"))
    return least.select("order_id", *[F.col("m")[c].alias(c) for c in cols])


def order_locations(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``order_id, customer_state, customer_city`` (title-cased); the least pair if several, null city left out."""
    located = order_customers(orders, customers, ["customer_state", "customer_city"]).where(
        F.col("customer_city").isNotNull()
    )
    return (
        located.withColumn("customer_city", title_case("customer_city"))
        .groupBy("order_id")
        .agg(F.min(F.struct("customer_state", "customer_city")).alias("m"))
        .select("order_id", "m.customer_state", "m.customer_city")
    )


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders with ``purchased_at``, ``delivered_at`` and ``estimated_at``.

    Only rows with status ``delivered`` and parsed purchase and customer
    delivery dates count; the latest delivery and the earliest purchase and
    estimate of those rows are kept.
    """
    parsed = orders.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "order_status",
        parse_timestamp("order_purchase_timestamp").alias("p"),
        parse_timestamp("order_delivered_customer_date").alias("d"),
        parse_timestamp("order_estimated_delivery_date").alias("e"),
    )
    ok = parsed.where((F.col("order_status") == "delivered") & F.col("p").isNotNull() & F.col("d").isNotNull())
    return ok.groupBy("order_id").agg(
        F.min("p").alias("purchased_at"), F.max("d").alias("delivered_at"), F.min("e").alias("estimated_at")
    )


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds (with fractions), independent of the session time zone."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(1_000_000.0)


def with_share(df: DataFrame, value: str, out: str, by: Iterable[str] = ()) -> DataFrame:
    """Add ``out = value / total of value`` over ``by`` groups (all rows if empty); null if 0.

    Group totals are a grouped aggregate joined back and the grand total a
    scalar subquery, never an unpartitioned window, so no step gathers every
    row into one task.
    """
    keys = list(by)
    if not keys:
        return df.withColumn(out, F.try_divide(F.col(value), df.agg(F.sum(value)).scalar()))
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    joined = df.join(totals, keys)
    return joined.withColumn(out, F.try_divide(F.col(value), F.col("_total"))).drop("_total")


# --- reference SQL pieces ---------------------------------------------------

SALES_LINES_CTE = f"""
op AS (SELECT order_id, MIN({ts('order_purchase_timestamp')}) AS purchased_at
       FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
sl AS (SELECT d.*, op.purchased_at FROM (SELECT DISTINCT * FROM order_items) d
       JOIN op ON op.order_id = d.order_id)"""

SCORES_CTE = """
sc AS (SELECT order_id, AVG(review_score) AS score FROM order_reviews
       WHERE order_id IS NOT NULL GROUP BY order_id)"""

CATEGORIES_CTE = """
pc AS (SELECT p.product_id, t.product_category_name_english AS english_category_name
       FROM products p LEFT JOIN category_translation t
         ON p.product_category_name = t.product_category_name)"""

STATUS_RANK_SQL = "CASE order_status " + " ".join(
    f"WHEN '{s}' THEN {i}" for i, s in enumerate(STATUS_LIFECYCLE, start=1)
) + " ELSE 0 END"

CURRENT_STATUS_CTE = f"""
cs AS (SELECT order_id, arg_max(order_status, ({STATUS_RANK_SQL}, order_status)) AS order_status
       FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id)"""

ORDER_STATES_CTE = """
ost AS (SELECT o.order_id, MIN(c.customer_state) AS customer_state
        FROM (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE order_id IS NOT NULL) o
        JOIN customers c ON c.customer_id = o.customer_id GROUP BY o.order_id)"""

ORDER_CUSTOMER_CTE = """
oc AS (SELECT o.order_id, arg_min(c.customer_state, c.customer_id) AS customer_state,
              arg_min(c.customer_unique_id, c.customer_id) AS customer_unique_id
       FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
       WHERE o.order_id IS NOT NULL GROUP BY o.order_id)"""

ORDER_BUYERS_CTE = """
ob AS (SELECT DISTINCT o.order_id, c.customer_unique_id
       FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
       WHERE o.order_id IS NOT NULL)"""

DELIVERED_CTE = f"""
dl AS (SELECT order_id, MIN({ts('order_purchase_timestamp')}) AS purchased_at,
              MAX({ts('order_delivered_customer_date')}) AS delivered_at,
              MIN({ts('order_estimated_delivery_date')}) AS estimated_at
       FROM shop_orders
       WHERE order_id IS NOT NULL AND order_status = 'delivered'
         AND {ts('order_purchase_timestamp')} IS NOT NULL
         AND {ts('order_delivered_customer_date')} IS NOT NULL
       GROUP BY order_id)"""

ORDER_LOCATIONS_CTE = f"""
oloc AS (SELECT order_id, customer_state, customer_city FROM (
           SELECT x.*, row_number() OVER (PARTITION BY order_id ORDER BY customer_state, customer_city) AS rn
           FROM (SELECT DISTINCT o.order_id, c.customer_state, {title('c.customer_city')} AS customer_city
                 FROM (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE order_id IS NOT NULL) o
                 JOIN customers c ON c.customer_id = o.customer_id
                 WHERE c.customer_city IS NOT NULL) x)
         WHERE rn = 1)"""
