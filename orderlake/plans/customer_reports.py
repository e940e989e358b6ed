"""Buyer and region reports: review scores and repeat buying by state, purchase
histories, cohorts, RFM scores, prices by state and product popularity by city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.functions.dates import month_start, parse_timestamp
from orderlake.operators.ranking import cumulative_counts
from orderlake.operators.topk import top_k_per_group
from orderlake.plans.sales import (
    ORDER_BUYERS_CTE,
    ORDER_LOCATIONS_CTE,
    ORDER_STATES_CTE,
    SALES_LINES_CTE,
    SCORES_CTE,
    order_buyers,
    order_locations,
    order_scores,
    order_states,
    purchase_times,
    sales_lines,
    table,
)
from orderlake.plans.sqltext import month, ts
from orderlake.session import cut_lineage


def review_score_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Scored orders, mean order score and share scoring below 3 per customer state."""
    scores = order_scores(table(spark, folder, "order_reviews")).where(F.col("score").isNotNull())
    states = order_states(table(spark, folder, "shop_orders"), table(spark, folder, "customers"))
    return (
        scores.join(states, "order_id")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("score").alias("avg_score"),
            F.avg(F.when(F.col("score") < 3, 1.0).otherwise(0.0)).alias("low_share"),
        )
    )


REVIEW_SCORE_BY_STATE_SQL = f"""
WITH {SCORES_CTE}, {ORDER_STATES_CTE}
SELECT ost.customer_state, COUNT(*) AS orders, AVG(sc.score) AS avg_score,
       AVG(CASE WHEN sc.score < 3 THEN 1.0 ELSE 0.0 END) AS low_share
FROM sc JOIN ost USING (order_id) WHERE sc.score IS NOT NULL GROUP BY ost.customer_state"""


def _order_payments_total(spark: SparkSession, folder: str) -> DataFrame:
    return (
        table(spark, folder, "order_payments").dropDuplicates()
        .groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    )


def _buyer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """``customer_unique_id, order_id, first, last``: purchase times of each buyer's orders."""
    orders = table(spark, folder, "shop_orders").where(F.col("order_id").isNotNull())
    customers = table(spark, folder, "customers").select("customer_id", "customer_unique_id")
    return (
        orders.select("order_id", "customer_id", parse_timestamp("order_purchase_timestamp").alias("p"))
        .join(customers, "customer_id")
        .groupBy("customer_unique_id", "order_id")
        .agg(F.min("p").alias("first"), F.max("p").alias("last"))
    )


def customer_repeat_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: orders, first and last purchase, amount paid and whether they bought again."""
    per_order = _buyer_orders(spark, folder).join(_order_payments_total(spark, folder), "order_id", "left")
    return (
        per_order.groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("first").alias("first_purchase"),
            F.max("last").alias("last_purchase"),
            F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid"),
        )
        .withColumn("is_repeat", F.col("orders") > 1)
    )


CUSTOMER_REPEAT_PURCHASES_SQL = f"""
WITH bo AS (SELECT c.customer_unique_id, o.order_id, MIN({ts('o.order_purchase_timestamp')}) AS first,
                   MAX({ts('o.order_purchase_timestamp')}) AS last
            FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
            WHERE o.order_id IS NOT NULL GROUP BY 1, 2),
pay AS (SELECT order_id, SUM(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1)
SELECT customer_unique_id, COUNT(*) AS orders, MIN(first) AS first_purchase, MAX(last) AS last_purchase,
       COALESCE(SUM(pay.paid), 0.0) AS paid, COUNT(*) > 1 AS is_repeat
FROM bo LEFT JOIN pay USING (order_id) GROUP BY customer_unique_id"""


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers per first-purchase-month cohort still ordering ``month_offset`` months later."""
    orders = table(spark, folder, "shop_orders")
    months = purchase_times(orders).select("order_id", month_start("purchased_at").alias("m"))
    buyer_months = (
        order_buyers(orders, table(spark, folder, "customers"))
        .join(months, "order_id")
        .where(F.col("m").isNotNull())
        .select("customer_unique_id", "m")
        .distinct()
    )
    cohorts = buyer_months.groupBy("customer_unique_id").agg(F.min("m").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = buyer_months.join(cohorts, "customer_unique_id").select(
        "cohort_month",
        F.months_between("m", "cohort_month").cast("int").alias("month_offset"),
        "customer_unique_id",
    )
    counts = active.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("buyers"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "month_offset", "buyers", "cohort_size")


COHORT_RETENTION_SQL = f"""
WITH {ORDER_BUYERS_CTE},
op AS (SELECT order_id, {month(f"MIN({ts('order_purchase_timestamp')})")} AS m
       FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
bm AS (SELECT DISTINCT ob.customer_unique_id, op.m FROM ob JOIN op USING (order_id) WHERE op.m IS NOT NULL),
co AS (SELECT customer_unique_id, MIN(m) AS cohort_month FROM bm GROUP BY 1),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM co GROUP BY 1)
SELECT co.cohort_month, CAST(date_diff('month', co.cohort_month, bm.m) AS INTEGER) AS month_offset,
       COUNT(*) AS buyers, MAX(sz.cohort_size) AS cohort_size
FROM bm JOIN co USING (customer_unique_id) JOIN sz USING (cohort_month) GROUP BY 1, 2"""


def repeat_buyer_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, repeat buyers and their share per state (a person's least state by text)."""
    customers = table(spark, folder, "customers")
    per_buyer = (
        order_buyers(table(spark, folder, "shop_orders"), customers)
        .groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("orders"))
    )
    state = customers.groupBy("customer_unique_id").agg(F.min("customer_state").alias("customer_state"))
    return (
        per_buyer.join(state, "customer_unique_id")
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count(F.when(F.col("orders") > 1, 1)).alias("repeat_buyers"))
        .withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers"))
    )


REPEAT_BUYER_SHARE_BY_STATE_SQL = f"""
WITH {ORDER_BUYERS_CTE},
pb AS (SELECT customer_unique_id, COUNT(*) AS orders FROM ob GROUP BY 1),
st AS (SELECT customer_unique_id, MIN(customer_state) AS customer_state FROM customers GROUP BY 1)
SELECT st.customer_state, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE pb.orders > 1) AS repeat_buyers,
       COUNT(*) FILTER (WHERE pb.orders > 1) / COUNT(*) AS repeat_share
FROM pb JOIN st USING (customer_unique_id) GROUP BY st.customer_state"""


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per person, each scored 1 to 5.

    A score is ``1 + floor(5 * worse / persons)``, where ``worse`` counts the
    persons with a strictly worse value; the counts come from running totals
    over range-partitioned distinct values, never one window over everyone.
    Scores rise with the value, so the smallest value of each score says it all:
    people are scored by these few steps, without a join on values most share.
    """
    per_order = _buyer_orders(spark, folder).join(_order_payments_total(spark, folder), "order_id", "left")
    latest = table(spark, folder, "shop_orders").agg(F.max(parse_timestamp("order_purchase_timestamp"))).scalar()
    persons = (
        per_order.groupBy("customer_unique_id")
        .agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("frequency"),
             F.coalesce(F.sum("paid"), F.lit(0.0)).alias("monetary"))
        .withColumn("recency_days", F.floor(F.timestamp_diff("SECOND", F.col("last"), latest) / 86400).cast("int"))
    )
    persons = cut_lineage(persons)  # amounts summed twice could differ in their last digit
    # One long table of (person, metric, value) ranked per metric in a single
    # range-partitioned pass; recency is negated so that smaller is worse for all three.
    metrics = F.explode(F.array(
        F.struct(F.lit("r").alias("metric"), (-F.col("recency_days")).cast("double").alias("v")),
        F.struct(F.lit("f").alias("metric"), F.col("frequency").cast("double").alias("v")),
        F.struct(F.lit("m").alias("metric"), F.col("monetary").cast("double").alias("v")),
    ))
    ranks = cumulative_counts(persons.select(metrics.alias("x")).select("x.*").where("v is not null"), ["metric"], "v")
    score = (F.lit(1) + F.floor(F.lit(5) * F.col("below") / F.col("n"))).cast("int").alias("score")
    steps = ranks.groupBy("metric", score).agg(F.min("v").alias("v"))
    steps = sorted(steps.collect(), key=lambda s: -s["score"])  # five for each metric at most

    def scored(metric: str, value: Column) -> Column:
        reached = [F.when(value >= s["v"], s["score"]) for s in steps if s["metric"] == metric]
        return F.coalesce(*reached, F.lit(None).cast("int")).alias(f"{metric}_score")

    return persons.select(
        "customer_unique_id", "recency_days", "frequency", "monetary",
        scored("r", -F.col("recency_days")), scored("f", F.col("frequency")), scored("m", F.col("monetary")),
    )


CUSTOMER_RFM_SQL = f"""
WITH bo AS (SELECT c.customer_unique_id, o.order_id, MAX({ts('o.order_purchase_timestamp')}) AS last
            FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
            WHERE o.order_id IS NOT NULL GROUP BY 1, 2),
pay AS (SELECT order_id, SUM(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
lt AS (SELECT MAX({ts('order_purchase_timestamp')}) AS latest FROM shop_orders),
p AS (SELECT customer_unique_id, MAX(last) AS last, COUNT(*) AS frequency,
             COALESCE(SUM(pay.paid), 0.0) AS monetary
      FROM bo LEFT JOIN pay USING (order_id) GROUP BY 1),
v AS (SELECT p.*, CAST(floor((epoch(lt.latest) - epoch(p.last)) / 86400) AS INTEGER) AS recency_days FROM p, lt),
n AS (SELECT COUNT(*) AS n FROM v)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM v, n"""


def state_price_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, revenue and mean price per customer state and purchase month."""
    orders = table(spark, folder, "shop_orders")
    lines = sales_lines(table(spark, folder, "order_items"), orders)
    return (
        lines.join(order_states(orders, table(spark, folder, "customers")), "order_id", "left")
        .withColumn("month_start", month_start("purchased_at"))
        .groupBy("customer_state", "month_start")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
        .withColumn("avg_price", F.col("revenue") / F.col("lines"))
    )


STATE_PRICE_VOLUME_SQL = f"""
WITH {SALES_LINES_CTE}, {ORDER_STATES_CTE}
SELECT ost.customer_state, {month('sl.purchased_at')} AS month_start, COUNT(*) AS lines,
       SUM(sl.price) AS revenue, SUM(sl.price) / COUNT(*) AS avg_price
FROM sl LEFT JOIN ost USING (order_id) GROUP BY 1, 2"""


def price_volume_relation_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """How monthly changes in mean price and in volume go together in each customer state.

    A step is two consecutive months with sales.  The correlation over a
    state's steps is null with fewer than three, or if a change never varies.
    """
    orders = table(spark, folder, "shop_orders")
    lines = sales_lines(table(spark, folder, "order_items"), orders).where("purchased_at is not null")
    monthly = (
        lines.join(order_states(orders, table(spark, folder, "customers")), "order_id")
        .groupBy("customer_state", month_start("purchased_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("volume"), F.avg("price").alias("price"))
    )
    before = F.lag(F.struct("month", "volume", "price")).over(Window.partitionBy("customer_state").orderBy("month"))
    paired = monthly.withColumn("before", before)
    is_step = (F.add_months("before.month", 1) == F.col("month")) & (F.col("before.price") != 0)
    change = lambda c: F.when(is_step, (F.col(c) - F.col(f"before.{c}")) / F.col(f"before.{c}")).alias(f"{c}_change")
    changes = paired.select("customer_state", change("price"), change("volume"))
    varies = lambda c: F.min(c) < F.max(c)
    related = (F.count("price_change") >= 3) & varies("price_change") & varies("volume_change")
    spread = F.stddev_pop("price_change") * F.stddev_pop("volume_change")
    return changes.groupBy("customer_state").agg(
        F.count("price_change").alias("steps"),
        F.when(related, F.try_divide(F.covar_pop("price_change", "volume_change"), spread)).alias("price_volume_corr"),
    )


PRICE_VOLUME_RELATION_BY_STATE_SQL = f"""
WITH {SALES_LINES_CTE}, {ORDER_STATES_CTE},
m AS (SELECT ost.customer_state, {month('sl.purchased_at')} AS month, COUNT(*) AS volume, AVG(sl.price) AS price
      FROM sl JOIN ost USING (order_id) WHERE sl.purchased_at IS NOT NULL GROUP BY 1, 2),
s AS (SELECT a.customer_state, (b.price - a.price) / a.price AS dp, (b.volume - a.volume) / a.volume AS dv
      FROM m a JOIN m b ON a.customer_state = b.customer_state AND b.month = a.month + INTERVAL 1 MONTH WHERE a.price <> 0)
SELECT x.customer_state, COUNT(s.dp) AS steps,
       CASE WHEN COUNT(s.dp) >= 3 AND MIN(s.dp) < MAX(s.dp) AND MIN(s.dv) < MAX(s.dv) THEN corr(s.dp, s.dv) END AS price_volume_corr
FROM (SELECT DISTINCT customer_state FROM m) x LEFT JOIN s USING (customer_state) GROUP BY 1"""


def product_popularity_by_city(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products bought in the most orders per customer state and title-cased city."""
    orders = table(spark, folder, "shop_orders")
    lines = sales_lines(table(spark, folder, "order_items"), orders)
    located = lines.select("order_id", "product_id").distinct().join(
        order_locations(orders, table(spark, folder, "customers")), "order_id"
    )
    per_product = located.groupBy("customer_state", "customer_city", "product_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    top = top_k_per_group(
        per_product, ["customer_state", "customer_city"],
        [F.col("orders").desc(), F.col("product_id").asc()], k,
    )
    return top.select("customer_state", "customer_city", "rank", "product_id", "orders")


PRODUCT_POPULARITY_BY_CITY_SQL = f"""
WITH {SALES_LINES_CTE}, {ORDER_LOCATIONS_CTE},
pp AS (SELECT oloc.customer_state, oloc.customer_city, x.product_id, COUNT(*) AS orders
       FROM (SELECT DISTINCT order_id, product_id FROM sl) x JOIN oloc USING (order_id) GROUP BY 1, 2, 3),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_state, customer_city
                 ORDER BY orders DESC, product_id) AS INTEGER) AS rank FROM pp)
SELECT customer_state, customer_city, rank, product_id, orders FROM rk WHERE rank <= 10"""
