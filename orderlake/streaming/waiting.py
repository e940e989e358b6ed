"""Streaming reports on what has not happened: deliveries without a review, and orders stuck in one status.

Both jobs keep small per-batch partials (:mod:`orderlake.streaming.rollups`), so
rows may arrive in any batches, late or twice, and a restart neither loses nor
repeats any.  What is reported follows from all rows so far: a late review or a
later status withdraws an earlier report.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.dates import parse_timestamp
from orderlake.plans.sales import STATUS_LIFECYCLE, STATUS_RANK_SQL, status_rank
from orderlake.plans.sqltext import ts
from orderlake.session import run_dir
from orderlake.sources.tables import read_if_present
from orderlake.streaming.rollups import compact_partials, read_partials, run_to_end, start_partials
from orderlake.streaming.sources import table_stream

# --- deliveries without a review ----------------------------------------------

REVIEW_DAYS = 14
#: How far behind the newest review rows may still arrive once deliveries have been settled.
LATE_DAYS = 180
DELIVERIES = "order_id string, delivered_at timestamp_ntz, batch_id bigint"
REVIEWS = "order_id string, review_date date, batch_id bigint"
SETTLEMENTS = "horizon date, folder string"
REPORT = "order_id string, delivered_at timestamp_ntz, review_due date"


def start_deliveries(orders: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per micro-batch of order rows: the deliveries they tell of."""
    def partials(batch: DataFrame):
        delivered = batch.where("order_status = 'delivered'").select("order_id", parse_timestamp("order_delivered_customer_date").alias("delivered_at"))
        return {"deliveries": delivered.where("delivered_at is not null").distinct()}

    return start_partials(orders, partials, f"{sink}/orders", f"{checkpoint}/orders", available_now, "deliveries")


def start_reviews(reviews: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per micro-batch of reviews: on which days each order was reviewed."""
    def partials(batch: DataFrame):
        dated = batch.select("order_id", parse_timestamp("review_creation_date").cast("date").alias("review_date"))
        return {"reviews": dated.where("review_date is not null").distinct()}

    return start_partials(reviews, partials, f"{sink}/reviews", f"{checkpoint}/reviews", available_now, "reviews")


def _settlements(spark: SparkSession, sink: str) -> tuple[date | None, list[str]]:
    """Deliveries due before the returned day are settled; the folders hold those among them that drew no review."""
    done = read_if_present(spark, f"{sink}/settlements", SETTLEMENTS)
    rows = done.collect() if done else []
    return max((r.horizon for r in rows), default=None), [f"{sink}/{r.folder}" for r in rows]


def _open_reports(spark: SparkSession, sink: str, horizon: date | None) -> tuple[DataFrame, DataFrame]:
    """Unreviewed deliveries that are due and not settled yet, and all reviews kept."""
    reviews = read_partials(spark, f"{sink}/reviews", "reviews", REVIEWS).distinct()
    deliveries = read_partials(spark, f"{sink}/orders", "deliveries", DELIVERIES).distinct()
    deliveries = deliveries.withColumn("review_due", F.date_add(F.col("delivered_at").cast("date"), REVIEW_DAYS))
    deliveries = deliveries.where(F.col("review_due") < reviews.agg(F.max("review_date")).scalar())
    if horizon is not None:
        deliveries = deliveries.where(F.col("review_due") >= F.lit(horizon))
    in_time = F.col("review_date").between(F.date_sub("review_due", REVIEW_DAYS), F.col("review_due"))
    return deliveries.join(reviews.withColumnRenamed("order_id", "reviewed"), (F.col("order_id") == F.col("reviewed")) & in_time, "left_anti"), reviews


def read_unreviewed(spark: SparkSession, sink: str) -> DataFrame:
    """Deliveries that drew no review in time, settled ones and those that a late review may still withdraw."""
    horizon, folders = _settlements(spark, sink)
    found = _open_reports(spark, sink, horizon)[0]
    return found.unionByName(spark.read.schema(REPORT).parquet(*folders)) if folders else found


def settle(spark: SparkSession, sink: str, late_days: int = LATE_DAYS) -> None:
    """Settle deliveries whose review was due more than ``late_days`` before the newest review, and forget them.

    Their result is kept, but neither they nor their reviews are looked at again,
    so what later reads and batches compare does not grow with the whole history.
    Rows that arrive later than that no longer count.  A run that fails half-way
    changes no result and is made up for by the next.
    """
    before, _ = _settlements(spark, sink)
    found, reviews = _open_reports(spark, sink, before)
    latest = reviews.agg(F.max("review_date")).first()[0]
    if latest is None or (before and latest - timedelta(days=late_days) <= before):
        return
    horizon = latest - timedelta(days=late_days)
    folder = f"settled/{horizon}-{uuid.uuid4().hex}"
    found.where(F.col("review_due") < F.lit(horizon)).write.parquet(f"{sink}/{folder}")
    spark.createDataFrame([(horizon, folder)], SETTLEMENTS).coalesce(1).write.mode("append").parquet(f"{sink}/settlements")
    oldest = F.lit(horizon - timedelta(days=REVIEW_DAYS))
    compact_partials(spark, f"{sink}/orders", "deliveries", DELIVERIES, lambda df: df.distinct().where(F.col("delivered_at").cast("date") >= oldest))
    compact_partials(spark, f"{sink}/reviews", "reviews", REVIEWS, lambda df: df.distinct().where(F.col("review_date") >= oldest))


def stream_unreviewed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of the streamed export that drew no review within two weeks."""
    base = run_dir(spark, "stream_unreviewed_deliveries")
    sink, checkpoint = f"{base}/sink", f"{base}/checkpoint"
    started = [
        start_deliveries(table_stream(spark, folder, "shop_orders"), sink, checkpoint),
        start_reviews(table_stream(spark, folder, "order_reviews"), sink, checkpoint),
    ]
    for query in started:
        run_to_end(query)
    settle(spark, sink)
    return read_unreviewed(spark, sink)


STREAM_UNREVIEWED_DELIVERIES_SQL = f"""
WITH d AS (SELECT DISTINCT order_id, {ts('order_delivered_customer_date')} AS delivered_at
           FROM shop_orders WHERE order_status = 'delivered'),
r AS (SELECT order_id, CAST({ts('review_creation_date')} AS DATE) AS day FROM order_reviews)
SELECT order_id, delivered_at, CAST(delivered_at AS DATE) + 14 AS review_due
FROM d WHERE delivered_at IS NOT NULL AND CAST(delivered_at AS DATE) + 14 < (SELECT MAX(day) FROM r)
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.order_id = d.order_id
                  AND r.day BETWEEN CAST(d.delivered_at AS DATE) AND CAST(d.delivered_at AS DATE) + 14)"""


# --- stuck orders ---------------------------------------------------------------

STUCK_DAYS = 30
UNFINISHED = STATUS_LIFECYCLE[: STATUS_LIFECYCLE.index("shipped") + 1]
STEPS = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date")
PROGRESS = "order_id string, stage int, last_step_at timestamp_ntz, batch_id bigint"
CLOCK = "now timestamp_ntz, batch_id bigint"


def _furthest(df: DataFrame) -> DataFrame:
    return df.groupBy("order_id").agg(F.max("stage").alias("stage"), F.max("last_step_at").alias("last_step_at"))


def start_stuck_orders(orders: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per micro-batch of order rows: how far each order has come and when it last moved, and the latest purchase."""
    def partials(batch: DataFrame):
        steps = batch.where("order_id is not null").select(
            "order_id", status_rank().alias("stage"), F.greatest(*[parse_timestamp(c) for c in STEPS]).alias("last_step_at")
        )
        return {"progress": _furthest(steps), "clock": batch.agg(F.max(parse_timestamp("order_purchase_timestamp")).alias("now"))}

    return start_partials(orders, partials, sink, checkpoint, available_now, "stuck_orders")


def compact_stuck_orders(spark: SparkSession, sink: str) -> None:
    """Fold all batches so far into one row per order, so that reads don't grow with the number of batches."""
    compact_partials(spark, sink, "progress", PROGRESS, _furthest)
    compact_partials(spark, sink, "clock", CLOCK, lambda df: df.agg(F.max("now").alias("now")))


def read_stuck_orders(spark: SparkSession, sink: str, limit_days: int = STUCK_DAYS) -> DataFrame:
    """Orders whose furthest status is unfinished and whose last step lies over ``limit_days`` before the latest purchase."""
    now = read_partials(spark, sink, "clock", CLOCK).agg(F.max("now")).scalar()
    orders = _furthest(read_partials(spark, sink, "progress", PROGRESS)).where(F.col("stage").between(1, len(UNFINISHED)))
    waited = F.timestamp_diff("MICROSECOND", F.col("last_step_at"), now)
    day = 24 * 3600 * 1_000_000
    status = F.element_at(F.array(*map(F.lit, UNFINISHED)), F.col("stage"))
    return orders.where(waited > limit_days * day).select(
        "order_id", status.alias("order_status"), "last_step_at", F.floor(waited / day).alias("days_waiting")
    )


def stream_stuck_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of the streamed export that have waited in one unfinished status for over thirty days."""
    base = run_dir(spark, "stream_stuck_orders")
    run_to_end(start_stuck_orders(table_stream(spark, folder, "shop_orders"), f"{base}/sink", f"{base}/checkpoint"))
    return read_stuck_orders(spark, f"{base}/sink")


STREAM_STUCK_ORDERS_SQL = f"""
WITH o AS (SELECT order_id, MAX({STATUS_RANK_SQL}) AS stage, MAX(GREATEST({', '.join(map(ts, STEPS))})) AS last_step_at
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
n AS (SELECT MAX({ts('order_purchase_timestamp')}) AS now FROM shop_orders)
SELECT order_id, ['created', 'approved', 'invoiced', 'processing', 'shipped'][stage] AS order_status, last_step_at,
       CAST(floor(epoch(now - last_step_at) / 86400) AS BIGINT) AS days_waiting
FROM o, n WHERE stage BETWEEN 1 AND 5 AND now - last_step_at > INTERVAL 30 DAY"""
