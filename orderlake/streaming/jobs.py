"""Streaming jobs: daily revenue, order status counts, exact-repeat removal,
daily review scores and running seller totals.

Each job has a ``start_*`` function that starts the streaming query on a
stream, a ``read_*`` function that merges what the sink holds into the
current result, and a ``(spark, folder)`` query that streams the export in
``folder`` to the end and returns the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.dates import parse_timestamp
from orderlake.plans.sales import purchase_times, table
from orderlake.plans.sqltext import ts
from orderlake.session import cut_lineage, run_dir, state_on_disk
from orderlake.streaming.rollups import compact_partials, read_partials, run_to_end, start_partials, unique_name
from orderlake.streaming.sources import table_stream


def _merged(spark: SparkSession, sink: str, parts, part: str) -> DataFrame:
    schema, merge = parts[part]
    return merge(read_partials(spark, sink, part, schema))


def compact(spark: SparkSession, sink: str, parts) -> None:
    """Fold every committed batch of each part of a job's sink into one copy.

    ``parts`` is the job's ``*_PARTS`` mapping; run it between triggers or
    alongside the stream, and reads stay the same while getting cheaper.
    """
    for part, (schema, merge) in parts.items():
        compact_partials(spark, sink, part, schema, merge)


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_dir(spark, job)
    return f"{base}/sink", f"{base}/checkpoint"


# --- daily revenue -----------------------------------------------------------

def start_daily_revenue(
    lines: DataFrame, orders: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per micro-batch of order lines: lines, revenue and freight per purchase day.

    ``orders`` is the static order export; each line is dated by its order's
    earliest purchase time, and lines of unknown or null orders are left out.
    The days are worked out once, when the stream starts.
    """
    days = cut_lineage(purchase_times(orders).select("order_id", F.col("purchased_at").cast("date").alias("purchase_date")))

    def partials(batch: DataFrame):
        per_day = batch.join(days, "order_id").groupBy("purchase_date").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
        return {"days": per_day}

    return start_partials(lines, partials, sink, checkpoint, available_now, "daily_revenue")


DAILY_REVENUE_PARTS = {
    "days": (
        "purchase_date date, lines bigint, revenue double, freight double, batch_id bigint",
        lambda df: df.groupBy("purchase_date").agg(
            F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight")
        ),
    ),
}


def read_daily_revenue(spark: SparkSession, sink: str) -> DataFrame:
    merged = _merged(spark, sink, DAILY_REVENUE_PARTS, "days")
    return merged.withColumn("freight", F.coalesce("freight", F.lit(0.0)))


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue of the streamed order lines, dated by their order's purchase day."""
    sink, ckpt = _dirs(spark, "stream_daily_revenue")
    run_to_end(start_daily_revenue(table_stream(spark, folder, "order_items"), table(spark, folder, "shop_orders"), sink, ckpt))
    return read_daily_revenue(spark, sink)


STREAM_DAILY_REVENUE_SQL = f"""
WITH op AS (SELECT order_id, CAST(MIN({ts('order_purchase_timestamp')}) AS DATE) AS purchase_date
            FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT op.purchase_date, COUNT(*) AS lines, SUM(i.price) AS revenue,
       COALESCE(SUM(i.freight_value), 0.0) AS freight
FROM order_items i JOIN op ON op.order_id = i.order_id GROUP BY op.purchase_date"""


# --- order status counts ------------------------------------------------------

def start_order_status_counts(orders: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per micro-batch of order rows: rows per status and the distinct (status, order) pairs."""
    def partials(batch: DataFrame):
        return {
            "rows": batch.groupBy("order_status").agg(F.count(F.lit(1)).alias("rows")),
            "pairs": batch.where(F.col("order_id").isNotNull()).select("order_status", "order_id").distinct(),
        }

    return start_partials(orders, partials, sink, checkpoint, available_now, "order_status_counts")


STATUS_COUNT_PARTS = {
    "rows": (
        "order_status string, rows bigint, batch_id bigint",
        lambda df: df.groupBy("order_status").agg(F.sum("rows").alias("rows")),
    ),
    "pairs": ("order_status string, order_id string, batch_id bigint", lambda df: df.distinct()),
}


def read_order_status_counts(spark: SparkSession, sink: str) -> DataFrame:
    per_status_rows = _merged(spark, sink, STATUS_COUNT_PARTS, "rows")
    per_status_orders = _merged(spark, sink, STATUS_COUNT_PARTS, "pairs").groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders")
    )
    joined = per_status_rows.join(per_status_orders, per_status_rows["order_status"].eqNullSafe(per_status_orders["order_status"]), "left")
    return joined.select(
        per_status_rows["order_status"], F.coalesce(per_status_orders["orders"], F.lit(0)).alias("orders"),
        per_status_rows["rows"],
    )


def stream_order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and rows seen per status in the streamed order export."""
    sink, ckpt = _dirs(spark, "stream_order_status_counts")
    run_to_end(start_order_status_counts(table_stream(spark, folder, "shop_orders"), sink, ckpt))
    return read_order_status_counts(spark, sink)


STREAM_ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS rows
FROM shop_orders GROUP BY order_status"""


# --- exact-repeat removal -----------------------------------------------------

def start_dedup_orders(orders: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct order row once to a Parquet sink.

    Spark's streaming ``dropDuplicates`` keeps every row seen in its state
    store (null equals null), on the executors' disks as it grows with the
    export, so a repeat arriving long after its first copy
    is still dropped; the file sink's log makes the output exactly once
    across restarts.
    """
    writer = (
        orders.dropDuplicates().writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).outputMode("append").queryName(unique_name("dedup_orders"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with state_on_disk(orders.sparkSession):
        return writer.start()


def stream_dedup_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct row of the streamed order export exactly once."""
    sink, ckpt = _dirs(spark, "stream_dedup_orders")
    run_to_end(start_dedup_orders(table_stream(spark, folder, "shop_orders"), sink, ckpt))
    return spark.read.schema(table(spark, folder, "shop_orders").schema).parquet(sink)


STREAM_DEDUP_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"


# --- daily review scores ------------------------------------------------------

def start_review_scores_daily(reviews: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per micro-batch of reviews: counts and score sums per creation date."""
    def partials(batch: DataFrame):
        per_day = batch.select(
            parse_timestamp("review_creation_date").cast("date").alias("review_date"),
            "review_score", "review_comment_message",
        ).groupBy("review_date").agg(
            F.count(F.lit(1)).alias("reviews"),
            F.sum("review_score").alias("score_sum"),
            F.count("review_score").alias("scored"),
            F.count(F.when(F.col("review_score") == 1, 1)).alias("one_star"),
            F.count(F.when(F.trim(F.col("review_comment_message"), F.lit(" \t\n\r\f\u000b")) != "", 1)).alias("with_message"),
        )
        return {"days": per_day}

    return start_partials(reviews, partials, sink, checkpoint, available_now, "review_scores_daily")


REVIEW_SCORE_PARTS = {
    "days": (
        "review_date date, reviews bigint, score_sum bigint, scored bigint, one_star bigint, with_message bigint, batch_id bigint",
        lambda df: df.groupBy("review_date").agg(
            *[F.sum(c).alias(c) for c in ("reviews", "score_sum", "scored", "one_star", "with_message")]
        ),
    ),
}


def read_review_scores_daily(spark: SparkSession, sink: str) -> DataFrame:
    days = _merged(spark, sink, REVIEW_SCORE_PARTS, "days")
    return days.select(
        "review_date", "reviews",
        F.try_divide(F.col("score_sum"), F.col("scored")).cast("double").alias("avg_score"),
        "one_star", "with_message",
    )


def stream_review_scores_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily review volume, mean score, one-star count and reviews with a message."""
    sink, ckpt = _dirs(spark, "stream_review_scores_daily")
    run_to_end(start_review_scores_daily(table_stream(spark, folder, "order_reviews"), sink, ckpt))
    return read_review_scores_daily(spark, sink)


STREAM_REVIEW_SCORES_DAILY_SQL = f"""
SELECT CAST({ts('review_creation_date')} AS DATE) AS review_date, COUNT(*) AS reviews,
       AVG(review_score) AS avg_score, COUNT(*) FILTER (WHERE review_score = 1) AS one_star,
       COUNT(*) FILTER (WHERE review_comment_message IS NOT NULL
                        AND trim(review_comment_message, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '') AS with_message
FROM order_reviews GROUP BY 1"""


# --- running seller totals ----------------------------------------------------

def start_seller_running_totals(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per micro-batch of order lines: per-seller lines, revenue, latest deadline and (seller, order) pairs."""
    def partials(batch: DataFrame):
        return {
            "sellers": batch.groupBy("seller_id").agg(
                F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"),
                F.max(parse_timestamp("shipping_limit_date")).alias("last_deadline"),
            ),
            "pairs": batch.where(F.col("order_id").isNotNull()).select("seller_id", "order_id").distinct(),
        }

    return start_partials(lines, partials, sink, checkpoint, available_now, "seller_running_totals")


SELLER_TOTAL_PARTS = {
    "sellers": (
        "seller_id string, lines bigint, revenue double, last_deadline timestamp_ntz, batch_id bigint",
        lambda df: df.groupBy("seller_id").agg(
            F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.max("last_deadline").alias("last_deadline")
        ),
    ),
    "pairs": ("seller_id string, order_id string, batch_id bigint", lambda df: df.distinct()),
}


def read_seller_running_totals(spark: SparkSession, sink: str) -> DataFrame:
    sellers = _merged(spark, sink, SELLER_TOTAL_PARTS, "sellers")
    orders = _merged(spark, sink, SELLER_TOTAL_PARTS, "pairs").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    joined = sellers.join(orders, sellers["seller_id"].eqNullSafe(orders["seller_id"]), "left")
    return joined.select(
        sellers["seller_id"], "lines", "revenue", F.coalesce(orders["orders"], F.lit(0)).alias("orders"), "last_deadline"
    )


def stream_seller_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running lines, revenue, distinct orders and latest deadline per seller."""
    sink, ckpt = _dirs(spark, "stream_seller_running_totals")
    run_to_end(start_seller_running_totals(table_stream(spark, folder, "order_items"), sink, ckpt))
    return read_seller_running_totals(spark, sink)


STREAM_SELLER_RUNNING_TOTALS_SQL = f"""
SELECT seller_id, COUNT(*) AS lines, SUM(price) AS revenue, COUNT(DISTINCT order_id) AS orders,
       MAX({ts('shipping_limit_date')}) AS last_deadline
FROM order_items GROUP BY seller_id"""
