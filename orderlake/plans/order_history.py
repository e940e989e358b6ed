"""Every version of an order with the time it was valid, readable as of any moment.

A version takes effect at the latest time its row names.  The history is kept
by the same append-and-fold log as the current-state table
(:mod:`orderlake.plans.upsert`): what is stored are the versions, and where one
ends follows from the next when they are read.  A version that arrives late thus
splits the interval it falls into, and batches may come in any order or twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.functions.dates import parse_timestamp
from orderlake.plans import upsert
from orderlake.plans.sales import STATUS_RANK_SQL, status_rank, table
from orderlake.plans.sqltext import ts
from orderlake.session import run_dir

EFFECTIVE_TIMES = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
)


def _with_effect(orders: DataFrame) -> DataFrame:
    return orders.withColumn("valid_from", F.greatest(*[parse_timestamp(c) for c in EFFECTIVE_TIMES]))


def distinct_versions(orders: DataFrame) -> DataFrame:
    """One row per order and moment at which a version took effect, columns unchanged.

    Of several versions with one moment the most advanced status is kept, then
    the greatest remaining columns as text.  Rows without an order or any time are left out.
    """
    rest = [c for c in upsert.ORDER_COLUMNS if c != "order_id"]
    columns = [c for c in rest if c != "order_status"]
    key = F.struct(status_rank().alias("_rank"), *columns, "order_status")
    kept = _with_effect(orders).where("order_id is not null and valid_from is not null")
    return kept.groupBy("order_id", "valid_from").agg(F.max(key).alias("_k")).select(
        "order_id", *[F.col("_k")[c].alias(c) for c in rest]
    )


def merge_versions(spark: SparkSession, path: str, batch: DataFrame, compact_every: int = upsert.COMPACT_EVERY) -> int:
    """Add a batch of raw order rows to the history at ``path``; returns its sequence number."""
    return upsert.merge_orders(spark, path, batch, compact_every, distinct_versions)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions with ``valid_from`` and ``valid_to``, which is null for an order's last version."""
    versions = _with_effect(upsert.read_current(spark, path, distinct_versions))
    following = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", following)


def orders_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The version of each order that was valid at ``moment``, for orders that existed then."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the order export into a fresh history and return every version with the time it was valid."""
    path = run_dir(spark, "order_history")
    merge_versions(spark, path, table(spark, folder, "shop_orders"))
    return read_history(spark, path)


ORDER_HISTORY_SQL = f"""
WITH v AS (SELECT *, GREATEST({', '.join(ts(c) for c in EFFECTIVE_TIMES)}) AS valid_from
           FROM shop_orders WHERE order_id IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY order_id, valid_from ORDER BY {STATUS_RANK_SQL} DESC,
        customer_id DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
        order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST,
        order_estimated_delivery_date DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
      FROM v WHERE valid_from IS NOT NULL)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to
FROM k WHERE rn = 1"""
