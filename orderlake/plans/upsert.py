"""Current-state order table: merge order export batches, keeping each order's
most advanced version.

The version kept per order is the greatest of ``(lifecycle rank of its
status, then every other column as text in table order, null lowest)``.
Taking a maximum is commutative, associative and idempotent, so merging the
same rows in any order, in any split into batches, or twice, gives the same
table.

That also lets a merge be an append: each batch is written once to a new
folder under ``<table>/batches`` and committed in ``<table>/log``; the current
table is the maximum over the latest compacted snapshot and the batches
committed after it.  Every ``compact_every`` merges a compaction writes a new
snapshot under ``<table>/snapshots``, so a merge writes only its batch and a
read never folds more than ``compact_every`` batches into the snapshot.
Every write goes to a folder of its own named in the log, so nothing is
rewritten in place, and a merge or compaction that fails before its log
entry is simply never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans import retail
from orderlake.plans.sales import STATUS_RANK_SQL, status_rank, table
from orderlake.session import run_dir
from orderlake.sources.tables import read_if_present

COMPACT_EVERY = 16
LOG_SCHEMA = "seq bigint, kind string, folder string"
FOLDERS = {"batch": "batches", "snapshot": "snapshots"}

ORDER_COLUMNS = [f.name for f in retail.RAW_SCHEMAS["shop_orders"].fields]


def latest_versions(orders: DataFrame) -> DataFrame:
    """One row per non-null order id: its most advanced version, columns unchanged."""
    rest = [c for c in ORDER_COLUMNS if c != "order_id"]
    key = F.struct(status_rank().alias("_rank"), *[F.col(c) for c in rest])
    return (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(key).alias("_k"))
        .select("order_id", *[F.col(f"_k.{c}").alias(c) for c in rest])
    )


def _log(spark: SparkSession, path: str) -> list[tuple[int, str, str]]:
    """Committed ``(seq, kind, folder)`` entries, oldest first (one per merge or compaction)."""
    log = read_if_present(spark, f"{path}/log", LOG_SCHEMA)
    return [(r.seq, r.kind, r.folder) for r in log.orderBy("seq").collect()] if log else []


Fold = Callable[[DataFrame], DataFrame]


def read_current(spark: SparkSession, path: str, fold: Fold = latest_versions) -> DataFrame:
    """The current table: the latest snapshot merged with every batch committed after it.

    ``fold`` picks the order rows to keep; it must give the same for rows folded
    in parts, in any order or twice.
    """
    schema = retail.RAW_SCHEMAS["shop_orders"]
    log = _log(spark, path)
    snapshots = [(seq, folder) for seq, kind, folder in log if kind == "snapshot"]
    base = snapshots[-1][0] if snapshots else -1
    parts = [f"{path}/{snapshots[-1][1]}"] if snapshots else []
    parts += [f"{path}/{folder}" for seq, kind, folder in log if kind == "batch" and seq > base]
    if not parts:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*parts)
    if not snapshots or len(parts) > 1:
        rows = fold(rows)
    return rows.select(*ORDER_COLUMNS)


def _write_and_commit(spark: SparkSession, path: str, seq: int, kind: str, rows: DataFrame) -> None:
    folder = f"{FOLDERS[kind]}/seq={seq}-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{path}/{folder}")
    spark.createDataFrame([(seq, kind, folder)], LOG_SCHEMA).write.mode("append").parquet(f"{path}/log")


def compact(spark: SparkSession, path: str, fold: Fold = latest_versions) -> int:
    """Write the current table as a new snapshot and commit it; returns its sequence number."""
    log = _log(spark, path)
    seq = (log[-1][0] + 1) if log else 0
    _write_and_commit(spark, path, seq, "snapshot", read_current(spark, path, fold))
    return seq


def merge_orders(
    spark: SparkSession, path: str, batch: DataFrame, compact_every: int = COMPACT_EVERY, fold: Fold = latest_versions
) -> int:
    """Merge ``batch`` (raw order rows) into the table at ``path``; returns its sequence number.

    The batch is appended as it is (one write of the batch's size) and
    committed; every ``compact_every`` batches since the last snapshot a
    compaction folds them in.
    """
    log = _log(spark, path)
    seq = (log[-1][0] + 1) if log else 0
    _write_and_commit(spark, path, seq, "batch", batch.select(*ORDER_COLUMNS))
    last_snapshot = max((s for s, k, _ in log if k == "snapshot"), default=-1)
    pending = sum(1 for s, k, _ in log if k == "batch" and s > last_snapshot) + 1
    if pending >= compact_every:
        compact(spark, path, fold)
    return seq


def orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the order export into a fresh current-state table and return it."""
    path = run_dir(spark, "orders_upsert")
    merge_orders(spark, path, table(spark, folder, "shop_orders"))
    return read_current(spark, path)


ORDERS_UPSERT_SQL = f"""
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {STATUS_RANK_SQL} DESC,
        customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
        order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
        order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) AS rn
      FROM shop_orders WHERE order_id IS NOT NULL)
WHERE rn = 1"""
