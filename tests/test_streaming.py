import os
import shutil

import pytest
from pyspark.sql import functions as F

from orderlake.functions import parse_timestamp
from orderlake.plans.sales import table
from orderlake.streaming import jobs as j
from orderlake.streaming import waiting as w
from orderlake.streaming.sources import table_stream
from tests.oracle import assert_frames_equal, assert_same

CASES = [
    (j.stream_daily_revenue, j.STREAM_DAILY_REVENUE_SQL),
    (j.stream_order_status_counts, j.STREAM_ORDER_STATUS_COUNTS_SQL),
    (j.stream_dedup_orders, j.STREAM_DEDUP_ORDERS_SQL),
    (j.stream_review_scores_daily, j.STREAM_REVIEW_SCORES_DAILY_SQL),
    (j.stream_seller_running_totals, j.STREAM_SELLER_RUNNING_TOTALS_SQL),
    (w.stream_unreviewed_deliveries, w.STREAM_UNREVIEWED_DELIVERIES_SQL),
    (w.stream_stuck_orders, w.STREAM_STUCK_ORDERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), sf_mid, sql)


def _split(spark, src_folder, name, dest, parts):
    """Write a table as ``parts`` files, in a fixed order, to stage arrival."""
    staged = os.path.join(dest, "staged")
    table(spark, src_folder, name).repartition(parts).write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def test_restart_neither_loses_nor_double_counts(spark, sf_small, scratch):
    files = _split(spark, sf_small, "order_items", scratch, 4)
    landing = os.path.join(scratch, "landing", "order_items")
    os.makedirs(landing)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    orders = table(spark, sf_small, "shop_orders")
    for f in files[:2]:
        shutil.copy(f, landing)
    j.run_to_end(j.start_daily_revenue(table_stream(spark, os.path.dirname(landing), "order_items", 1), orders, sink, ckpt))
    partial = j.read_daily_revenue(spark, sink).agg({"lines": "sum"}).collect()[0][0]
    # a second start with nothing new changes nothing
    j.run_to_end(j.start_daily_revenue(table_stream(spark, os.path.dirname(landing), "order_items", 1), orders, sink, ckpt))
    assert j.read_daily_revenue(spark, sink).agg({"lines": "sum"}).collect()[0][0] == partial
    for f in files[2:]:
        shutil.copy(f, landing)
    j.run_to_end(j.start_daily_revenue(table_stream(spark, os.path.dirname(landing), "order_items", 1), orders, sink, ckpt))
    assert_frames_equal(j.read_daily_revenue(spark, sink), j.stream_daily_revenue(spark, sf_small))


def test_dedup_drops_repeat_arriving_in_a_later_batch(spark, sf_small, scratch):
    files = _split(spark, sf_small, "shop_orders", scratch, 2)
    landing = os.path.join(scratch, "landing", "shop_orders")
    os.makedirs(landing)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    for f in files:
        shutil.copy(f, landing)
    # the first file again, arriving later under another name
    shutil.copy(files[0], os.path.join(landing, "again.parquet"))
    j.run_to_end(j.start_dedup_orders(table_stream(spark, os.path.dirname(landing), "shop_orders", 1), sink, ckpt))
    out = spark.read.parquet(sink)
    assert out.count() == table(spark, sf_small, "shop_orders").distinct().count()


def test_compaction_keeps_results_and_later_batches(spark, sf_small, scratch):
    files = _split(spark, sf_small, "order_items", scratch, 4)
    landing = os.path.join(scratch, "landing", "order_items")
    os.makedirs(landing)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")

    def run():
        stream = table_stream(spark, os.path.dirname(landing), "order_items", 1)
        j.run_to_end(j.start_seller_running_totals(stream, sink, ckpt))

    for f in files[:2]:
        shutil.copy(f, landing)
    run()
    j.compact(spark, sink, j.SELLER_TOTAL_PARTS)
    for f in files[2:]:
        shutil.copy(f, landing)
    run()
    j.compact(spark, sink, j.SELLER_TOTAL_PARTS)
    shutil.copy(files[0], os.path.join(landing, "again.parquet"))  # a batch after the last compaction
    run()
    arrived = table(spark, sf_small, "order_items").unionByName(spark.read.parquet(files[0]))
    expected = arrived.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.max(parse_timestamp("shipping_limit_date")).alias("last_deadline"),
    )
    assert_frames_equal(j.read_seller_running_totals(spark, sink), expected)
