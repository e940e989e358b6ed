import os
import shutil

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.plans.retail import RAW_SCHEMAS
from orderlake.plans.sales import table
from orderlake.streaming import waiting as w
from orderlake.streaming.rollups import read_partials, run_to_end
from orderlake.streaming.sources import table_stream
from tests.oracle import assert_frames_equal


def _files(spark, folder, name, order, parts, scratch):
    """A table as several files, in the order in which they arrive."""
    rows = table(spark, folder, name)
    split = F.ntile(parts).over(Window.orderBy(order)) if order else F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) + 1
    files = []
    for i in range(1, parts + 1):
        path = f"{scratch}/made/{name}-{i}"
        rows.withColumn("_part", split).where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        files += [os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".parquet")]
    return files


def _arrive(file, landing, name):
    os.makedirs(f"{landing}/{name}", exist_ok=True)
    shutil.copy(file, f"{landing}/{name}")


def _run_unreviewed(spark, landing, sink, checkpoint):
    run_to_end(w.start_deliveries(table_stream(spark, landing, "shop_orders"), sink, checkpoint))
    run_to_end(w.start_reviews(table_stream(spark, landing, "order_reviews"), sink, checkpoint))


def test_unreviewed_deliveries_in_mixed_batches_with_a_restart_each(spark, sf_small, scratch):
    orders, reviews = (_files(spark, sf_small, name, None, 3, scratch) for name in ("shop_orders", "order_reviews"))
    sink, checkpoint, landing = (f"{scratch}/{x}" for x in ("sink", "checkpoint", "landing"))
    for order_file, review_file in zip(orders, reversed(reviews)):
        _arrive(order_file, landing, "shop_orders")
        _arrive(review_file, landing, "order_reviews")
        _run_unreviewed(spark, landing, sink, checkpoint)
    shutil.copy(orders[0], f"{landing}/shop_orders/again.parquet")
    _run_unreviewed(spark, landing, sink, checkpoint)
    assert_frames_equal(w.read_unreviewed(spark, sink), w.stream_unreviewed_deliveries(spark, sf_small))


def test_settled_deliveries_are_forgotten(spark, sf_mid, scratch):
    orders = _files(spark, sf_mid, "shop_orders", "order_purchase_timestamp", 3, scratch)
    reviews = _files(spark, sf_mid, "order_reviews", "review_creation_date", 3, scratch)
    sink, checkpoint, landing = (f"{scratch}/{x}" for x in ("sink", "checkpoint", "landing"))
    held = lambda: read_partials(spark, f"{sink}/orders", "deliveries", w.DELIVERIES).count()
    for order_file, review_file in zip(orders, reviews):
        _arrive(order_file, landing, "shop_orders")
        _arrive(review_file, landing, "order_reviews")
        _run_unreviewed(spark, landing, sink, checkpoint)
        before, report = held(), w.read_unreviewed(spark, sink).count()
        w.settle(spark, sink)
        w.settle(spark, sink)  # nothing new to settle
        assert w.read_unreviewed(spark, sink).count() == report
    assert held() < before < table(spark, sf_mid, "shop_orders").count() * 0.8
    assert_frames_equal(w.read_unreviewed(spark, sink), w.stream_unreviewed_deliveries(spark, sf_mid))


def test_stuck_orders_in_mixed_batches_with_a_restart_each(spark, sf_small, scratch):
    sink, checkpoint, landing = (f"{scratch}/{x}" for x in ("sink", "checkpoint", "landing"))
    files = _files(spark, sf_small, "shop_orders", None, 3, scratch)
    for file in reversed(files):
        _arrive(file, landing, "shop_orders")
        run_to_end(w.start_stuck_orders(table_stream(spark, landing, "shop_orders"), sink, checkpoint))
        w.compact_stuck_orders(spark, sink)
    assert_frames_equal(w.read_stuck_orders(spark, sink), w.stream_stuck_orders(spark, sf_small))


def test_a_report_is_withdrawn_once_the_order_moves_on(spark, scratch):
    sink, checkpoint, landing = (f"{scratch}/{x}" for x in ("sink", "checkpoint", "landing"))
    schema = RAW_SCHEMAS["shop_orders"]

    def arrive(name, *rows):
        made = [("c", status, bought, None, carrier, delivered, "2022-09-01") for _, status, bought, carrier, delivered in rows]
        df = spark.createDataFrame([(row[0], *rest) for row, rest in zip(rows, made)], schema)
        df.coalesce(1).write.parquet(f"{scratch}/made/{name}")
        _arrive(next(f"{scratch}/made/{name}/{f}" for f in os.listdir(f"{scratch}/made/{name}") if f.endswith(".parquet")), landing, "shop_orders")
        run_to_end(w.start_stuck_orders(table_stream(spark, landing, "shop_orders"), sink, checkpoint))
        return sorted((r.order_id, r.order_status, r.days_waiting) for r in w.read_stuck_orders(spark, sink).collect())

    # made-up orders: "new" sets the clock, "slow" moves on twice
    assert arrive("1", ("slow", "created", "2022-01-01", None, None), ("new", "created", "2022-01-31", None, None)) == []
    assert arrive("2", ("new", "created", "2022-02-02 12:00", None, None)) == [("slow", "created", 32)]
    assert arrive("3", ("slow", "shipped", "2022-01-01", "2022-01-20", None)) == []
    assert arrive("4", ("newer", "created", "2022-03-01", None, None)) == [("slow", "shipped", 40)]
    assert arrive("5", ("slow", "delivered", "2022-01-01", "2022-01-20", "2022-02-20")) == []
