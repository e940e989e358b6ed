from datetime import datetime, timedelta

from pyspark.sql import functions as F

from orderlake.plans import order_history as h
from orderlake.plans.sales import table
from tests.oracle import assert_frames_equal


def test_any_batches_in_any_order_give_the_same_history(spark, sf_small, scratch):
    orders = table(spark, sf_small, "shop_orders")
    whole = h.order_history(spark, sf_small)
    share = F.pmod(F.xxhash64(*orders.columns), F.lit(3))
    batches = [orders.where(share == i) for i in range(3)]
    for order, compact_every in (([2, 0, 1, 0], 16), ([1, 2, 2, 0], 2)):
        path = f"{scratch}/{compact_every}"
        for i in order:
            h.merge_versions(spark, path, batches[i], compact_every)
        assert_frames_equal(h.read_history(spark, path), whole)


def test_versions_follow_on_and_are_read_as_of_a_moment(spark):
    # a made-up order whose versions arrive newest first, and one without any time
    row = lambda status, bought, approved=None, carrier=None: ("o1", "c1", status, bought, approved, carrier, None, "2022-02-01")
    rows = [row("shipped", "2022-01-01 10:00:00", "2022-01-01 11:00", "2022-01-05"), row("created", "2022-01-01 10:00:00")]
    rows += [row("approved", "2022-01-01 10:00:00", "2022-01-01 11:00"), row("canceled", "2022-01-01 10:00:00", "2022-01-01 11:00"), ("o2", "c2", "created", "", None, "", None, "2022-02-01")]
    orders = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in h.upsert.ORDER_COLUMNS))
    versions = h._with_effect(h.distinct_versions(orders))
    assert versions.count() == 3
    history = versions.withColumn("valid_to", F.lead("valid_from").over(h.Window.partitionBy("order_id").orderBy("valid_from")))
    at = datetime(2022, 1, 1, 10)
    expected = {-1: [], 0: ["created"], 59: ["created"], 60: ["canceled"], 60 * 24 * 9: ["shipped"]}
    assert {m: [r.order_status for r in h.orders_as_of(history, at + timedelta(minutes=m)).collect()] for m in expected} == expected
