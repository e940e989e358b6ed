from pyspark.sql import functions as F

from orderlake.plans import upsert as u
from orderlake.plans.sales import table
from tests.oracle import assert_frames_equal, assert_same


def test_matches_reference_sql(spark, sf_mid):
    assert_same(u.orders_upsert(spark, sf_mid), sf_mid, u.ORDERS_UPSERT_SQL)


def test_any_split_order_and_replay_give_the_same_table(spark, sf_small, scratch):
    orders = table(spark, sf_small, "shop_orders")
    whole = u.latest_versions(orders)
    month = F.substring("order_purchase_timestamp", 1, 7)
    batches = [orders.where(month <= "2021-12"), orders.where(month > "2021-12")]
    path = f"{scratch}/reversed"
    for b in reversed(batches):
        u.merge_orders(spark, path, b)
    u.merge_orders(spark, path, batches[0])  # replaying a batch changes nothing
    assert_frames_equal(u.read_current(spark, path), whole)
    # with a compaction after every second merge, and after a final compaction
    path = f"{scratch}/compacting"
    for b in [*batches, batches[1], batches[0]]:
        u.merge_orders(spark, path, b, compact_every=2)
    assert_frames_equal(u.read_current(spark, path), whole)
    u.compact(spark, path)
    assert_frames_equal(u.read_current(spark, path), whole)


def test_a_merge_that_fails_before_its_commit_is_never_read(spark, sf_small, scratch):
    orders = table(spark, sf_small, "shop_orders")
    u.merge_orders(spark, scratch, orders)
    before = u.read_current(spark, scratch).toPandas()
    # a batch written without its log entry, as a crash between the two would leave it
    orders.limit(5).withColumn("order_status", F.lit("canceled")).write.parquet(f"{scratch}/batches/seq=1-crashed")
    assert_frames_equal(u.read_current(spark, scratch), spark.createDataFrame(before, orders.schema))
    u.merge_orders(spark, scratch, orders)  # the next merge takes seq 1 in a folder of its own
    assert_frames_equal(u.read_current(spark, scratch), spark.createDataFrame(before, orders.schema))


def test_most_advanced_version_wins(spark, scratch):
    rows = [  # made-up order versions for the test
        ("o1", "c1", "shipped", "2021-01-01 10:00:00", None, None, None, "2021-01-09"),
        ("o1", "c1", "delivered", "2021-01-01 10:00:00", None, None, "2021-01-05 12:00:00", "2021-01-09"),
        ("o1", "c1", "delivered", "2021-01-01 10:00:00", None, None, "2021-01-05 12:00:00", "2021-01-09"),
        ("o2", "c2", "weird", "2021-01-02 10:00:00", None, None, None, "2021-01-09"),
        ("o2", "c2", "created", "2021-01-02 10:00:00", None, None, None, "2021-01-09"),
    ]
    df = spark.createDataFrame(rows, u.retail.RAW_SCHEMAS["shop_orders"])
    u.merge_orders(spark, scratch, df)
    got = {r.order_id: r.order_status for r in u.read_current(spark, scratch).collect()}
    assert got == {"o1": "delivered", "o2": "created"}
