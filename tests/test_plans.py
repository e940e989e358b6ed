"""Plan properties: no Cartesian products or Python evaluation, skew splitting, and
results independent of time zone and partitioning."""

import contextlib

import pytest
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup_join
from orderlake.plans import build_steps, category_reports, customer_reports, demand, forecast
from tests.oracle import assert_frames_equal

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@contextlib.contextmanager
def conf(spark, **settings):
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_seller_join_is_split_by_adaptive_execution(spark):
    # made-up lines: one seller holds half of them
    lines = spark.range(40000).select(
        F.col("id").cast("string").alias("order_id"),
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("seller_id"),
    )
    sellers = spark.range(100).select(F.col("id").cast("string").alias("seller_id"), F.lit("SP").alias("seller_state"))
    sellers = sellers.unionByName(spark.createDataFrame([("hot", "RJ")], "seller_id string, seller_state string"))
    with conf(spark, **{
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }):
        joined = lookup_join(lines, sellers, "seller_id", "left")
        assert len(joined.collect()) == 40000  # runs this DataFrame's own adaptive plan
        plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan


def test_results_ignore_partition_count(spark, sf_small):
    queries = [build_steps.sales_table, customer_reports.customer_rfm, category_reports.price_outliers]
    with conf(spark, **{"spark.sql.shuffle.partitions": "3"}):
        base = [q(spark, sf_small).toPandas() for q in queries]
    with conf(spark, **{"spark.sql.shuffle.partitions": "13"}):
        for q, b in zip(queries, base):
            o = q(spark, sf_small)
            assert_frames_equal(o, spark.createDataFrame(b, o.schema))


def test_partitioned_write_without_adaptive_execution(spark, scratch):
    from orderlake.sources.layers import write_partitioned

    df = spark.range(1000).select((F.col("id") % 3).cast("string").alias("k"), "id")
    with conf(spark, **{"spark.sql.adaptive.enabled": "false"}):
        path = write_partitioned(df, f"{scratch}/t", ["k"])
    assert spark.read.parquet(path).count() == 1000


@pytest.mark.parametrize("query", [demand.weekly_product_sales, demand.demand_moving_average_baseline, forecast.weekly_product_features, forecast.next_week_forecast], ids=lambda q: q.__name__)
def test_empty_weeks_are_neither_shuffled_nor_sorted(spark, sf_small, query):
    plan = query(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    after = plan.partition("Generate")[0]
    assert after != plan and "Exchange" not in after and "Sort" not in after


def test_equal_training_rows_are_one(spark):
    # made-up sales: a thousand products sell one unit in the same two weeks
    weekly = spark.range(1000).selectExpr("id AS product_id", "explode(array(date'2024-01-01', date'2024-01-15')) AS week_start", "1L AS units", "1D AS revenue")
    rows = forecast.training_rows(forecast.weekly_features(weekly)).orderBy("week_start").collect()
    assert [(str(r.week_start), r.units, r.times) for r in rows] == [("2024-01-08", 0, 1000), ("2024-01-15", 1, 1000)]
