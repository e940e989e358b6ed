import os
import shutil

import pandas as pd

from orderlake.plans import incremental
from orderlake.plans.build_steps import SALES_TABLE_SQL
from orderlake.plans.sales import table
from orderlake.streaming import gold, late_orders
from orderlake.streaming.rollups import run_to_end
from tests.oracle import assert_same


def test_stream_gold_append_matches_sales_table(spark, sf_small):
    assert_same(gold.stream_gold_append(spark, sf_small), sf_small, SALES_TABLE_SQL)


def test_stream_gold_append_over_several_batches_and_a_restart(spark, sf_small, scratch):
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    for n in incremental.FACT_TABLES:
        table(spark, sf_small, n).repartition(3).write.parquet(f"{staged}/{n}")
        os.makedirs(f"{landing}/{n}")
    dims = {n: table(spark, sf_small, n) for n in incremental.DIMENSION_TABLES}
    root, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")

    def arrive(part):
        for n in incremental.FACT_TABLES:
            files = sorted(f for f in os.listdir(f"{staged}/{n}") if f.endswith(".parquet"))
            shutil.copy(f"{staged}/{n}/{files[part]}", f"{landing}/{n}/")

    for part in range(3):
        arrive(part)
        run_to_end(gold.start_gold_append(gold.fact_stream(spark, landing, 1), dims, root, ckpt))
    assert_same(incremental.read_current(spark, root), sf_small, SALES_TABLE_SQL)


def test_late_rows_match_brute_force(spark, sf_small):
    got = late_orders.stream_late_orders(spark, sf_small).toPandas()
    rows = table(spark, sf_small, "shop_orders").toPandas()  # file order = arrival order
    ts = pd.to_datetime(rows.order_purchase_timestamp)
    seen_before = ts.cummax().shift(1)
    behind = (seen_before - ts).dt.total_seconds() / 86400
    expected = rows[behind > late_orders.LATENESS_DAYS]
    assert len(expected) > 0
    assert sorted(got.order_id) == sorted(expected.order_id)
