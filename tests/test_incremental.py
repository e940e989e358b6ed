import re

import pytest
from pyspark.sql import functions as F

from orderlake.plans import incremental
from orderlake.plans.build_steps import SALES_TABLE_SQL
from orderlake.plans.sales import purchase_times, table
from tests.oracle import assert_same


def _year_batches(spark, folder):
    """The order-keyed tables split by the year of the order's first purchase (unknown orders last)."""
    years = purchase_times(table(spark, folder, "shop_orders")).select("order_id", F.year("purchased_at").alias("y"))
    labelled = {n: table(spark, folder, n).join(years, "order_id", "left") for n in incremental.FACT_TABLES}
    found = sorted(r[0] for r in years.select("y").distinct().collect() if r[0] is not None)
    batches = []
    for i, y in enumerate(found):
        cond = F.col("y") == y
        if i == len(found) - 1:
            cond = cond | F.col("y").isNull()
        batches.append({n: df.where(cond).drop("y") for n, df in labelled.items()})
    dims = {n: table(spark, folder, n) for n in incremental.DIMENSION_TABLES}
    return batches, dims


def test_batches_in_any_order_and_replays_give_the_full_table(spark, sf_small, scratch):
    batches, dims = _year_batches(spark, sf_small)
    order = list(range(len(batches)))[::-1]
    for k in order:
        incremental.apply_batch(spark, scratch, k, batches[k], dims)
    incremental.apply_batch(spark, scratch, order[0], batches[order[0]], dims)  # a replay
    assert incremental.last_committed_batch(spark, scratch) == len(batches) - 1
    assert_same(incremental.read_current(spark, scratch), sf_small, SALES_TABLE_SQL)


def test_a_batch_that_fails_midway_is_invisible_and_can_be_reapplied(spark, sf_small, scratch, monkeypatch):
    batches, dims = _year_batches(spark, sf_small)
    incremental.apply_batch(spark, scratch, 0, batches[0], dims)
    before = incremental.read_current(spark, scratch).count()

    def crash(_):
        raise RuntimeError("simulated loss while building the batch's rows")

    with monkeypatch.context() as m:
        m.setattr(incremental.retail, "stage_gold", crash)
        with pytest.raises(RuntimeError):
            incremental.apply_batch(spark, scratch, 1, batches[1], dims)
    assert incremental.last_committed_batch(spark, scratch) == 0
    assert incremental.read_current(spark, scratch).count() == before
    for k in range(1, len(batches)):
        incremental.apply_batch(spark, scratch, k, batches[k], dims)
    assert_same(incremental.read_current(spark, scratch), sf_small, SALES_TABLE_SQL)


def test_prepared_dimensions_give_the_same_table(spark, sf_small, scratch):
    batches, dims = _year_batches(spark, sf_small)
    prepared = incremental.prepare_dimensions(spark, scratch, dims)
    for k in range(len(batches)):
        incremental.apply_batch(spark, scratch, k, batches[k], prepared)
    assert_same(incremental.read_current(spark, scratch), sf_small, SALES_TABLE_SQL)


def test_files_to_read_stop_growing(spark, sf_small, scratch):
    dims = {n: table(spark, sf_small, n) for n in incremental.DIMENSION_TABLES}
    dims = incremental.prepare_dimensions(spark, scratch, dims)
    # rows are dealt out one by one, so most orders are touched by several batches
    dealt = {n: table(spark, sf_small, n) for n in incremental.FACT_TABLES}
    part = lambda k: {n: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == k) for n, df in dealt.items()}
    files = []
    for k in [2, 0, 1, 0, 2, 1]:  # the last three are replays, after a snapshot that holds their orders
        incremental.apply_batch(spark, scratch, k, part(k), dims, compact_every=2)
        files.append(len(incremental.read_current(spark, scratch).inputFiles()))
    assert files[5] == files[3] and incremental.last_committed_batch(spark, scratch) == 2
    assert_same(incremental.read_current(spark, scratch), sf_small, SALES_TABLE_SQL)


def test_joins_of_a_batch_bypass_the_driver(spark, sf_small, scratch, monkeypatch):
    batches, dims = _year_batches(spark, sf_small)
    stage_gold, plans = incremental.retail.stage_gold, []

    def staged(silver):
        gold = stage_gold(silver)
        plans.append(gold._jdf.queryExecution().executedPlan().toString())
        return gold

    monkeypatch.setattr(incremental.retail, "stage_gold", staged)
    incremental.apply_batch(spark, scratch, 0, batches[0], incremental.prepare_dimensions(spark, scratch, dims))
    # only the list of attempts, one row for each batch, is broadcast
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plans[0])) <= {"attempt"} and "SortMergeJoin" in plans[0]
