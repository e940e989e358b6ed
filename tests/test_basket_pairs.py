import pytest

from orderlake.plans import basket_pairs as bp
from orderlake.plans.sales import table
from tests.oracle import assert_same, assert_same_rows, rows_of_spark


def test_matches_reference_sql(spark, sf_mid):
    assert_same(bp.copurchased_product_pairs(spark, sf_mid), sf_mid, bp.COPURCHASED_PRODUCT_PAIRS_SQL)


@pytest.mark.parametrize("block_products", [1, 2, 3])
def test_blocks_do_not_change_the_pairs(spark, sf_small, block_products):
    lines = table(spark, sf_small, "order_items")
    expected = rows_of_spark(bp.product_pairs(lines, block_products=10**9))
    assert_same_rows(rows_of_spark(bp.product_pairs(lines, block_products=block_products)), expected)


def test_huge_order(spark):
    # made-up baskets: one order with 60 products, three small orders
    big = [("big", f"p{i:02d}") for i in range(60)]
    small = [("s1", "p01"), ("s1", "p02"), ("s2", "p01"), ("s2", "p02"), ("s3", "p03"), ("s3", "q1"), ("s4", "q1"), ("s4", "p03")]
    big2 = [("big2", f"p{i:02d}") for i in range(55, 65)]
    lines = spark.createDataFrame(big + small + big2, "order_id string, product_id string")
    got = {(r.product_a, r.product_b): r.orders for r in bp.product_pairs(lines, block_products=5).collect()}
    brute = {(r.product_a, r.product_b): r.orders for r in bp.product_pairs(lines, block_products=1000).collect()}
    assert got == brute
    assert got[("p01", "p02")] == 3 and got[("p03", "q1")] == 2 and got[("p55", "p56")] == 2
    assert ("p10", "p11") not in got
