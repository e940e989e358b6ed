from pyspark.sql import functions as F

from orderlake.plans import validation as v
from orderlake.plans.sales import table
from tests.oracle import assert_same


def test_report_matches_reference_sql(spark, sf_mid):
    assert_same(v.raw_input_validation(spark, sf_mid), sf_mid, v.RAW_INPUT_VALIDATION_SQL)


def test_quarantine_and_passing_account_for_every_line(spark, sf_small, scratch):
    result = v.validate_export(spark, sf_small, scratch)
    passing = spark.read.parquet(result.passing_path)
    quarantine = spark.read.parquet(result.quarantine_path)
    total = table(spark, sf_small, "order_items").count()
    assert passing.count() + quarantine.count() == total
    assert passing.where(F.col("order_id").isNull() | F.col("freight_value").isNull()).count() == 0
    assert passing.count() == passing.distinct().count()


def test_quarantined_checks_match_brute_force(spark, sf_small, scratch):
    result = v.validate_export(spark, sf_small, scratch)
    items = table(spark, sf_small, "order_items").toPandas()
    orders = set(table(spark, sf_small, "shop_orders").toPandas().order_id.dropna())
    products = set(table(spark, sf_small, "products").toPandas().product_id.dropna())
    sellers = set(table(spark, sf_small, "sellers").toPandas().seller_id.dropna())

    def checks(r):
        out = []
        if r.order_id is None:
            out.append("null_order")
        elif r.order_id not in orders:
            out.append("unknown_order")
        if r.product_id is not None and r.product_id not in products:
            out.append("unknown_product")
        if r.seller_id is not None and r.seller_id not in sellers:
            out.append("unknown_seller")
        if r.freight_value != r.freight_value or r.freight_value is None:
            out.append("null_freight")
        return out

    cols = list(items.columns)
    expected = {}
    for key, group in items.astype(object).where(items.notna(), None).groupby(cols, dropna=False):
        first = group.iloc[0]
        failed = checks(first)
        copies = len(group)
        if failed:
            expected[tuple(key)] = (sorted(failed + (["repeated_row"] if copies > 1 else [])), copies)
        elif copies > 1:
            expected[tuple(key)] = (["repeated_row"], copies - 1)
    got = {}
    for r in spark.read.parquet(result.quarantine_path).collect():
        key = tuple(None if x != x else x for x in (r[c] for c in cols))
        got[key] = (sorted(r.failed_checks), got.get(key, (None, 0))[1] + 1)
    norm = lambda d: {tuple("NaN" if x is None else x for x in k): val for k, val in d.items()}
    assert len(expected) > 0
    assert norm(got) == norm(expected)
