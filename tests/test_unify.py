import pytest

from orderlake.plans import retail
from orderlake.plans.unify import ExportMapping, map_table, unify_exports


def test_mapping_renames_converts_and_tags(spark):
    # made-up export rows of another country
    src = spark.createDataFrame(
        [("A1", 1, "P", "S", "2022-01-02T03:04:05", 1999, None)],
        "ref string, line int, sku string, vendor string, ship string, cents long, fcents long",
    )
    exprs = {"order_id": "lower(ref)", "order_item_id": "line", "product_id": "sku", "seller_id": "vendor",
             "shipping_limit_date": "replace(ship, 'T', ' ')", "price": "cents / 100.0",
             "freight_value": "fcents / 100.0"}
    row = map_table("order_items", src, exprs, "XX").collect()[0]
    assert row.country == "XX" and row.order_id == "a1" and row.price == 19.99 and row.freight_value is None
    assert row.shipping_limit_date == "2022-01-02 03:04:05"
    assert map_table("order_items", src, exprs, "XX").columns == ["country", *retail.RAW_SCHEMAS["order_items"].names]


def test_missing_source_column_raises(spark):
    src = spark.createDataFrame([("a",)], "order_id string")
    with pytest.raises(ValueError, match="no source"):
        map_table("order_items", src, {}, "XX")


def test_union_over_countries(spark, sf_small):
    from orderlake.plans.sales import table

    tables = {n: table(spark, sf_small, n) for n in retail.RAW_TABLES}
    out = unify_exports({"A": (ExportMapping("A"), tables), "B": (ExportMapping("B"), tables)})
    assert set(out) == set(retail.RAW_TABLES)
    items = out["order_items"]
    assert items.where("country = 'A'").count() == items.where("country = 'B'").count() == tables["order_items"].count()


def test_countries_with_the_same_ids_keep_their_own_sales(spark, sf_small):
    from orderlake.plans.build_steps import sales_table
    from orderlake.plans.countries import build_by_country
    from orderlake.plans.sales import table
    from tests.oracle import assert_frames_equal

    tables = {n: table(spark, sf_small, n) for n in retail.RAW_TABLES}
    both = build_by_country({"A": tables, "B": tables})
    for country in "AB":
        assert_frames_equal(both.where(f"country = '{country}'").drop("country"), sales_table(spark, sf_small))
