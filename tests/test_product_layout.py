from collections import defaultdict

from orderlake.plans import product_layout as p
from orderlake.plans.build_steps import sales_table
from orderlake.sources.clustered import file_ranges, files_with
from tests.oracle import assert_frames_equal, assert_same, duck


def test_matches_reference_sql(spark, sf_mid):
    found = p.sales_table_by_product(spark, sf_mid, max_rows=40)
    assert_same(found.drop("files", "category_files"), sf_mid, p.SALES_TABLE_BY_PRODUCT_SQL)
    totals = defaultdict(lambda: [0, 0, 0])
    for r in found.collect():
        own = totals[r.english_category_name]
        own[0], own[1], own[2] = own[0] + r.files, own[1] + 1, r.category_files
    assert all(files <= products + in_all - 1 for files, products, in_all in totals.values())


def test_one_product_is_read_from_few_files(spark, sf_mid, scratch):
    sales = sales_table(spark, sf_mid)
    path = p.write_by_product(sales, f"{scratch}/sales", max_rows=40)
    p.write_by_product(sales, path, max_rows=40)  # a rerun replaces the table
    written = spark.read.schema(p.retail.GOLD_SCHEMA).parquet(path)
    assert_frames_equal(written.select(sales.columns), sales)

    ranges = defaultdict(list)
    for r in file_ranges(spark, path).collect():
        assert r.rows <= 40
        ranges[r.partition].append((r.least, r.greatest))
    for files in ranges.values():
        files.sort()
        assert all(a[1] <= b[0] for a, b in zip(files, files[1:]))
    largest = max(ranges, key=lambda c: len(ranges[c]))
    assert len(ranges[largest]) > 10 and None in ranges

    sizes = duck(sf_mid).sql(f"SELECT english_category_name, product_id, rows FROM ({p.SALES_TABLE_BY_PRODUCT_SQL}) ORDER BY rows DESC, 2").fetchall()
    for category, product, rows in [sizes[0], sizes[-1], next(s for s in sizes if s[0] == largest and s[2] < 5), next(s for s in sizes if s[0] is None)]:
        found = p.read_product(spark, path, product, category)
        assert found.count() == rows and {r.product_id for r in found.collect()} == {product}
        assert len(files_with(spark, path, product, category)) <= 2 + rows // 40
    assert p.read_product(spark, path, "no such product", largest).count() == 0
