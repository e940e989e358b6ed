import random
from datetime import datetime, timedelta

from orderlake.operators.ranking import previous_in_group
from orderlake.plans.price_history import with_previous_price


def test_a_product_with_most_sales_is_searched_across_partitions(spark):
    rng = random.Random(4)
    start = datetime(2022, 1, 1)
    products = ["hot"] * 8 + ["b", "c"]
    rows = [(rng.choice(products), start + timedelta(hours=rng.randrange(700)), float(rng.randrange(9))) for _ in range(1500)]
    rows += [("once", start, 1.0), (None, start, 2.0)]
    lines = spark.createDataFrame(rows, "product_id string, purchased_at timestamp_ntz, price double")
    expected = []
    for product, at, price in rows:
        earlier = [(t, p) for other, t, p in rows if other == product and t < at]
        latest = max((t for t, _ in earlier), default=None)
        before = min((p for t, p in earlier if t == latest), default=None)
        if product is not None:
            expected.append((product, at, price, latest, before, None if before is None else price - before))
    got = with_previous_price(lines.where("product_id is not null")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_groups_that_fill_several_partitions(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps the small partitions of this test apart
    try:
        rows = [(g, i) for g, n in (("a", 1), ("b", 400), ("c", 2), ("d", 90)) for i in range(n)]
        got = previous_in_group(spark.createDataFrame(rows, "g string, i int").repartition(3), "g", "i", ["i"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sorted((r.g, r.i) for r in got) == sorted(rows)
    assert all(r.previous_i == (r.i - 1 if r.i else None) for r in got)
