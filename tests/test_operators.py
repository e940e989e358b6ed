import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import parse_timestamp, title_case, week_start
from orderlake.operators import (
    aggregate,
    bounded_broadcast,
    categorize,
    category_domain,
    chain_join,
    drop_columns,
    lookup_join,
    rename_columns,
    select_columns,
    to_timestamps,
    top_k_per_group,
)
from orderlake.operators.columns import is_categorical
from orderlake.operators.ranking import count_strictly_below, cumulative_counts, running_max_before
from orderlake.operators.sketches import approx_distinct
from orderlake.sources.csv import read_csv, write_csv
from orderlake.sources.layers import read_partition, write_partitioned


def test_title_case_cases(spark):
    cases = {
        "santa barbara d'oeste": "Santa Barbara D'Oeste", "mogi-guacu": "Mogi-Guacu", "sbc/sp": "Sbc/Sp",
        "4o centenario": "4O Centenario", "são paulo": "São Paulo", "águas": "Águas",
        "RIO DE JANEIRO": "Rio De Janeiro", "": "", " lead": " Lead", "trail ": "Trail ",
        "alice in wonderland": "Alice In Wonderland", None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", title_case("s").alias("t")).collect()}
    assert got == cases
    twice = df.select(title_case(title_case("s")).alias("t2"), title_case("s").alias("t")).collect()
    assert all(r.t == r.t2 for r in twice)


def test_parse_timestamp_formats(spark):
    df = spark.createDataFrame(
        [("2021-01-01",), ("2021-01-01 10:00",), ("2021-01-01 10:00:00.1234569",), (None,), ("",)], "s string"
    )
    got = [r.t for r in df.select(parse_timestamp("s").alias("t")).collect()]
    assert [str(t) if t else t for t in got] == [
        "2021-01-01 00:00:00", "2021-01-01 10:00:00", "2021-01-01 10:00:00.123456", None, None,
    ]
    assert dict(df.select(parse_timestamp("s").alias("t")).dtypes)["t"] == "timestamp_ntz"


@pytest.mark.parametrize("bad", ["x", "2021", "01/02/2021", "2021-02-30"])
def test_parse_timestamp_rejects_bad_text(spark, bad):
    df = spark.createDataFrame([(bad,)], "s string")
    with pytest.raises(Exception, match="unparseable timestamp"):
        df.select(parse_timestamp("s")).collect()


def test_parse_timestamp_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2021-03-28 02:30:00",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Lisbon")
        a = df.select(parse_timestamp("s").cast("string")).collect()[0][0]
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        b = df.select(parse_timestamp("s").cast("string")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert a == b == "2021-03-28 02:30:00"


def test_to_timestamps_is_idempotent_and_checks_columns(spark):
    df = spark.createDataFrame([("2021-01-01", "2021-01-01 10:00")], "date string, datetime string")
    once = to_timestamps(df, ["date", "datetime"])
    twice = to_timestamps(once, ["date", "datetime"])
    assert once.collect() == twice.collect()
    assert dict(once.dtypes) == {"date": "timestamp_ntz", "datetime": "timestamp_ntz"}
    with pytest.raises(ValueError):
        to_timestamps(df, ["missing"])


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([("2023-01-01 12:00:00",)], "s string")
    assert str(df.select(week_start(parse_timestamp("s"))).collect()[0][0]) == "2022-12-26"


def test_categorize_and_domain(spark):
    df = spark.createDataFrame(
        [("alice", "new york", "here"), ("bob", "los angeles", "there"), ("c", "chicago", "everywhere"), ("d", None, "nowhere")],
        "name string, city string, places string",
    )
    marked = categorize(df, "city")
    assert is_categorical(marked, "city") and not is_categorical(marked, "places")
    assert categorize(df, ["nope"]).columns == df.columns
    dom = category_domain(df, "places").orderBy("ordinal").collect()
    assert [(r.places, r.ordinal) for r in dom] == [("everywhere", 1), ("here", 2), ("nowhere", 3), ("there", 4)]


def test_drop_rename_select(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, Cc int")
    assert drop_columns(df, ["b"]).columns == ["a", "Cc"]
    for wrong in (["zzz"], ["cc"]):  # unknown, and known only in another case
        with pytest.raises(ValueError):
            drop_columns(df, wrong)
    assert drop_columns(df, "Cc").columns == ["a", "b"]
    assert rename_columns(df, {"a": "x", "nope": "y"}).columns == ["x", "b", "Cc"]
    assert select_columns(df, ["Cc", "a"]).columns == ["Cc", "a"]


def test_aggregate_null_and_nan_semantics(spark):
    rows = [("o1", 1.0, None, 1), ("o1", 2.0, None, 3), ("o2", None, None, None), ("o3", float("nan"), 5.0, 2), (None, 9.0, 9.0, 9)]
    df = spark.createDataFrame(rows, "k string, v double, w double, n long")
    out = {r.k: r for r in aggregate(df, "k", {"s": ("v", "sum"), "m": ("w", "mean"), "x": ("n", "max")}).collect()}
    assert set(out) == {"o1", "o2", "o3"}
    assert out["o1"].s == 3.0 and out["o1"].m is None and out["o1"].x == 3
    assert out["o2"].s == 0.0 and out["o2"].x is None
    assert out["o3"].s == 0.0 and out["o3"].m == 5.0


def test_lookup_join_semantics(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("z", 3)], "k string, v int")
    right = spark.createDataFrame([("a", "A", 10), (None, "N", 20)], "k string, name string, v int")
    plain = {r.v_x: r.name for r in lookup_join(left, right, "k", "left").collect()}
    assert plain == {1: "A", 2: None, 3: None}
    safe = {r.v_x: r.name for r in lookup_join(left, right, "k", "left", null_safe=True).collect()}
    assert safe == {1: "A", 2: "N", 3: None}
    assert lookup_join(left, right, "k", "inner").columns == ["k", "v_x", "name", "v_y"]
    chained = chain_join([left, right.select("k", "name")], "k")
    assert chained.count() == 1


def test_bounded_broadcast_respects_bound(spark):
    df = spark.range(10)
    assert "broadcast" in bounded_broadcast(df, 100)._jdf.queryExecution().logical().toString().lower()
    assert bounded_broadcast(df, 5) is df


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("g", i, f"p{i}") for i in range(10)] + [("h", 1, "q")], "g string, v int, p string")
    top = top_k_per_group(df, "g", [F.col("v").desc(), F.col("p")], 3).collect()
    assert sorted((r.g, r.rank, r.p) for r in top) == [("g", 1, "p9"), ("g", 2, "p8"), ("g", 3, "p7"), ("h", 1, "q")]


def test_ranks_match_brute_force(spark):
    rnd = random.Random(5)
    vals = [rnd.choice([None, *range(40)]) for _ in range(500)]
    groups = [rnd.choice("abc") for _ in vals]
    df = spark.createDataFrame(list(zip(range(len(vals)), groups, vals)), "id int, g string, v int").repartition(7)
    below = {r.id: r.c for r in count_strictly_below(df, "v", "c").collect()}
    for i, v in enumerate(vals):
        assert below[i] == (None if v is None else sum(1 for w in vals if w is not None and w < v))
    desc = {r.id: r.c for r in count_strictly_below(df, "v", "c", descending=True).collect()}
    for i, v in enumerate(vals):
        assert desc[i] == (None if v is None else sum(1 for w in vals if w is not None and w > v))
    cum = {(r.g, r.v): (r.n, r.below, r.upto) for r in cumulative_counts(df.where("v is not null"), ["g"], "v").collect()}
    for (g, v), (n, b, u) in cum.items():
        members = [w for w, h in zip(vals, groups) if h == g and w is not None]
        assert (n, b, u) == (len(members), sum(w < v for w in members), sum(w <= v for w in members))


def test_running_max_before_matches_brute_force(spark):
    rnd = random.Random(9)
    vals = [rnd.randint(0, 1000) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(vals)), "pos int, v int")
    got = {r.pos: r.m for r in running_max_before(df, ["pos"], "v", "m").collect()}
    for i in range(len(vals)):
        assert got[i] == (max(vals[:i]) if i else None)


def test_running_max_over_many_partitions(spark):
    rows = spark.range(1_000_000).select(F.col("id").alias("pos"), F.pmod(F.xxhash64("id"), F.lit(10**9)).alias("v"))
    settings = {"spark.sql.exchange.reuse": "false", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for reuse in (True, False):
        for key, value in ({} if reuse else settings).items():
            spark.conf.set(key, value)
        got = running_max_before(rows, ["pos"], "v", "m").select("pos", "v", "m").orderBy("pos").toPandas()
        for key in settings:
            spark.conf.unset(key)
        assert len(got) == 1_000_000
        assert (got.m[1:].to_numpy() == got.v.cummax()[:-1].to_numpy()).all()


def test_distinct_sketch_is_exact_for_small_groups_and_close_for_large_ones(spark):
    small = spark.createDataFrame([("a", f"u{i % 7}") for i in range(50)] + [("b", "x")], "g string, u string")
    assert {r.g: r.e for r in approx_distinct(small, "g", "u", "e").collect()} == {"a": 7.0, "b": 1.0}
    big = spark.range(900_000).select((F.col("id") % 3).alias("g"), (F.col("id") % 450_000).cast("string").alias("u"))
    found = approx_distinct(big, "g", "u", "e").collect()
    assert len(found) == 3 and all(abs(r.e - 150_000) / 150_000 < 0.05 for r in found)


def test_csv_round_trip_and_rejection(spark, scratch):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType()), T.StructField("txt", T.StringType())])
    # made-up review texts with quotes, line breaks and padding
    rows = [("01037", 5, 'a, "b"\r\nc\n d  '), ("x", None, None), ("y", 1, ""), ("z", 2, "  pad  "), ("w", 3, "emoji \U0001F600\rCR")]
    df = spark.createDataFrame(rows, schema)
    write_csv(df, os.path.join(scratch, "ok"))
    back = read_csv(spark, os.path.join(scratch, "ok"), schema)
    assert sorted(back.collect()) == sorted(df.collect())
    bad_dir = os.path.join(scratch, "bad")
    os.makedirs(bad_dir)
    with open(os.path.join(bad_dir, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write("id,n,txt\na,notanumber,t\n")
    with pytest.raises(Exception):
        read_csv(spark, bad_dir, schema).collect()
    bom_dir = os.path.join(scratch, "bom")
    os.makedirs(bom_dir)
    with open(os.path.join(bom_dir, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write("﻿id,n,txt\nNA,1,t")
    got = read_csv(spark, bom_dir, schema, null_tokens=["NA"]).collect()
    assert got[0].id is None and got[0].n == 1


def test_partitioned_write_folders_and_pruned_read(spark, scratch):
    df = spark.createDataFrame([("p1", "a", 1), ("p2", "a/b", 2), ("p3", None, 3)], "product_id string, k string, v long")
    path = write_partitioned(df, os.path.join(scratch, "t"), ["k"])
    assert sorted(d for d in os.listdir(path) if d.startswith("k=")) == ["k=__HIVE_DEFAULT_PARTITION__", "k=a", "k=a%2Fb"]
    schema = "product_id string, v long, k string"
    assert [r.product_id for r in read_partition(spark, path, T._parse_datatype_string(schema), "k", "a/b").collect()] == ["p2"]
    assert [r.product_id for r in read_partition(spark, path, T._parse_datatype_string(schema), "k", None).collect()] == ["p3"]
    plan = read_partition(spark, path, T._parse_datatype_string(schema), "k", "a")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(k" in plan


def test_scale_settings_size_shuffles_to_input():
    from orderlake.session import scale_settings

    small = scale_settings(10 << 20, 8)
    big = scale_settings(100 << 40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)


def test_csv_schema_inference_after_null_markers(spark, scratch):
    folder = os.path.join(scratch, "infer")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write("id,qty,price,flag,stamp,note\n")
        fh.write("a,1,2.5,true,2021-01-01 10:00:00,NA\n")
        fh.write("b,NA,3,false,2021-01-02,x\n")
        fh.write("c,7,NaN,,2021-01-03 00:00:00,\n")
    df = read_csv(spark, folder)
    assert dict(df.dtypes) == {"id": "string", "qty": "bigint", "price": "double", "flag": "boolean",
                               "stamp": "string", "note": "string"}
    rows = {r.id: r for r in df.collect()}
    assert rows["b"].qty is None and rows["c"].price is None and rows["a"].note is None and rows["c"].flag is None


def test_run_folders_live_under_the_shared_checkpoint_folder(spark):
    from orderlake.session import run_dir, shared_dir

    base = shared_dir(spark)
    assert base == shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(f"{base}/orderlake/job-") and b.startswith(f"{base}/orderlake/job-")
