import os
import shutil

import pytest
from pyspark.sql import functions as F

from orderlake.plans import upsert
from orderlake.sources.tables import read_if_present
from orderlake.streaming import jobs
from orderlake.streaming.sources import table_stream


def test_stream_reads_folders_behind_an_address(spark, sf_small, scratch):
    for name in ("shop_orders", "order_items"):
        rows = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        rows.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    from_folder = jobs.stream_dedup_orders(spark, f"file://{scratch}")
    from_file = jobs.stream_dedup_orders(spark, sf_small)
    assert from_folder.count() == from_file.count() > 0
    assert from_folder.exceptAll(from_file.select(from_folder.columns)).count() == 0


def test_stream_of_an_absent_table_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        table_stream(spark, f"{scratch}/nowhere", "shop_orders")


def test_only_absent_tables_count_as_empty(spark, scratch):
    assert read_if_present(spark, f"{scratch}/none", "a int") is None
    spark.range(3).write.parquet(f"{scratch}/log")
    part = next(f for f in os.listdir(f"{scratch}/log") if f.endswith(".parquet"))
    shutil.copy(__file__, f"{scratch}/log/{part}")  # not a Parquet file
    with pytest.raises(Exception, match="(?i)parquet|checksum"):
        upsert._log(spark, scratch)
