import os

import pytest

from orderlake.plans import pipeline as p
from orderlake.plans import retail
from orderlake.sources.layers import LayerWriteError
from orderlake.sources.tables import TableLoadError
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query,sql",
    [
        (p.sales_table_build, p.SALES_TABLE_BUILD_SQL),
        (p.bronze_layer_build, p.BRONZE_LAYER_BUILD_SQL),
        (p.silver_layer_build, p.SILVER_LAYER_BUILD_SQL),
        (p.gold_layer_write, p.GOLD_LAYER_WRITE_SQL),
        (p.gold_category_read, p.GOLD_CATEGORY_READ_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_reference_sql(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), sf_mid, sql)


def test_rerun_overwrites_every_layer(spark, sf_small, scratch):
    config = p.PipelineConfig(input_folder=sf_small, output_folder=scratch)
    first = p.run_pipeline(spark, config)
    n1 = p.read_gold(spark, first.gold).count()
    second = p.run_pipeline(spark, config)
    assert p.read_gold(spark, second.gold).count() == n1
    for path in second.bronze.values():
        assert os.path.isdir(path)
    cats = [d for d in os.listdir(second.gold) if d.startswith("english_category_name=")]
    assert "english_category_name=__HIVE_DEFAULT_PARTITION__" in cats


def test_config_from_mapping_and_validation(sf_small, scratch):
    cfg = p.PipelineConfig.from_mapping(
        {"paths": {"input_folder": sf_small, "output_folder": scratch, "gold_layer": "g"},
         "partition_columns": ["english_category_name"]}
    )
    assert cfg.gold_path.endswith("/g/sales_table.parquet")
    with pytest.raises(ValueError):
        p.PipelineConfig.from_mapping({"paths": {"input_folder": sf_small}})
    bad = p.PipelineConfig(input_folder=sf_small, output_folder=scratch, partition_columns=["nope"])
    with pytest.raises(ValueError):
        bad.validate()


def test_missing_input_names_table_and_path(spark, scratch):
    config = p.PipelineConfig(input_folder=os.path.join(scratch, "absent"), output_folder=scratch)
    with pytest.raises(TableLoadError, match="shop_orders"):
        p.run_pipeline(spark, config)


def test_failed_write_names_table_and_path(spark, sf_small, scratch):
    blocker = os.path.join(scratch, "bronze_layer")
    with open(blocker, "w") as fh:  # a file where the layer folder should go
        fh.write("x")
    config = p.PipelineConfig(input_folder=sf_small, output_folder=scratch)
    with pytest.raises(LayerWriteError, match=r"failed to write table \w+ to .*bronze_layer"):
        p.run_pipeline(spark, config)


def test_bronze_and_silver_schemas(spark, sf_small, scratch):
    config = p.PipelineConfig(input_folder=sf_small, output_folder=scratch)
    result = p.run_pipeline(spark, config)
    orders = spark.read.parquet(result.bronze["shop_orders"])
    assert dict(orders.dtypes)["order_approved_at"] == "timestamp_ntz"
    products = spark.read.parquet(result.bronze["products"])
    assert products.schema["product_category_name"].metadata.get("categorical") is True
    items = spark.read.parquet(result.silver["order_items"])
    assert "shipping_limit_date" not in items.columns
    gold = p.read_gold(spark, result.gold)
    assert gold.columns == retail.GOLD_COLUMNS


def test_catalog_and_roll_up_reports(spark, sf_mid):
    assert_same(p.catalog_load(spark, sf_mid), sf_mid, p.CATALOG_LOAD_SQL)
    assert_same(p.stage_aggregates(spark, sf_mid), sf_mid, p.STAGE_AGGREGATES_SQL)


def test_catalog_key_naming():
    from orderlake.sources.tables import catalog_key

    assert catalog_key("shop_orders_dataset.csv", "data_", (".csv", "shop_", "_dataset")) == "data_orders"
    assert catalog_key("raw/product_category_name_translation.csv", "data_", (".csv",)) == (
        "data_product_category_name_translation"
    )


def test_command_line_runs_the_job(spark, sf_small, scratch):
    import json

    from orderlake.__main__ import main

    cfg = os.path.join(scratch, "job.json")
    with open(cfg, "w") as fh:
        json.dump({"paths": {"input_folder": sf_small, "output_folder": os.path.join(scratch, "lake")}}, fh)
    assert main(["--config", cfg]) == 0
    assert p.read_gold(spark, os.path.join(scratch, "lake", "gold_layer", "sales_table.parquet")).count() > 0


def test_pipeline_from_csv_export(spark, sf_small, scratch):
    from orderlake.sources.csv import write_csv
    from orderlake.sources.tables import read_table

    export = os.path.join(scratch, "csv")
    for name, schema in retail.RAW_SCHEMAS.items():
        write_csv(read_table(spark, sf_small, name, schema), os.path.join(export, f"{name}.csv"))
    config = p.PipelineConfig(
        input_folder=export, output_folder=os.path.join(scratch, "lake"), input_format="csv",
        files=[f"{t}.csv" for t in retail.RAW_TABLES],
    )
    from_csv = p.read_gold(spark, p.run_pipeline(spark, config).gold)
    from tests.oracle import assert_frames_equal
    from orderlake.plans.build_steps import sales_table

    assert_frames_equal(from_csv, sales_table(spark, sf_small))
