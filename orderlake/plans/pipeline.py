"""The batch job: raw tables -> bronze -> silver -> partitioned sales table.

``run_pipeline`` is the whole run.  Each layer is written and then read back
for the next one, so a lost executor recomputes from the last written layer,
never from the raw input, and every layer is replaced on rerun.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.plans import retail
from orderlake.plans.sqltext import SALES_TABLE
from orderlake.session import run_dir
from orderlake.sources.layers import read_layer_table, read_partition, write_layer, write_partitioned
from orderlake.sources.tables import catalog_key, load_catalog

BRONZE, SILVER = "bronze", "silver"


@dataclass
class PipelineConfig:
    """Where the job reads and writes, which tables it loads and how gold is partitioned.

    ``files`` are file names under ``input_folder``; each becomes a catalog
    table named by :func:`orderlake.sources.tables.catalog_key`.
    """

    input_folder: str
    output_folder: str
    bronze_layer: str = "bronze_layer"
    silver_layer: str = "silver_layer"
    gold_layer: str = "gold_layer"
    files: list[str] = field(default_factory=lambda: [f"{t}.parquet" for t in retail.RAW_TABLES])
    partition_columns: list[str] = field(default_factory=lambda: list(retail.DEFAULT_PARTITION_COLUMNS))
    input_format: str = "parquet"
    gold_table: str = "sales_table"
    csv_options: dict = field(default_factory=dict)

    @classmethod
    def from_mapping(cls, cfg: Mapping) -> "PipelineConfig":
        """Build from a nested mapping shaped ``{paths: {...}, files: [...], partition_columns: [...]}``."""
        paths = cfg.get("paths") or {}
        missing = [k for k in ("input_folder", "output_folder") if not paths.get(k)]
        if missing:
            raise ValueError(f"configuration lacks paths.{missing}")
        kwargs = {k: paths[k] for k in ("bronze_layer", "silver_layer", "gold_layer") if k in paths}
        for k in ("files", "partition_columns", "input_format", "gold_table", "csv_options"):
            if k in cfg:
                kwargs[k] = cfg[k]
        return cls(paths["input_folder"], paths["output_folder"], **kwargs)

    def layer(self, name: str) -> str:
        return f"{self.output_folder.rstrip('/')}/{name}"

    @property
    def gold_path(self) -> str:
        return f"{self.layer(self.gold_layer)}/{self.gold_table}.parquet"

    def validate(self) -> None:
        keys = [catalog_key(f) for f in self.files]
        unknown = sorted(set(keys) - set(retail.RAW_TABLES))
        absent = sorted(set(retail.RAW_TABLES) - set(keys))
        if unknown or absent:
            raise ValueError(f"files must name the eight raw tables; unknown {unknown}, missing {absent}")
        bad = [c for c in self.partition_columns if c not in retail.GOLD_COLUMNS]
        if not self.partition_columns or bad:
            raise ValueError(f"partition columns {bad or '[]'} are not sales table columns")
        if self.input_format not in ("parquet", "csv"):
            raise ValueError(f"unknown input format {self.input_format!r}")


@dataclass
class PipelineResult:
    bronze: dict[str, str]
    silver: dict[str, str]
    gold: str


def load_raw(spark: SparkSession, config: PipelineConfig) -> dict[str, DataFrame]:
    return load_catalog(
        spark, config.input_folder, config.files, config.input_format,
        schemas=retail.RAW_SCHEMAS, csv_options=config.csv_options,
        multiline_tables=retail.MULTILINE_TABLES,
    )


def build_bronze(spark: SparkSession, config: PipelineConfig) -> dict[str, str]:
    """Load the raw tables, type them and write one bronze table each."""
    return write_layer(retail.stage_bronze(load_raw(spark, config)), config.layer(config.bronze_layer), BRONZE)


def build_silver(spark: SparkSession, config: PipelineConfig, bronze: Mapping[str, str]) -> dict[str, str]:
    """Read bronze back, clean it and write one silver table each."""
    folder = config.layer(config.bronze_layer)
    tables = {k: read_layer_table(spark, folder, k, BRONZE) for k in bronze}
    return write_layer(retail.stage_silver(tables), config.layer(config.silver_layer), SILVER)


def build_gold(spark: SparkSession, config: PipelineConfig, silver: Mapping[str, str]) -> str:
    """Read silver back, roll up per order, join and write the partitioned sales table."""
    folder = config.layer(config.silver_layer)
    tables = {k: read_layer_table(spark, folder, k, SILVER) for k in silver}
    gold = retail.stage_gold(retail.stage_aggregates(tables))
    return write_partitioned(gold, config.gold_path, config.partition_columns, config.gold_table)


def run_pipeline(spark: SparkSession, config: PipelineConfig | Mapping) -> PipelineResult:
    """Run the whole job; every layer is overwritten, so a rerun gives the same tables.

    Configuration errors raise before anything is written; a failed load or
    write raises an error naming the table and path.
    """
    if not isinstance(config, PipelineConfig):
        config = PipelineConfig.from_mapping(config)
    config.validate()
    bronze = build_bronze(spark, config)
    silver = build_silver(spark, config, bronze)
    gold = build_gold(spark, config, silver)
    return PipelineResult(bronze, silver, gold)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """The written sales table, with partition values read back as text, unchanged."""
    return spark.read.schema(retail.GOLD_SCHEMA).parquet(path).select(*retail.GOLD_COLUMNS)


def _layer_report(spark: SparkSession, paths: Mapping[str, str], with_timestamps: bool) -> DataFrame:
    parts = []
    for key, path in paths.items():
        df = spark.read.parquet(path)
        cols = [
            F.lit(key).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.lit(len(df.columns)).cast(T.IntegerType()).alias("columns"),
        ]
        if with_timestamps:
            n_ts = sum(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields)
            cols.append(F.lit(n_ts).cast(T.IntegerType()).alias("timestamp_columns"))
        parts.append(df.agg(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _config(spark: SparkSession, folder: str, job: str) -> PipelineConfig:
    return PipelineConfig(input_folder=folder, output_folder=run_dir(spark, job))


# --- queries ----------------------------------------------------------------

def sales_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job on the raw tables in ``folder`` and return the written sales table."""
    result = run_pipeline(spark, _config(spark, folder, "sales_table_build"))
    return read_gold(spark, result.gold)


SALES_TABLE_BUILD_SQL = SALES_TABLE


def bronze_layer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the bronze layer and report rows, columns and timestamp columns per table."""
    config = _config(spark, folder, "bronze_layer_build")
    config.validate()
    return _layer_report(spark, build_bronze(spark, config), with_timestamps=True)


BRONZE_LAYER_BUILD_SQL = """
SELECT 'shop_orders' AS table_name, COUNT(*) AS rows, CAST(8 AS INTEGER) AS columns,
       CAST(5 AS INTEGER) AS timestamp_columns FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*), 7, 1 FROM order_items
UNION ALL SELECT 'order_payments', COUNT(*), 5, 0 FROM order_payments
UNION ALL SELECT 'order_reviews', COUNT(*), 7, 2 FROM order_reviews
UNION ALL SELECT 'customers', COUNT(*), 5, 0 FROM customers
UNION ALL SELECT 'sellers', COUNT(*), 4, 0 FROM sellers
UNION ALL SELECT 'products', COUNT(*), 9, 0 FROM products
UNION ALL SELECT 'category_translation', COUNT(*), 2, 0 FROM category_translation"""


def silver_layer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write bronze and silver layers and report rows and columns of each silver table."""
    config = _config(spark, folder, "silver_layer_build")
    config.validate()
    silver = build_silver(spark, config, build_bronze(spark, config))
    return _layer_report(spark, silver, with_timestamps=False)


SILVER_LAYER_BUILD_SQL = """
SELECT 'shop_orders' AS table_name, COUNT(*) AS rows, CAST(5 AS INTEGER) AS columns FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*), 6 FROM order_items
UNION ALL SELECT 'order_payments', COUNT(*), 2 FROM order_payments
UNION ALL SELECT 'order_reviews', COUNT(*), 4 FROM order_reviews
UNION ALL SELECT 'customers', COUNT(*), 5 FROM customers
UNION ALL SELECT 'sellers', COUNT(*), 4 FROM sellers
UNION ALL SELECT 'products', COUNT(*), 9 FROM products
UNION ALL SELECT 'category_translation', COUNT(*), 2 FROM category_translation"""


def _write_gold_from_raw(spark: SparkSession, folder: str, job: str) -> str:
    from orderlake.plans.build_steps import sales_table

    path = f"{run_dir(spark, job)}/sales_table.parquet"
    return write_partitioned(sales_table(spark, folder), path, retail.DEFAULT_PARTITION_COLUMNS, "sales_table")


def gold_layer_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales table partitioned by English category; rows per partition as read back."""
    path = _write_gold_from_raw(spark, folder, "gold_layer_write")
    return read_gold(spark, path).groupBy("english_category_name").agg(F.count(F.lit(1)).alias("rows"))


GOLD_LAYER_WRITE_SQL = f"""
SELECT english_category_name, COUNT(*) AS rows FROM ({SALES_TABLE}) GROUP BY english_category_name"""

DEFAULT_CATEGORY = "lamps_kids"


def gold_category_read(spark: SparkSession, folder: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Write the sales table, then read back one category's partition only."""
    path = _write_gold_from_raw(spark, folder, "gold_category_read")
    df = read_partition(spark, path, retail.GOLD_SCHEMA, "english_category_name", category)
    return df.select(*retail.GOLD_COLUMNS)


GOLD_CATEGORY_READ_SQL = f"""
SELECT * FROM ({SALES_TABLE}) WHERE english_category_name = 'lamps_kids'"""


def _table_report(tables: Mapping[str, DataFrame], value_cols: Mapping[str, str] | None = None) -> DataFrame:
    parts = []
    for key, df in tables.items():
        cols = [F.lit(key).alias("table_name"), F.count(F.lit(1)).alias("rows")]
        if value_cols is None:
            cols.append(F.lit(len(df.columns)).cast(T.IntegerType()).alias("columns"))
        else:
            cols.append(F.sum(value_cols[key]).cast("double").alias("value_sum"))
        parts.append(df.agg(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the eight raw files as a named catalog (``data_<table>``); rows and columns per table."""
    catalog = load_catalog(
        spark, folder, [f"{t}.parquet" for t in retail.RAW_TABLES], schemas=retail.RAW_SCHEMAS,
        prefix="data_", strip=(".parquet", ".csv", "_dataset"),
    )
    return _table_report(catalog)


CATALOG_LOAD_SQL = """
SELECT 'data_shop_orders' AS table_name, COUNT(*) AS rows, CAST(8 AS INTEGER) AS columns FROM shop_orders
UNION ALL SELECT 'data_order_items', COUNT(*), 7 FROM order_items
UNION ALL SELECT 'data_order_payments', COUNT(*), 5 FROM order_payments
UNION ALL SELECT 'data_order_reviews', COUNT(*), 7 FROM order_reviews
UNION ALL SELECT 'data_customers', COUNT(*), 5 FROM customers
UNION ALL SELECT 'data_sellers', COUNT(*), 4 FROM sellers
UNION ALL SELECT 'data_products', COUNT(*), 9 FROM products
UNION ALL SELECT 'data_category_translation', COUNT(*), 2 FROM category_translation"""

AGGREGATE_VALUES = {
    "aggregated_reviews": "review_score",
    "aggregated_order_payments": "total_payment",
    "aggregated_order_items": "total_order_value",
}


def stage_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """The three per-order roll-ups of the silver tables: rows and summed value of each."""
    from orderlake.plans.build_steps import silver_catalog

    tables = retail.stage_aggregates(silver_catalog(spark, folder))
    return _table_report({k: tables[k] for k in AGGREGATE_VALUES}, AGGREGATE_VALUES)


STAGE_AGGREGATES_SQL = """
SELECT 'aggregated_reviews' AS table_name, COUNT(*) AS rows, CAST(SUM(s) AS DOUBLE) AS value_sum
FROM (SELECT AVG(review_score) AS s FROM order_reviews WHERE order_id IS NOT NULL GROUP BY order_id)
UNION ALL SELECT 'aggregated_order_payments', COUNT(*), SUM(s)
FROM (SELECT COALESCE(SUM(payment_value), 0) AS s FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id)
UNION ALL SELECT 'aggregated_order_items', COUNT(*), SUM(s)
FROM (SELECT COALESCE(SUM(price), 0) AS s FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id)"""
