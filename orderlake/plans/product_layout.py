"""The sales table laid out so that one product's rows can be read without the rest of its category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans import retail
from orderlake.plans.build_steps import sales_table
from orderlake.plans.sqltext import SALES_TABLE
from orderlake.session import run_dir
from orderlake.sources.clustered import read_clustered, write_clustered

MAX_ROWS = 10_000


def write_by_product(sales: DataFrame, path: str, max_rows: int = MAX_ROWS) -> str:
    """Write the sales table by English category, each category's files holding consecutive ranges of products."""
    return write_clustered(sales, path, "english_category_name", "product_id", max_rows, "sales_table")


def read_product(spark: SparkSession, path: str, product_id: str, category: str | None) -> DataFrame:
    """One product's rows of a table that :func:`write_by_product` wrote; ``category`` is its English one."""
    found = read_clustered(spark, path, retail.GOLD_SCHEMA, "product_id", product_id, category)
    return found.select(*retail.GOLD_COLUMNS)


def sales_table_by_product(spark: SparkSession, folder: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """Write the sales table by product; per product its rows as read back, the files that hold it and its category's files.

    As files hold consecutive ranges, a file's range includes a product exactly if the file has rows of it.
    """
    path = write_by_product(sales_table(spark, folder), f"{run_dir(spark, 'sales_table_by_product')}/sales_table.parquet", max_rows)
    written = spark.read.schema(retail.GOLD_SCHEMA).parquet(path)
    pieces = written.groupBy("english_category_name", "product_id", F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))
    category = F.struct("english_category_name").alias("category")  # a null category is a category like any other
    products = pieces.groupBy(category, "product_id").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"))
    files = pieces.select(category, "file").distinct().groupBy("category").agg(F.count("*").alias("category_files"))
    return products.join(files, "category").select("product_id", "category.english_category_name", "rows", "files", "category_files")


#: Without the numbers of files, which depend on how the rows were dealt.
SALES_TABLE_BY_PRODUCT_SQL = f"""
SELECT product_id, english_category_name, COUNT(*) AS rows FROM ({SALES_TABLE}) GROUP BY 1, 2"""
