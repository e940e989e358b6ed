"""Checks of the raw export for broken keys, orphans and repeats, with a
quarantine for failing order lines.

Order lines are checked at the grain of distinct rows with a count of their
copies, so a row repeated millions of times is one row in every join and
shuffle.  The passing table holds one copy of every row that fails nothing.
Its other copies and every copy of a failing row go to the quarantine, each with
the checks it fails, so the two tables together equal the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.sales import table
from orderlake.session import run_dir


def _flag_unknown(df: DataFrame, key: str, ref: DataFrame, ref_key: str, flag: str) -> DataFrame:
    """Add ``flag``: true when ``key`` is non-null and absent from ``ref``."""
    known = ref.where(F.col(ref_key).isNotNull()).select(F.col(ref_key).alias(key)).distinct().withColumn("_known", F.lit(True))
    joined = df.join(known, key, "left")
    return joined.withColumn(flag, F.col(key).isNotNull() & F.col("_known").isNull()).drop("_known")


def _report(table_name: str, counts: DataFrame, checks: list[str]) -> DataFrame:
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("violations")) for c in checks]))
    return counts.select(stacked.alias("s")).select(
        F.lit(table_name).alias("table_name"), "s.check_name", F.coalesce("s.violations", F.lit(0)).cast("bigint").alias("violations")
    )


LINE_CHECKS = ("null_order", "unknown_order", "unknown_product", "unknown_seller", "null_freight")


def checked_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order-line rows with ``_copies`` and one boolean column per line check."""
    items = table(spark, folder, "order_items")
    grouped = items.groupBy(*items.columns).agg(F.count(F.lit(1)).alias("_copies"))
    flagged = _flag_unknown(grouped, "order_id", table(spark, folder, "shop_orders"), "order_id", "unknown_order")
    flagged = _flag_unknown(flagged, "product_id", table(spark, folder, "products"), "product_id", "unknown_product")
    flagged = _flag_unknown(flagged, "seller_id", table(spark, folder, "sellers"), "seller_id", "unknown_seller")
    return flagged.withColumns(
        {"null_order": F.col("order_id").isNull(), "null_freight": F.col("freight_value").isNull()}
    ).select(*items.columns, "_copies", *LINE_CHECKS)


def _failed(checks) -> Column:
    return F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in checks]))


@dataclass
class ValidationResult:
    report: DataFrame
    passing_path: str
    quarantine_path: str


def validate_export(spark: SparkSession, folder: str, out: str) -> ValidationResult:
    """Count violations per check and write passing and quarantined order lines under ``out``."""
    lines = checked_lines(spark, folder)
    item_cols = [c for c in lines.columns if c not in ("_copies", *LINE_CHECKS)]
    failed = _failed(LINE_CHECKS)
    passing_path, quarantine_path = f"{out}/order_items_passing.parquet", f"{out}/order_items_quarantine.parquet"
    lines.where(F.size(failed) == 0).select(*item_cols).write.mode("overwrite").parquet(passing_path)
    failing = lines.where(F.size(failed) > 0).select(
        *item_cols, F.when(F.col("_copies") > 1, F.array_append(failed, F.lit("repeated_row"))).otherwise(failed).alias("failed_checks"),
        F.col("_copies").alias("copies"),
    )
    extra_copies = lines.where((F.size(failed) == 0) & (F.col("_copies") > 1)).select(
        *item_cols, F.array(F.lit("repeated_row")).alias("failed_checks"), (F.col("_copies") - 1).alias("copies")
    )
    # every failing row is written as often as the export holds it
    quarantined = failing.unionByName(extra_copies).withColumn("copies", F.explode(F.array_repeat("copies", F.col("copies").cast("int"))))
    quarantined.drop("copies").write.mode("overwrite").parquet(quarantine_path)

    line_counts = lines.agg(
        *[F.sum(F.when(F.col(c), F.col("_copies"))).alias(c) for c in LINE_CHECKS],
        F.sum(F.col("_copies") - 1).alias("repeated_row"),
    )
    items_report = _report("order_items", line_counts, ["null_order", "unknown_order", "unknown_product", "unknown_seller", "repeated_row", "null_freight"])

    orders = table(spark, folder, "shop_orders")
    order_rows = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    cust = _flag_unknown(order_rows, "customer_id", table(spark, folder, "customers"), "customer_id", "u")
    orders_report = (
        _report("shop_orders", order_rows.agg(F.sum(F.col("_copies") - 1).alias("repeated_row")), ["repeated_row"])
        .unionByName(_report("shop_orders", per_key.agg(F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("repeated_key")), ["repeated_key"]))
        .unionByName(_report("shop_orders", cust.agg(F.sum(F.when(F.col("u"), F.col("_copies"))).alias("unknown_customer")), ["unknown_customer"]))
    )

    pays = _flag_unknown(table(spark, folder, "order_payments"), "order_id", orders, "order_id", "unknown_order")
    pays_report = _report("order_payments", pays.agg(F.count(F.when(F.col("unknown_order"), 1)).alias("unknown_order")), ["unknown_order"])

    reviews = _flag_unknown(table(spark, folder, "order_reviews"), "order_id", orders, "order_id", "unknown_order")
    per_review = reviews.where(F.col("review_id").isNotNull()).groupBy("review_id").agg(F.count(F.lit(1)).alias("n"))
    review_counts = reviews.agg(
        F.count(F.when(F.col("unknown_order"), 1)).alias("unknown_order"),
        F.count(F.when(F.col("review_score").isNull(), 1)).alias("null_score"),
    )
    reviews_report = (
        _report("order_reviews", review_counts, ["unknown_order"])
        .unionByName(_report("order_reviews", per_review.agg(F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("repeated_review_id")), ["repeated_review_id"]))
        .unionByName(_report("order_reviews", review_counts, ["null_score"]))
    )

    report = orders_report.unionByName(items_report).unionByName(pays_report).unionByName(reviews_report)
    return ValidationResult(report, passing_path, quarantine_path)


def raw_input_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per table and check; failing order lines are written to a quarantine table."""
    return validate_export(spark, folder, run_dir(spark, "raw_input_validation")).report


RAW_INPUT_VALIDATION_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL)
SELECT 'shop_orders' AS table_name, 'repeated_row' AS check_name,
       (SELECT COUNT(*) FROM shop_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS violations
UNION ALL SELECT 'shop_orders', 'repeated_key', COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM shop_orders
       WHERE order_id IS NOT NULL GROUP BY order_id) WHERE n > 1), 0)
UNION ALL SELECT 'shop_orders', 'unknown_customer', (SELECT COUNT(*) FROM shop_orders s WHERE customer_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id))
UNION ALL SELECT 'order_items', 'null_order', (SELECT COUNT(*) FROM order_items WHERE order_id IS NULL)
UNION ALL SELECT 'order_items', 'unknown_order', (SELECT COUNT(*) FROM order_items i WHERE order_id IS NOT NULL
       AND order_id NOT IN (SELECT order_id FROM o))
UNION ALL SELECT 'order_items', 'unknown_product', (SELECT COUNT(*) FROM order_items i WHERE product_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
UNION ALL SELECT 'order_items', 'unknown_seller', (SELECT COUNT(*) FROM order_items i WHERE seller_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id))
UNION ALL SELECT 'order_items', 'repeated_row',
       (SELECT COUNT(*) FROM order_items) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'order_items', 'null_freight', (SELECT COUNT(*) FROM order_items WHERE freight_value IS NULL)
UNION ALL SELECT 'order_payments', 'unknown_order', (SELECT COUNT(*) FROM order_payments WHERE order_id IS NOT NULL
       AND order_id NOT IN (SELECT order_id FROM o))
UNION ALL SELECT 'order_reviews', 'unknown_order', (SELECT COUNT(*) FROM order_reviews WHERE order_id IS NOT NULL
       AND order_id NOT IN (SELECT order_id FROM o))
UNION ALL SELECT 'order_reviews', 'repeated_review_id', COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n
       FROM order_reviews WHERE review_id IS NOT NULL GROUP BY review_id) WHERE n > 1), 0)
UNION ALL SELECT 'order_reviews', 'null_score', (SELECT COUNT(*) FROM order_reviews WHERE review_score IS NULL)"""
