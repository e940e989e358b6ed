"""Sales per English product category: revenue, shares, best sellers, cancellations,
package sizes, untranslated categories, price quantiles and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import week_start
from orderlake.operators.joins import lookup_join
from orderlake.operators.ranking import cumulative_counts
from orderlake.operators.sketches import approx_distinct
from orderlake.operators.topk import top_k_per_group
from orderlake.plans.sales import (
    CATEGORIES_CTE,
    CURRENT_STATUS_CTE,
    LOST_STATUSES,
    SALES_LINES_CTE,
    current_status,
    order_buyers,
    product_categories,
    sales_lines,
    table,
    with_share,
)
from orderlake.plans.sqltext import week


def categorized_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines with the English category of their product (null if none)."""
    lines = sales_lines(table(spark, folder, "order_items"), table(spark, folder, "shop_orders"))
    cats = product_categories(table(spark, folder, "products"), table(spark, folder, "category_translation"))
    return lines.join(cats, "product_id", "left")


def true_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, orders, revenue and freight per English category from orders joined to lines."""
    return categorized_lines(spark, folder).groupBy("english_category_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )


TRUE_CATEGORY_SALES_SQL = f"""
WITH {SALES_LINES_CTE}, {CATEGORIES_CTE}
SELECT pc.english_category_name, COUNT(*) AS lines, COUNT(DISTINCT sl.order_id) AS orders,
       SUM(sl.price) AS revenue, SUM(sl.freight_value) AS freight
FROM sl LEFT JOIN pc ON pc.product_id = sl.product_id GROUP BY pc.english_category_name"""


def top_products_per_category(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products of each English category by units, then revenue."""
    per_product = (
        categorized_lines(spark, folder)
        .where(F.col("english_category_name").isNotNull())
        .groupBy("english_category_name", "product_id")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"))
    )
    top = top_k_per_group(
        per_product, "english_category_name",
        [F.col("units").desc(), F.col("revenue").desc(), F.col("product_id").asc()], k,
    )
    return top.select("english_category_name", "rank", "product_id", "units", "revenue")


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {SALES_LINES_CTE}, {CATEGORIES_CTE},
pp AS (SELECT pc.english_category_name, sl.product_id, COUNT(*) AS units, SUM(sl.price) AS revenue
       FROM sl JOIN pc ON pc.product_id = sl.product_id
       WHERE pc.english_category_name IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY english_category_name
                 ORDER BY units DESC, revenue DESC, product_id) AS INTEGER) AS rank FROM pp)
SELECT english_category_name, rank, product_id, units, revenue FROM rk WHERE rank <= 5"""


def weekly_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per English category and Monday week, empty weeks as zero.

    Every category gets every week from the first to the last week holding
    a sales line; the dense grid is built per category with ``sequence`` and
    ``explode``, then the weekly totals are joined onto it.
    """
    lines = categorized_lines(spark, folder).withColumn("week_start", week_start("purchased_at"))
    weekly = lines.groupBy("english_category_name", "week_start").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue")
    )
    bounds = lines.agg(F.struct(F.min("week_start").alias("first"), F.max("week_start").alias("last"))).scalar()
    grid = weekly.select("english_category_name").distinct().select(
        "english_category_name",
        F.explode(F.sequence(bounds.getField("first"), bounds.getField("last"), F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )
    dense = lookup_join(grid, weekly, ["english_category_name", "week_start"], "left", null_safe=True)
    return dense.select(
        "english_category_name", "week_start",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


WEEKLY_CATEGORY_SALES_SQL = f"""
WITH {SALES_LINES_CTE}, {CATEGORIES_CTE},
lw AS (SELECT pc.english_category_name, {week('sl.purchased_at')} AS week_start, sl.price
       FROM sl LEFT JOIN pc ON pc.product_id = sl.product_id),
wk AS (SELECT english_category_name, week_start, COUNT(*) AS units, SUM(price) AS revenue
       FROM lw GROUP BY 1, 2),
grid AS (SELECT c.english_category_name, CAST(g.w AS DATE) AS week_start
         FROM (SELECT DISTINCT english_category_name FROM wk) c,
              (SELECT unnest(generate_series(MIN(week_start), MAX(week_start), INTERVAL 7 DAY)) AS w FROM lw) g)
SELECT grid.english_category_name, grid.week_start, COALESCE(wk.units, 0) AS units,
       COALESCE(wk.revenue, 0.0) AS revenue
FROM grid LEFT JOIN wk ON wk.english_category_name IS NOT DISTINCT FROM grid.english_category_name
                      AND wk.week_start = grid.week_start"""


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per purchase year and English category, and its share of the year's revenue."""
    per = (
        categorized_lines(spark, folder)
        .withColumn("year", F.year("purchased_at").cast("int"))
        .groupBy("year", "english_category_name")
        .agg(F.sum("price").alias("revenue"))
    )
    return with_share(per, "revenue", "share", by=["year"]).select(
        "year", "english_category_name", "revenue", "share"
    )


CATEGORY_REVENUE_SHARE_SQL = f"""
WITH {SALES_LINES_CTE}, {CATEGORIES_CTE},
y AS (SELECT CAST(year(sl.purchased_at) AS INTEGER) AS year, pc.english_category_name,
             SUM(sl.price) AS revenue
      FROM sl LEFT JOIN pc ON pc.product_id = sl.product_id GROUP BY 1, 2)
SELECT year, english_category_name, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE revenue / SUM(revenue) OVER (PARTITION BY year) END AS share
FROM y"""


def cancellation_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sales lines per English category whose order ended cancelled or unavailable."""
    lines = categorized_lines(spark, folder).join(current_status(table(spark, folder, "shop_orders")), "order_id")
    lost = F.col("order_status").isin(list(LOST_STATUSES))
    return (
        lines.groupBy("english_category_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(lost, 1)).alias("lost_lines"))
        .withColumn("lost_share", F.col("lost_lines") / F.col("lines"))
    )


CANCELLATION_RATE_BY_CATEGORY_SQL = f"""
WITH {SALES_LINES_CTE}, {CATEGORIES_CTE}, {CURRENT_STATUS_CTE}
SELECT pc.english_category_name, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE cs.order_status IN ('canceled', 'unavailable')) AS lost_lines,
       COUNT(*) FILTER (WHERE cs.order_status IN ('canceled', 'unavailable')) / COUNT(*) AS lost_share
FROM sl LEFT JOIN pc ON pc.product_id = sl.product_id JOIN cs ON cs.order_id = sl.order_id
GROUP BY pc.english_category_name"""


def untranslated_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Product categories with no English translation, with their products, lines and revenue."""
    products = table(spark, folder, "products").where(F.col("product_category_name").isNotNull())
    missing = products.join(
        table(spark, folder, "category_translation").select("product_category_name"),
        "product_category_name", "left_anti",
    )
    counts = missing.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))
    lines = (
        table(spark, folder, "order_items").dropDuplicates()
        .join(missing.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    )
    return counts.join(lines, "product_category_name", "left").select(
        "product_category_name", "products",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


UNTRANSLATED_CATEGORIES_SQL = """
WITH m AS (SELECT * FROM products p WHERE product_category_name IS NOT NULL AND NOT EXISTS
           (SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name)),
c AS (SELECT product_category_name, COUNT(*) AS products FROM m GROUP BY 1),
l AS (SELECT m.product_category_name, COUNT(*) AS lines, SUM(i.price) AS revenue
      FROM (SELECT DISTINCT * FROM order_items) i JOIN m ON m.product_id = i.product_id GROUP BY 1)
SELECT c.product_category_name, c.products, COALESCE(l.lines, 0) AS lines,
       COALESCE(l.revenue, 0.0) AS revenue
FROM c LEFT JOIN l USING (product_category_name)"""


def category_package_freight(spark: SparkSession, folder: str) -> DataFrame:
    """Products, mean weight, mean package volume and mean freight per English category."""
    products = table(spark, folder, "products")
    cats = product_categories(products, table(spark, folder, "category_translation"))
    sized = products.join(cats, "product_id").select(
        "product_id", "english_category_name", "product_weight_g",
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).alias("volume"),
    )
    per_cat = sized.groupBy("english_category_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("product_weight_g").alias("avg_weight_g"),
        F.avg(F.col("volume").cast("double")).alias("avg_volume_cm3"),
    )
    freight = (
        table(spark, folder, "order_items").dropDuplicates()
        .join(sized.select("product_id", "english_category_name"), "product_id")
        .groupBy("english_category_name")
        .agg(F.avg("freight_value").alias("avg_freight"))
    )
    return lookup_join(per_cat, freight, "english_category_name", "left", null_safe=True)


CATEGORY_PACKAGE_FREIGHT_SQL = f"""
WITH {CATEGORIES_CTE},
s AS (SELECT p.product_id, pc.english_category_name, p.product_weight_g,
             p.product_length_cm * p.product_height_cm * p.product_width_cm AS volume
      FROM products p JOIN pc ON pc.product_id = p.product_id),
a AS (SELECT english_category_name, COUNT(*) AS products, AVG(product_weight_g) AS avg_weight_g,
             AVG(CAST(volume AS DOUBLE)) AS avg_volume_cm3 FROM s GROUP BY 1),
f AS (SELECT s.english_category_name, AVG(i.freight_value) AS avg_freight
      FROM (SELECT DISTINCT * FROM order_items) i JOIN s ON s.product_id = i.product_id GROUP BY 1)
SELECT a.*, f.avg_freight FROM a LEFT JOIN f
  ON f.english_category_name IS NOT DISTINCT FROM a.english_category_name"""


def approx_distinct_buyers_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per English category, from one small sketch per task and category."""
    buyers = order_buyers(table(spark, folder, "shop_orders"), table(spark, folder, "customers"))
    with_buyer = categorized_lines(spark, folder).select("order_id", "english_category_name").join(buyers, "order_id")
    return approx_distinct(with_buyer, "english_category_name", "customer_unique_id", "approx_buyers")


def approx_price_quantiles_per_category(
    spark: SparkSession, folder: str, accuracy: int = 10_000
) -> DataFrame:
    """Exact line count and approximate 50th, 90th and 99th price percentiles per category.

    ``percentile_approx`` keeps a mergeable quantile summary per category, so
    a hot category costs memory in the summary size, not in its line count;
    its rank error is at most ``1 / accuracy`` of the count.
    """
    lines = categorized_lines(spark, folder).where(F.col("english_category_name").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (
        lines.groupBy("english_category_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("english_category_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines priced above ``q3 + 3 (q3 - q1)`` of their English category.

    ``q1`` and ``q3`` are exact order statistics (the prices ranked
    ``ceil(n/4)`` and ``ceil(3n/4)``).  Ranks come from counting lines per
    (category, price) and running totals over range partitions of those
    counts, so no task holds a whole category, even one with most lines.
    """
    lines = categorized_lines(spark, folder).where(F.col("english_category_name").isNotNull())
    cum = cumulative_counts(lines, ["english_category_name"], "price")

    def at_rank(q: float):
        k = F.ceil(F.col("n") * F.lit(q))
        return F.max(F.when((F.col("below") < k) & (k <= F.col("upto")), F.col("price")))

    bounds = cum.groupBy("english_category_name").agg(at_rank(0.25).alias("q1"), at_rank(0.75).alias("q3"))
    # One row per English category, and the categories come from the translation,
    # whose size is checked before it is broadcast; a shuffle join here would
    # send a hot category's lines to one task.
    flagged = lines.join(F.broadcast(bounds), "english_category_name").where(
        F.col("price") > F.col("q3") + F.lit(3.0) * (F.col("q3") - F.col("q1"))
    )
    return flagged.select("order_id", "order_item_id", "product_id", "english_category_name", "price", "q1", "q3")


PRICE_OUTLIERS_SQL = f"""
WITH {SALES_LINES_CTE}, {CATEGORIES_CTE},
l AS (SELECT sl.*, pc.english_category_name FROM sl JOIN pc ON pc.product_id = sl.product_id
      WHERE pc.english_category_name IS NOT NULL),
r AS (SELECT english_category_name, price,
             row_number() OVER (PARTITION BY english_category_name ORDER BY price) AS rk,
             COUNT(*) OVER (PARTITION BY english_category_name) AS n FROM l),
b AS (SELECT english_category_name,
             MAX(price) FILTER (WHERE rk = CEIL(0.25 * n)) AS q1,
             MAX(price) FILTER (WHERE rk = CEIL(0.75 * n)) AS q3 FROM r GROUP BY 1)
SELECT l.order_id, l.order_item_id, l.product_id, l.english_category_name, l.price, b.q1, b.q3
FROM l JOIN b USING (english_category_name) WHERE l.price > b.q3 + 3 * (b.q3 - b.q1)"""
