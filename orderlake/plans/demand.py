"""Weekly demand history per product, the four-week moving-average baseline,
and products that carry a large share of all sales lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.functions.dates import week_start
from orderlake.plans.sales import SALES_LINES_CTE, sales_lines, table
from orderlake.plans.sqltext import week


RECENT_WEEKS = 13


def weekly_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines with the Monday of their purchase week."""
    lines = sales_lines(table(spark, folder, "order_items"), table(spark, folder, "shop_orders"))
    return lines.withColumn("week_start", week_start("purchased_at")).where(F.col("week_start").isNotNull())


def weekly_sales(lines: DataFrame, key: str = "product_id") -> DataFrame:
    """``key, week_start, units, revenue`` of the weeks in which a product (or other ``key``) sold."""
    return lines.groupBy(key, "week_start").agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"))


def dense_weekly_units(weekly: DataFrame, extra_weeks: int = 0, key: str = "product_id") -> DataFrame:
    """``key, week_start, units, revenue`` from each product's (or other ``key``'s) first week to the
    last week holding any line (plus ``extra_weeks`` future weeks with null units).

    Each row of :func:`weekly_sales` brings forth the empty weeks after it, and
    takes along what :func:`units_before` needs, so only weeks with sales are
    shuffled and sorted, not the much longer series.
    """
    last = weekly.agg(F.max("week_start")).scalar()
    series = Window.partitionBy(key).orderBy("day")
    recent = series.rangeBetween(-7 * RECENT_WEEKS, 0)
    sold = weekly.withColumn("day", F.unix_date("week_start").cast("bigint")).select(
        key, "units", "revenue", F.col("week_start").alias("sold_in"), last.alias("last_week"),
        F.min("week_start").over(series).alias("first"),
        F.lead("week_start").over(series).alias("next"),
        F.collect_list(F.struct("week_start", "units")).over(recent).alias("recent"),
    )
    until = F.coalesce(F.date_sub("next", 7), F.date_add("last_week", 7 * extra_weeks))
    dense = sold.withColumn("week_start", F.explode(F.sequence("sold_in", until, F.expr("INTERVAL 7 DAYS"))))
    in_range, empty = F.col("week_start") <= F.col("last_week"), F.col("week_start") > F.col("sold_in")
    return dense.select(
        key, "week_start", "first", "last_week", "recent",
        F.when(in_range, F.when(empty, F.lit(0)).otherwise(F.col("units"))).cast("bigint").alias("units"),
        F.when(in_range, F.when(empty, F.lit(0.0)).otherwise(F.coalesce("revenue", F.lit(0.0)))).alias("revenue"),
    )


def weeks_before(first: int, last: int = 1) -> Column:
    """The weeks with sales, from ``first`` to ``last`` weeks before a row of :func:`dense_weekly_units`."""
    begin, end = F.date_sub("week_start", 7 * first), F.date_sub("week_start", 7 * last)
    return F.filter("recent", lambda week: week["week_start"].between(begin, end))


def units_before(first: int, last: int = 1) -> Column:
    """Units sold in :func:`weeks_before`, at most :data:`RECENT_WEEKS` weeks ago."""
    return F.aggregate(weeks_before(first, last), F.lit(0).cast("bigint"), lambda units, week: units + week["units"])


def weekly_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per product and week, empty weeks as zero: the forecasting history."""
    dense = dense_weekly_units(weekly_sales(weekly_lines(spark, folder)))
    return dense.select("product_id", "week_start", "units", "revenue")


WEEKLY_PRODUCT_SALES_SQL = f"""
WITH {SALES_LINES_CTE},
lw AS (SELECT product_id, {week('purchased_at')} AS week_start, price FROM sl WHERE purchased_at IS NOT NULL),
wk AS (SELECT product_id, week_start, COUNT(*) AS units, SUM(price) AS revenue FROM lw GROUP BY 1, 2),
fp AS (SELECT product_id, MIN(week_start) AS first FROM wk GROUP BY 1),
lt AS (SELECT MAX(week_start) AS last FROM lw),
grid AS (SELECT fp.product_id, CAST(unnest(generate_series(fp.first, lt.last, INTERVAL 7 DAY)) AS DATE) AS week_start
         FROM fp, lt)
SELECT grid.product_id, grid.week_start, COALESCE(wk.units, 0) AS units, COALESCE(wk.revenue, 0.0) AS revenue
FROM grid LEFT JOIN wk USING (product_id, week_start)"""


def demand_moving_average_baseline(spark: SparkSession, folder: str, weeks: int = 4) -> DataFrame:
    """Per product and week after its first: the mean of the previous ``weeks`` weeks' units and the actual units.

    Weeks before the first count as 0.  The series runs one week past the data;
    that future week's actual is null.
    """
    dense = dense_weekly_units(weekly_sales(weekly_lines(spark, folder)), extra_weeks=1)
    baseline = units_before(weeks) / F.lit(float(weeks))
    return dense.where(F.col("week_start") > F.col("first")).select(
        "product_id", "week_start", baseline.alias("baseline"), F.col("units").alias("actual")
    )


DEMAND_MOVING_AVERAGE_BASELINE_SQL = f"""
WITH {SALES_LINES_CTE},
lw AS (SELECT product_id, {week('purchased_at')} AS week_start FROM sl WHERE purchased_at IS NOT NULL),
wk AS (SELECT product_id, week_start, COUNT(*) AS units FROM lw GROUP BY 1, 2),
fp AS (SELECT product_id, MIN(week_start) AS first FROM wk GROUP BY 1),
lt AS (SELECT MAX(week_start) AS last FROM lw),
grid AS (SELECT fp.product_id, fp.first, lt.last,
                CAST(unnest(generate_series(fp.first, lt.last + INTERVAL 7 DAY, INTERVAL 7 DAY)) AS DATE) AS week_start
         FROM fp, lt),
d AS (SELECT grid.*, CASE WHEN grid.week_start <= grid.last THEN COALESCE(wk.units, 0) END AS units
      FROM grid LEFT JOIN wk USING (product_id, week_start)),
b AS (SELECT *, COALESCE(SUM(units) OVER (PARTITION BY product_id ORDER BY week_start
                 ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0) / 4.0 AS baseline FROM d)
SELECT product_id, week_start, baseline, units AS actual FROM b WHERE week_start > first"""


def heavy_hitter_products(spark: SparkSession, folder: str, min_share: float = 0.001) -> DataFrame:
    """Products holding at least ``min_share`` of all sales lines, with their share.

    Counts per product are exact and combined map-side, so a product that
    dominates the lines costs one row per task; the total is a one-row
    scalar subquery.
    """
    lines = sales_lines(table(spark, folder, "order_items"), table(spark, folder, "shop_orders"))
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    shares = per_product.select("product_id", (F.col("lines") / total).alias("lines_share"))
    return shares.where(F.col("lines_share") >= min_share)


HEAVY_HITTER_PRODUCTS_SQL = f"""
WITH {SALES_LINES_CTE},
p AS (SELECT product_id, COUNT(*) AS lines FROM sl GROUP BY 1),
t AS (SELECT COUNT(*) AS total FROM sl)
SELECT product_id, lines / total AS lines_share FROM p, t WHERE lines / total >= 0.001"""
