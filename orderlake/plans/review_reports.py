"""Review reports: response times, reused review ids and how price and freight
relate to the order's score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import month_start, parse_timestamp
from orderlake.plans.sales import SALES_LINES_CTE, SCORES_CTE, order_scores, sales_lines, seconds_between, table
from orderlake.plans.sqltext import month, ts


def review_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, mean hours to answer and share answered within a day, per creation month."""
    reviews = table(spark, folder, "order_reviews").select(
        parse_timestamp("review_creation_date").alias("c"),
        parse_timestamp("review_answer_timestamp").alias("a"),
    ).where(F.col("c").isNotNull() & F.col("a").isNotNull())
    hours = seconds_between("c", "a") / F.lit(3600.0)
    return (
        reviews.select(month_start("c").alias("month_start"), hours.alias("h"))
        .groupBy("month_start")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("h").alias("avg_hours"),
            F.avg(F.when(F.col("h") <= 24, 1.0).otherwise(0.0)).alias("within_day_share"),
        )
    )


REVIEW_RESPONSE_TIME_SQL = f"""
WITH r AS (SELECT {ts('review_creation_date')} AS c, {ts('review_answer_timestamp')} AS a FROM order_reviews),
h AS (SELECT {month('c')} AS month_start, (epoch_us(a) - epoch_us(c)) / 3600000000.0 AS h
      FROM r WHERE c IS NOT NULL AND a IS NOT NULL)
SELECT month_start, COUNT(*) AS reviews, AVG(h) AS avg_hours,
       AVG(CASE WHEN h <= 24 THEN 1.0 ELSE 0.0 END) AS within_day_share
FROM h GROUP BY month_start"""


def review_duplicates_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Review ids used on more than one review row, with their rows, orders and distinct scores."""
    return (
        table(spark, folder, "order_reviews").where(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("order_id").alias("orders"),
            F.countDistinct("review_score").alias("distinct_scores"),
        )
        .where(F.col("rows") > 1)
    )


REVIEW_DUPLICATES_AUDIT_SQL = """
SELECT review_id, COUNT(*) AS rows, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT review_score) AS distinct_scores
FROM order_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING COUNT(*) > 1"""


def _corr(x: str, y: str) -> Column:
    # Sample covariance over the product of sample deviations: null when n < 2
    # or either variable is constant, never NaN and never an error.
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def price_freight_rating_corr(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations of line price, freight and the order's mean review score."""
    lines = sales_lines(table(spark, folder, "order_items"), table(spark, folder, "shop_orders"))
    scored = lines.join(order_scores(table(spark, folder, "order_reviews")), "order_id").where(
        F.col("price").isNotNull() & F.col("freight_value").isNotNull() & F.col("score").isNotNull()
    )
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        _corr("price", "freight_value").alias("corr_price_freight"),
        _corr("price", "score").alias("corr_price_score"),
        _corr("freight_value", "score").alias("corr_freight_score"),
    )


PRICE_FREIGHT_RATING_CORR_SQL = f"""
WITH {SALES_LINES_CTE}, {SCORES_CTE},
x AS (SELECT sl.price, sl.freight_value, sc.score FROM sl JOIN sc USING (order_id)
      WHERE sl.price IS NOT NULL AND sl.freight_value IS NOT NULL AND sc.score IS NOT NULL)
SELECT COUNT(*) AS n,
       CASE WHEN stddev_samp(price) * stddev_samp(freight_value) = 0 THEN NULL
            ELSE covar_samp(price, freight_value) / (stddev_samp(price) * stddev_samp(freight_value)) END AS corr_price_freight,
       CASE WHEN stddev_samp(price) * stddev_samp(score) = 0 THEN NULL
            ELSE covar_samp(price, score) / (stddev_samp(price) * stddev_samp(score)) END AS corr_price_score,
       CASE WHEN stddev_samp(freight_value) * stddev_samp(score) = 0 THEN NULL
            ELSE covar_samp(freight_value, score) / (stddev_samp(freight_value) * stddev_samp(score)) END AS corr_freight_score
FROM x"""
