"""Next week's units per product, category and in total, forecast so that the three levels add up.

Each level is first forecast on its own: the mean week of the last thirteen,
scaled by how the level's actual units compared with such means over the year
before.  The forecasts are then reconciled by weighted least squares.  A count's
variance is about its mean, so each forecast is its own variance, and the
solution has a simple form: one pass up the hierarchy averages what a level says
with the sum of the level below, one pass down shares the result out in
proportion.  Nothing becomes negative.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.plans.demand import weekly_lines
from orderlake.plans.forecast import ACTIVE_WEEKS, last_weeks
from orderlake.plans.sales import product_categories, table
from orderlake.session import cut_lineage

LEARNING_WEEKS = 52


def units_before(sold: DataFrame, keys: list[str], last_week: Column) -> DataFrame:
    """``keys``, ``week_start`` and ``before``: units of the thirteen weeks before each week that had any, up to ``last_week``.

    ``sold`` has ``week_start`` and ``units``.  Each week's units are counted into
    the weeks after it, so series that rarely sell cost no more than they sell.
    """
    later = F.explode(F.sequence(F.lit(1), F.lit(ACTIVE_WEEKS)))
    spread = sold.select(*keys, F.col("week_start").alias("sold_in"), "units", later.alias("ago"))
    spread = spread.withColumn("week_start", F.date_add("sold_in", F.col("ago") * 7)).where(F.col("week_start") <= last_week)
    return spread.groupBy(*keys, "week_start").agg(F.sum("units").alias("before"))


def _scaled(units: str, before: str) -> Column:
    """What a week's mean of ``before`` must be multiplied by, from the year of weeks before it; for one row per week."""
    year = Window.orderBy("week_start").rowsBetween(-LEARNING_WEEKS, -1)
    return F.coalesce(F.try_divide(F.sum(units).over(year), F.sum(before).over(year) / ACTIVE_WEEKS), F.lit(1.0))


def reconciled(products: DataFrame, categories: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three levels with ``forecast_units`` that add up, from each level's own ``forecast``.

    Every product row belongs to a ``category`` row of its week, and that to the total's.
    """
    both = lambda a, b: F.coalesce(F.try_divide(2 * a * b, a + b), F.lit(0.0))
    below = products.groupBy("category", "week_start").agg(F.sum("forecast").alias("below"))
    joined = categories.join(below, ["category", "week_start"]).withColumn("middle", both(F.col("forecast"), F.col("below")))
    # the categories' estimates have half the variance of the total's own
    sums = joined.groupBy("week_start").agg(F.sum("middle").alias("sum"))
    own, summed = F.col("forecast"), F.col("sum")
    top = totals.join(sums, "week_start").withColumn("forecast_units", F.coalesce(F.try_divide(3 * own * summed, 2 * own + summed), F.lit(0.0)))
    share = F.coalesce(F.try_divide("forecast_units", "sum"), F.lit(0.0))
    middle = joined.join(F.broadcast(top.select("week_start", share.alias("share"))), "week_start")
    middle = middle.withColumn("forecast_units", F.col("middle") * F.col("share"))
    part = F.coalesce(F.try_divide("forecast_units", "below"), F.lit(0.0))
    bottom = products.join(middle.select("category", "week_start", part.alias("part")), ["category", "week_start"])
    return bottom.withColumn("forecast_units", F.col("forecast") * F.col("part")), middle, top


def consistent_sales_forecast(spark: SparkSession, folder: str, test_weeks: int = 4) -> DataFrame:
    """Forecasts of the last ``test_weeks`` weeks with sales and the week after, per product, category and in total.

    Each week is forecast from the weeks before it.  Products that didn't sell in
    the thirteen weeks before share one row per category, without a product.
    """
    lines = weekly_lines(spark, folder)
    names = product_categories(table(spark, folder, "products"), table(spark, folder, "category_translation"))
    filed = lines.join(names, "product_id", "left").withColumn("category", F.struct("english_category_name"))
    sold = cut_lineage(filed.groupBy("category", "product_id", "week_start").agg(F.count("*").alias("units")))
    weeks = last_weeks(sold, test_weeks)
    if not weeks:
        return spark.createDataFrame([], "level string, english_category_name string, product_id string, week_start date, actual_units long, forecast_units double")
    coming = weeks[-1] + timedelta(days=7)
    next_week, targets = F.lit(coming), [*weeks, coming]

    keys = ["category", "product_id"]
    active = units_before(sold, keys, next_week).join(sold, [*keys, "week_start"], "left").fillna(0, ["units"])
    active = cut_lineage(active)

    # one row per category and week, whatever the sales
    each_week = F.sequence(sold.agg(F.min("week_start")).scalar(), next_week, F.expr("INTERVAL 7 DAYS"))
    grid = sold.select("category").distinct().select("category", F.explode(each_week).alias("week_start"))
    known = active.groupBy("category", "week_start").agg(F.sum("units").alias("active_units"), F.sum("before").alias("active_before"))
    whole = sold.groupBy("category", "week_start").agg(F.sum("units").alias("units"))
    series = grid.join(whole, ["category", "week_start"], "left").join(known, ["category", "week_start"], "left").fillna(0)
    trailing = Window.partitionBy("category").orderBy("week_start").rowsBetween(-ACTIVE_WEEKS, -1)
    series = series.withColumn("other_units", F.col("units") - F.col("active_units"))
    series = cut_lineage(series.withColumns({
        "before": F.coalesce(F.sum("units").over(trailing), F.lit(0)), "other_before": F.coalesce(F.sum("other_units").over(trailing), F.lit(0)),
    }))

    weekly = series.groupBy("week_start").agg(*[F.sum(c).alias(c) for c in series.columns if c not in ("category", "week_start")])
    scales = weekly.select(
        "week_start", "units", "before", _scaled("units", "before").alias("scale"),
        _scaled("active_units", "active_before").alias("active_scale"), _scaled("other_units", "other_before").alias("other_scale"),
    )
    scales = F.broadcast(cut_lineage(scales.where(F.col("week_start").isin(targets))))  # one row per forecast week
    forecast = lambda before, scale: (F.col(before) / ACTIVE_WEEKS * F.col(scale)).alias("forecast")
    at = scales.drop("units", "before")
    products = active.join(at, "week_start").select(*keys, "week_start", "units", forecast("before", "active_scale"))
    others = series.join(at, "week_start").select("category", F.lit(None).cast("string").alias("product_id"), "week_start", F.col("other_units").alias("units"), forecast("other_before", "other_scale"))
    categories = series.join(at, "week_start").select("category", "week_start", "units", forecast("before", "scale"))
    bottom, middle, top = reconciled(products.union(others), categories, scales.select("week_start", "units", forecast("before", "scale")))

    none = F.lit(None).cast("string")
    levels = [("product", bottom, F.col("category.english_category_name"), F.col("product_id")), ("category", middle, F.col("category.english_category_name"), none), ("total", top, none, none)]
    parts = [
        rows.select(
            F.lit(level).alias("level"), category.alias("english_category_name"), product.alias("product_id"), "week_start",
            F.when(F.col("week_start") < next_week, F.col("units")).alias("actual_units"), "forecast_units",
        )
        for level, rows, category, product in levels
    ]
    return parts[0].union(parts[1]).union(parts[2])
