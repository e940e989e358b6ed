"""How many units of each category to hold for next week's demand in each customer state.

A missing unit costs more than one left over, so the aim is not the expected
demand but the level that demand stays below in nine of ten weeks.  That level
is learned from the past year: how far weeks rose above the weeks before them,
among series that sold about as much.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.consistent_forecast import LEARNING_WEEKS, units_before
from orderlake.plans.demand import weekly_lines
from orderlake.plans.forecast import ACTIVE_WEEKS, last_weeks
from orderlake.plans.sales import order_customer, product_categories, table
from orderlake.session import cut_lineage

SHORTAGE_COST = 0.9
LEFT_OVER_COST = 0.1


def _size_class(before: str) -> Column:
    """Series that sold about equally much; small ones have a class for each number."""
    return F.floor(4 * F.log2(before)).cast("int")


def stock_for_demand(history: DataFrame, weeks: list, shortage_cost: float = SHORTAGE_COST, left_over_cost: float = LEFT_OVER_COST) -> DataFrame:
    """The rows of ``history`` in ``weeks`` with ``stock_units``, each learned from the year before its week.

    ``history`` has ``week_start``, ``units`` and ``before``, the units of the
    thirteen weeks before, above zero.
    """
    targets = F.explode(F.array(*map(F.lit, weeks))).alias("target")
    past = history.select("*", targets).where(F.datediff("target", "week_start").between(7, 7 * LEARNING_WEEKS))
    # neighbouring classes learn from each other, so a series that grows finds its class
    nearby = past.select("target", (F.col("units") / F.col("before")).alias("rise"), F.explode(F.sequence(_size_class("before") - 1, _size_class("before") + 1)).alias("class"))
    enough = shortage_cost / (shortage_cost + left_over_cost)
    learned = nearby.groupBy("target", "class").agg(F.percentile_approx("rise", F.lit(enough), F.lit(10_000)).alias("rise"))
    wanted = history.where(F.col("week_start").isin(weeks)).withColumns({"target": F.col("week_start"), "class": _size_class("before")})
    rise = F.coalesce("rise", F.lit(1 / ACTIVE_WEEKS))
    return wanted.join(learned, ["target", "class"], "left").withColumn("stock_units", F.round(F.col("before") * rise).cast("long")).drop("target", "class", "rise")


def stock_levels_by_state(spark: SparkSession, folder: str, test_weeks: int = 4) -> DataFrame:
    """Units to hold per customer state and English category for the last ``test_weeks`` weeks with sales and the week after."""
    states = order_customer(table(spark, folder, "shop_orders"), table(spark, folder, "customers"), ["customer_state"])
    names = product_categories(table(spark, folder, "products"), table(spark, folder, "category_translation"))
    lines = weekly_lines(spark, folder).join(states, "order_id").join(names.where("english_category_name is not null"), "product_id")
    keys = ["customer_state", "english_category_name"]
    sold = cut_lineage(lines.groupBy(*keys, "week_start").agg(F.count("*").alias("units")))
    weeks = last_weeks(sold, test_weeks)
    if not weeks:
        return spark.createDataFrame([], "customer_state string, english_category_name string, week_start date, actual_units long, stock_units long")
    coming = weeks[-1] + timedelta(days=7)
    history = units_before(sold, keys, F.lit(coming)).join(sold, [*keys, "week_start"], "left").fillna(0, ["units"])
    found = stock_for_demand(cut_lineage(history), [*weeks, coming])
    actual = F.when(F.col("week_start") < F.lit(coming), F.col("units"))
    return found.select(*keys, "week_start", actual.alias("actual_units"), "stock_units")
