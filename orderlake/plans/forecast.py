"""Next-week unit forecasts per product and per English category, and backtests
against the four-week mean.

Features are built from the recent sales that each week of a dense series carries.  The forecast is
a linear regression, with Spark ML, on the mean of the trailing 13 weeks.  Its
squared loss aims at the mean, so forecasts add up to what a shop sells; a loss
that aims at the median forecasts next to nothing for products sold now and then.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.demand import RECENT_WEEKS, dense_weekly_units, units_before, weekly_lines, weekly_sales, weeks_before
from orderlake.plans.sales import SALES_LINES_CTE, product_categories, table
from orderlake.plans.sqltext import week
from orderlake.session import cut_lineage

ACTIVE_WEEKS = RECENT_WEEKS
FEATURES = ["lag1", "lag2", "lag3", "lag4", "mean4", "mean13", "sold13", "age", "week_of_year", "month"]


def weekly_features(weekly: DataFrame, key: str = "product_id") -> DataFrame:
    """From :func:`weekly_sales`, per product, or other ``key``, and week (one week past the data included): features known before that week.

    ``units`` is the week's actual units (null for the future week);
    ``active`` is true when the product sold in the 13 weeks before.
    """
    dense = dense_weekly_units(weekly, extra_weeks=1, key=key)
    feats = dense.select(
        key, "week_start", "units", "last_week",
        *[units_before(i, i).cast("double").alias(f"lag{i}") for i in (1, 2, 3, 4)],
        (units_before(4) / F.lit(4.0)).alias("mean4"),
        (units_before(ACTIVE_WEEKS) / F.lit(float(ACTIVE_WEEKS))).alias("mean13"),
        F.size(weeks_before(ACTIVE_WEEKS)).cast("double").alias("sold13"),
        (F.datediff("week_start", "first") / F.lit(7.0)).alias("age"),
        F.weekofyear("week_start").cast("double").alias("week_of_year"),
        F.month("week_start").cast("double").alias("month"),
    )
    return feats.withColumn("active", F.col("sold13") > 0)


def _assemble(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=["mean13"], outputCol="features").transform(df)


def training_rows(feats: DataFrame) -> DataFrame:
    """Weeks of active products with what the model learns from; equal ones of a week are one row with their number, ``times``."""
    known = feats.where(F.col("active") & F.col("units").isNotNull())
    return known.groupBy("week_start", "mean13", "units").agg(F.count(F.lit(1)).alias("times"))


def fit_and_forecast(train: DataFrame, score: DataFrame) -> DataFrame:
    """Train on :func:`training_rows` and forecast ``score`` rows (>= 0)."""
    labelled = _assemble(train).withColumn("label", F.col("units").cast("double"))
    model = LinearRegression(featuresCol="features", labelCol="label", weightCol="times", solver="normal").fit(labelled)
    scored = model.transform(_assemble(score))
    return scored.withColumn("forecast_units", F.greatest(F.col("prediction"), F.lit(0.0))).drop("features", "prediction")


def last_weeks(lines: DataFrame, n: int) -> list[date]:
    """The last ``n`` weeks that hold any of ``lines``, in order."""
    sold = lines.select("week_start").distinct().orderBy(F.col("week_start").desc()).limit(n)
    return sorted(row["week_start"] for row in sold.collect())


def next_week_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast units in the week after the data ends for every product sold in the last 13 weeks."""
    feats = weekly_features(cut_lineage(weekly_sales(weekly_lines(spark, folder))))
    coming = feats.where(F.col("active") & (F.col("week_start") > F.col("last_week")))
    out = fit_and_forecast(training_rows(feats), coming)
    return out.select("product_id", "week_start", "forecast_units")


def forecast_backtest(spark: SparkSession, folder: str, test_weeks: int = 4) -> DataFrame:
    """Per each of the last ``test_weeks`` weeks: mean absolute error of the model and of the 4-week mean.

    Each test week's model is trained only on earlier weeks and scores the
    products that sold in the 13 weeks before it.
    """
    weekly = cut_lineage(weekly_sales(weekly_lines(spark, folder)))
    feats, weeks = weekly_features(weekly), last_weeks(weekly, test_weeks)
    history = cut_lineage(training_rows(feats))
    tested = feats.where(F.col("active") & F.col("week_start").isin(weeks))
    tested = cut_lineage(tested.select("week_start", "units", "mean4", "mean13"))
    results = []
    for week in weeks:
        scored = fit_and_forecast(history.where(F.col("week_start") < F.lit(week)), tested.where(F.col("week_start") == F.lit(week)))
        results.append(
            scored.agg(
                F.lit(week).alias("week_start"),
                F.count(F.lit(1)).alias("products"),
                F.avg(F.abs(F.col("mean4") - F.col("units"))).alias("mae_baseline"),
                F.avg(F.abs(F.col("forecast_units") - F.col("units"))).alias("mae_model"),
            )
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def weekly_category_forecast(spark: SparkSession, folder: str, test_weeks: int = 4) -> DataFrame:
    """Units per English category in the last ``test_weeks`` weeks with sales and the week after them.

    Each week is forecast from the weeks before it, for every category sold in
    the 13 weeks before, next to the mean of the four weeks before and the actual
    units, which are null for the coming week.  Lines without an English
    category form the null category.
    """
    categories = product_categories(table(spark, folder, "products"), table(spark, folder, "category_translation"))
    lines = weekly_lines(spark, folder)
    weeks = last_weeks(lines, test_weeks)
    # within a struct, a null category is a group like any other
    filed = lines.join(categories, "product_id", "left").withColumn("category", F.struct("english_category_name"))
    feats = cut_lineage(weekly_features(weekly_sales(filed, "category"), "category").where("active"))
    history = cut_lineage(training_rows(feats))
    out = feats.withColumn("forecast_units", F.lit(0.0)).where("false")
    for week in [*weeks, *[last + timedelta(days=7) for last in weeks[-1:]]]:
        scored = fit_and_forecast(history.where(F.col("week_start") < F.lit(week)), feats.where(F.col("week_start") == F.lit(week)))
        out = out.unionByName(scored)
    return out.select(
        "category.english_category_name", "week_start", F.col("units").alias("actual_units"),
        F.col("mean4").alias("baseline_units"), "forecast_units",
    )


def weekly_product_features(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling table behind the forecasts: per product and week (through the
    week after the data), the week's units and the features known before it."""
    feats = weekly_features(weekly_sales(weekly_lines(spark, folder)))
    return feats.select("product_id", "week_start", "units", *FEATURES, "active")


WEEKLY_PRODUCT_FEATURES_SQL = f"""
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
f AS (SELECT product_id, week_start, units,
             CAST(COALESCE(lag(units, 1) OVER w, 0) AS DOUBLE) AS lag1,
             CAST(COALESCE(lag(units, 2) OVER w, 0) AS DOUBLE) AS lag2,
             CAST(COALESCE(lag(units, 3) OVER w, 0) AS DOUBLE) AS lag3,
             CAST(COALESCE(lag(units, 4) OVER w, 0) AS DOUBLE) AS lag4,
             COALESCE(SUM(units) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0) / 4.0 AS mean4,
             COALESCE(SUM(units) OVER (w ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING), 0) / 13.0 AS mean13,
             CAST(COALESCE(SUM(CASE WHEN units > 0 THEN 1 ELSE 0 END)
                  OVER (w ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS sold13,
             date_diff('day', first, week_start) / 7.0 AS age,
             CAST(weekofyear(week_start) AS DOUBLE) AS week_of_year,
             CAST(month(week_start) AS DOUBLE) AS month
      FROM d WINDOW w AS (PARTITION BY product_id ORDER BY week_start))
SELECT *, sold13 > 0 AS active FROM f"""
