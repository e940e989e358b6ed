"""Which categories go together in what people buy: association rules over sets of any size."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.sales import order_customer, product_categories, table
from orderlake.session import cut_lineage

MIN_BASKETS = 3
MIN_SHARE = 1 / 5000


def buyer_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """``customer_unique_id, items``: the English categories of everything a person ordered."""
    buyers = order_customer(table(spark, folder, "shop_orders"), table(spark, folder, "customers"), ["customer_unique_id"])
    categories = product_categories(table(spark, folder, "products"), table(spark, folder, "category_translation"))
    bought = table(spark, folder, "order_items").select("order_id", "product_id").join(buyers, "order_id").join(categories, "product_id")
    return bought.where("english_category_name is not null").groupBy("customer_unique_id").agg(F.collect_set("english_category_name").alias("items"))


def association_rules(baskets: DataFrame, min_baskets: int = MIN_BASKETS, min_share: float = MIN_SHARE) -> DataFrame:
    """A rule for each item of every frequent set of two or more: those who have the others, have it too.

    ``baskets`` has arrays of distinct ``items``.  Frequent sets are held by
    ``min_baskets`` and by ``min_share`` of all baskets.  They are found by
    frequent-pattern growth, which deals the baskets' prefixes out by item, so no
    task sees all baskets and no pairs or larger sets are listed to be counted.
    """
    baskets = cut_lineage(baskets.select("items"))
    total = baskets.count()
    empty = baskets.sparkSession.createDataFrame([], "antecedent string, consequent string, buyers long, confidence double, lift double")
    if not total:
        return empty
    least = max(min_baskets, -(-total // round(1 / min_share)))
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / total)).fit(baskets).freqItemsets
    sets = cut_lineage(found.select(F.array_sort("items").alias("items"), "freq"))

    rules = sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent"))
    rules = rules.withColumn("others", F.array_remove("items", F.col("consequent")))
    others = sets.select(F.col("items").alias("others"), F.col("freq").alias("with_others"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("with_consequent"))
    confidence = F.col("freq") / F.col("with_others")
    return rules.join(others, "others").join(alone, "consequent").select(
        F.array_join("others", " + ").alias("antecedent"), "consequent", F.col("freq").alias("buyers"),
        confidence.alias("confidence"), (confidence / (F.col("with_consequent") / F.lit(total))).alias("lift"),
    )


def category_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules between the English categories that the same people bought from."""
    return association_rules(buyer_baskets(spark, folder))
