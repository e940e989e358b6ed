"""What customers complain about: words that set bad reviews apart from good ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.joins import bounded_broadcast
from orderlake.operators.topk import top_k_per_group
from orderlake.plans import retail
from orderlake.plans.sales import CATEGORIES_CTE, product_categories, table


def complaint_words_by_category(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` words per English category whose share of low reviews most exceeds that of high ones.

    Low reviews score 1 or 2, high ones 4 or 5.  A review counts once for each
    category among its order's products, and holds a word once.  Reviews are
    split into words after the join and counted before the shuffle, so a large
    category costs one row per word and task.
    """
    reviews = table(spark, folder, "order_reviews").where("review_comment_message is not null and review_score in (1, 2, 4, 5)")
    words = F.transform(F.regexp_extract_all("review_comment_message", F.lit(r"\p{L}+"), 0), F.lower)
    reviews = reviews.select("order_id", (F.col("review_score") <= 2).alias("low"), F.array_distinct(words).alias("words"))
    categories = product_categories(table(spark, folder, "products"), table(spark, folder, "category_translation"))
    bought = table(spark, folder, "order_items").select("order_id", "product_id").distinct().join(categories, "product_id")
    bought = bought.where("english_category_name is not null").select("order_id", "english_category_name").distinct()
    filed = reviews.join(bought, "order_id")

    totals = filed.groupBy("english_category_name").agg(
        F.count_if("low").alias("all_low"), F.count_if(~F.col("low")).alias("all_high")
    )
    counted = filed.select("english_category_name", "low", F.explode("words").alias("word")).groupBy(
        "english_category_name", "word"
    ).agg(F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("high_reviews"))
    shares = counted.where("low_reviews > 0").join(
        bounded_broadcast(totals, retail.MAX_TRANSLATION_ROWS), "english_category_name"
    ).select(
        "english_category_name", "word", "low_reviews",
        (F.col("low_reviews") / F.col("all_low")).alias("low_share"),
        F.coalesce(F.try_divide("high_reviews", "all_high"), F.lit(0.0)).alias("high_share"),
    )
    shares = shares.withColumn("excess", F.round(F.col("low_share") - F.col("high_share"), 6)).where("excess > 0")
    top = top_k_per_group(shares, "english_category_name", [F.col("excess").desc(), F.col("word").asc()], k)
    return top.select("english_category_name", "rank", "word", "low_reviews", "low_share", "high_share", "excess")


COMPLAINT_WORDS_BY_CATEGORY_SQL = rf"""
WITH {CATEGORIES_CTE},
oc AS (SELECT DISTINCT i.order_id, pc.english_category_name FROM order_items i JOIN pc USING (product_id)
       WHERE pc.english_category_name IS NOT NULL),
f AS (SELECT oc.english_category_name, r.review_score <= 2 AS low,
             list_distinct(list_transform(regexp_extract_all(r.review_comment_message, '\p{{L}}+'), lambda w: lower(w))) AS words
      FROM order_reviews r JOIN oc USING (order_id)
      WHERE r.review_comment_message IS NOT NULL AND r.review_score IN (1, 2, 4, 5)),
t AS (SELECT english_category_name, COUNT(*) FILTER (WHERE low) AS all_low, COUNT(*) FILTER (WHERE NOT low) AS all_high
      FROM f GROUP BY 1),
w AS (SELECT english_category_name, word, COUNT(*) FILTER (WHERE low) AS low_reviews, COUNT(*) FILTER (WHERE NOT low) AS high_reviews
      FROM (SELECT english_category_name, low, unnest(words) AS word FROM f) GROUP BY 1, 2),
s AS (SELECT english_category_name, word, low_reviews, low_reviews / all_low AS low_share,
             CASE WHEN all_high > 0 THEN high_reviews / all_high ELSE 0.0 END AS high_share
      FROM w JOIN t USING (english_category_name) WHERE low_reviews > 0),
e AS (SELECT *, round(low_share - high_share, 6) AS excess FROM s),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY english_category_name ORDER BY excess DESC, word) AS INTEGER) AS rank
      FROM e WHERE excess > 0)
SELECT english_category_name, rank, word, low_reviews, low_share, high_share, excess FROM r WHERE rank <= 10"""
